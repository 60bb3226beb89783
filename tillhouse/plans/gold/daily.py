"""Incrementally load new files into an existing star schema; cost scales with the batch size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import join_dimensions
from tillhouse.operators.ranking import find_free_id_range_start, number_rows
from tillhouse.plans.bronze.delivery import with_delivery_dates
from tillhouse.plans.bronze.product_ids import MIN_PRODUCT_ID, join_product_ids
from tillhouse.plans.bronze.raw import normalize_raw, with_line_keys
from tillhouse.plans.gold.maintenance import (
    add_new_products,
    merge_customers,
    merge_orders,
)
from tillhouse.plans.landing.ingest import ingest_lines, land_lines
from tillhouse.plans.landing.records import parse_accepted_records, validate_lines
from tillhouse.plans.silver.build import complete_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.staging import ParquetStager, staging
from tillhouse.sources.text_lines import read_numbered_lines
from tillhouse.tables import (
    GOLD_CUSTOMERS,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    PRODUCT_DESCRIPTION_COLUMNS,
    SILVER_TRANSACTIONS,
    Table,
)

# High-water mark per source file: the last line loaded into the star schema.
LOADED_FILES = Table(
    "landing", "loaded_files", {"file_name": "string", "last_line_no": "bigint"}
)

_STAR_TABLES = (GOLD_ORDERS, GOLD_CUSTOMERS, GOLD_PRODUCTS)


def gold_daily_load(
    spark: SparkSession, source: str, target: str, *, seed: int = 1
) -> DataFrame:
    """Clean the CSV files in directory `source` and merge them into the star schema at `target`.

    Lines are written to the landing layer, then routed to the raw table or quarantine. The batch
    consists of complete records not yet loaded, ordered by file name and line number. The latest
    record for each order and customer is upserted. Each record gets the lowest existing product id
    that matches its description, and each new description gets an unused id.

    An interrupted run leaves no table partially written, and a rerun completes the load. Returns
    the stored orders table.
    """
    lake = Lake(spark, target)
    if missing_tables := [table.name for table in _STAR_TABLES if not lake.has(table)]:
        raise FileNotFoundError(
            f"{lake.root} has no {missing_tables}; build the lake first"
        )

    with staging(spark) as stage:
        lines = read_numbered_lines(spark, source)
        land_lines(lake, lines)
        if lake.has(LOADED_FILES):
            joined = join_dimensions(lines, "left", file_name=lake.read(LOADED_FILES))
            lines = joined.filter("line_no > coalesce(last_line_no, 0)").drop(
                "last_line_no"
            )
        lines, line_count = stage.measuring(lines, F.count("*"))
        if line_count:
            build_batch = partial(_build_silver_batch, lake, lines, seed, stage)
            batch, _ = run_concurrently(
                spark, [build_batch, partial(ingest_lines, lake, lines)]
            )
            # Insert products first so that a rerun reuses the ids already assigned to them.
            add_new_products(lake, batch)
            merges = merge_customers, merge_orders
            run_concurrently(spark, [partial(merge, lake, batch) for merge in merges])
            mark_lines_loaded(lake, lines)
    return lake.read(GOLD_ORDERS)


def mark_lines_loaded(lake: Lake, lines: DataFrame) -> None:
    """Update each file's high-water mark, recording `lines` and all earlier lines as loaded."""
    lake.amend(
        LOADED_FILES,
        lines.groupBy("file_name").agg(F.max("line_no").alias("last_line_no")),
    )


def _build_silver_batch(
    lake: Lake, lines: DataFrame, seed: int, stage: ParquetStager
) -> DataFrame:
    """Parse `lines` and return the complete records in the wide silver table's schema."""
    records = stage(parse_accepted_records(validate_lines(lines)))
    records = stage(
        complete_rows(with_delivery_dates(normalize_raw(with_line_keys(records)), seed))
    )
    enriched = join_product_ids(_resolve_product_ids(lake, records, stage), records)
    return stage(enriched.selectExpr(*SILVER_TRANSACTIONS.columns))


def _resolve_product_ids(
    lake: Lake, records: DataFrame, stage: ParquetStager
) -> DataFrame:
    """Map each distinct product description in `records` to an existing or new product_id."""
    join_keys = list(PRODUCT_DESCRIPTION_COLUMNS)
    incoming = stage(records.select(join_keys).distinct())
    existing = lake.read(GOLD_PRODUCTS).withColumnRenamed("product_name", "products")
    matched = existing.join(incoming, join_keys, "left_semi").filter(
        "product_id IS NOT NULL"
    )
    matched = stage(
        matched.groupBy(join_keys).agg(F.min("product_id").alias("product_id"))
    )
    unmatched, count = stage.measuring(
        incoming.join(matched, join_keys, "left_anti"), F.count("*")
    )
    if not count:
        return matched
    used_ids = union_all(
        lake.read(table).select("product_id") for table in _STAR_TABLES
    )
    start = find_free_id_range_start(used_ids, "product_id", count, MIN_PRODUCT_ID)
    return matched.unionByName(number_rows(unmatched, join_keys, "product_id", start))
