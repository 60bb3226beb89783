"""Build the wide bronze table and its deduplicated customer, order and product splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.profiling import select_fingerprints
from tillhouse.plans.bronze.delivery import with_delivery_dates
from tillhouse.plans.bronze.product_ids import (
    assign_product_ids,
    with_random_product_ids,
    join_product_ids,
)
from tillhouse.plans.bronze.raw import normalize_raw, read_keyed_transactions
from tillhouse.plans.bronze.splits import extract_split
from tillhouse.plans.bronze.synthetic import (
    SyntheticYear,
    with_unique_synthetic_ids,
    with_synthetic_year,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.staging import staging
from tillhouse.tables import BRONZE_RECORDS, BRONZE_SPLITS, BRONZE_TRANSACTIONS


def bronze_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    year: SyntheticYear = SyntheticYear(),
    seed: int = 1,
    fresh_order_ids: bool = False,
    id_per_product: bool = False,
) -> DataFrame:
    """Build the bronze layer from the raw transactions, overwriting any existing tables.

    Adds a synthetic year, ship and delivery dates, and product ids. With `fresh_order_ids`,
    synthetic rows get unique transaction ids, so they survive deduplication and reach gold. With
    `id_per_product`, each distinct product gets one id; otherwise each row gets a random id.

    Random values are deterministic per row, so the four tables are consistent. The wide table is
    written with a row_index in ingestion order and returned without it. Each table's report records
    its distinct row count, which saves the silver build a scan of the CSV files.
    """
    source_lake = Lake(spark, source)
    target_lake = Lake(spark, target)
    with staging(spark) as stage:
        transactions = normalize_raw(
            read_keyed_transactions(source_lake, stage, indexed=True)
        )
        wide_df = with_delivery_dates(
            with_synthetic_year(transactions, year, seed), seed
        )
        if fresh_order_ids:
            wide_df = with_unique_synthetic_ids(wide_df)
        if id_per_product:
            wide_df = stage(join_product_ids(assign_product_ids(transactions), wide_df))
        else:
            wide_df = with_random_product_ids(wide_df, seed)

        splits = {split: extract_split(wide_df, split) for split in BRONZE_SPLITS}
        stage_tables = partial(
            target_lake.stage_all, {BRONZE_RECORDS: wide_df, **splits}
        )
        count_distinct = (
            select_fingerprints(wide_df.selectExpr(*BRONZE_TRANSACTIONS.columns))
            .distinct()
            .count
        )
        staged_writes, wide_distinct_count = run_concurrently(
            spark, [stage_tables, count_distinct]
        )
    for staged in staged_writes:
        distinct_count = (
            staged.report["rows"] if staged.table in splits else wide_distinct_count
        )
        staged.noting(distinct_rows=distinct_count).commit()
    return target_lake.read(BRONZE_TRANSACTIONS)
