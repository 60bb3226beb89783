"""Load silver tables that were prepared outside the lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.inference import with_inferred_types
from tillhouse.operators.profiling import null_counts
from tillhouse.operators.ranking import with_row_index
from tillhouse.plans.silver.build import with_file_order_index
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import column_name, read_csv_by_header, read_header
from tillhouse.sources.lake import Lake
from tillhouse.tables import SILVER_COLUMNS, SILVER_TRANSACTIONS

# Split directory -> whether to infer column types. Customer columns stay strings so that phone
# numbers and zip codes are not inferred as numeric.
SPLIT_IS_TYPED = {"customer": False, "order": True, "product": True}

# Upstream export header -> column name, where the two differ by more than case and spaces.
EXPORT_HEADER_ALIASES = {
    "name": "full_name",
    "state": "state_name",
    "date": "txn_date",
    "year": "txn_year",
    "month": "txn_month",
    "time": "txn_time",
}


def load_silver_csv(spark: SparkSession, source: str) -> DataFrame:
    """Load the wide silver table from CSV files at `source` exported by a desktop tool.

    These files have an unnamed index column and headers like 'Ship Date'. The explicit schema avoids
    an inference pass and keeps times and phone numbers as strings. A missing column is an error.
    """
    return read_csv_by_header(spark, source, SILVER_COLUMNS, EXPORT_HEADER_ALIASES)


def import_silver_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the wide silver table with the CSV files at `source`, for a gold build or merge.

    Rows are ordered by file path, then by the files' unnamed index column if present.
    """
    if "" in read_header(spark, source):
        columns = SILVER_COLUMNS | {"place": "bigint"}
        with_position = read_csv_by_header(
            spark, source, columns, EXPORT_HEADER_ALIASES | {"": "place"}
        )
        indexed = with_row_index(
            with_position.select("*", "_metadata.file_path"), "file_path", "place"
        )
    else:
        indexed = with_file_order_index(load_silver_csv(spark, source), "csv")
    return Lake(spark, target).replace(SILVER_TRANSACTIONS, indexed)


def load_silver_split(
    spark: SparkSession, source: str, *, table: str = "order"
) -> DataFrame:
    """Load the CSV files in `source`/customer, /order or /product without an explicit schema.

    Drops the unnamed index column and normalizes headers to snake_case. Order and product columns
    get the narrowest types that fit all records. When run as a command, this only previews the data.
    """
    if table not in SPLIT_IS_TYPED:
        raise ValueError(f"table must be one of {list(SPLIT_IS_TYPED)}")
    path = f"{source}/{table}"
    column_names = map(column_name, filter(None, read_header(spark, path)))
    raw_df = read_csv_by_header(spark, path, dict.fromkeys(column_names, "string"))
    return with_inferred_types(raw_df) if SPLIT_IS_TYPED[table] else raw_df


def silver_splits_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the customer, order and product files under `source`, and profile each column."""
    loads = [
        partial(load_silver_split, spark, source, table=table)
        for table in SPLIT_IS_TYPED
    ]
    column_profiles = union_all(
        null_counts(df).withColumn("table_name", F.lit(table))
        for table, df in zip(SPLIT_IS_TYPED, run_concurrently(spark, loads))
    )
    return column_profiles.selectExpr(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "row_count - null_count AS non_null_count",
    )
