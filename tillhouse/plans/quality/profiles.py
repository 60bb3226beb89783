"""Table profiles: schemas, missing values, duplicates, date distributions and row counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import truncate_to_integer
from tillhouse.operators.columns import union_all
from tillhouse.operators.profiling import (
    profile_column_sets,
    describe_dates,
    null_counts,
)
from tillhouse.operators.ranking import first_n_by_key
from tillhouse.plans.bronze.splits import read_wide_bronze
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    BRONZE_TRANSACTIONS,
    GOLD_TABLES,
    RAW_TRANSACTIONS,
    SILVER_TRANSACTIONS,
)

YEAR_SUMMARY_COLUMNS = {
    "txn_year": "int",
    "row_count": "bigint",
    "date_count": "bigint",
    "min_date": "date",
    "max_date": "date",
    "mean_day": "double",
    "q1_day": "double",
    "median_day": "double",
    "q3_day": "double",
}

_WIDE_TABLES = (
    RAW_TRANSACTIONS.name,
    BRONZE_TRANSACTIONS.name,
    SILVER_TRANSACTIONS.name,
)
_BRONZE_COLUMN_SETS = {
    "wide": BRONZE_TRANSACTIONS.columns,
    "customer": BRONZE_CUSTOMERS.columns,
    "order": BRONZE_ORDERS.columns,
    "product": BRONZE_PRODUCTS.columns,
}


def schema_report(
    spark: SparkSession, source: str, *, tables: Sequence[str] = _WIDE_TABLES
) -> DataFrame:
    """Report the position, type and non-null count of each column in `tables`.

    NaN counts as null. All strings count as non-null, including 'NA' and the empty string.
    """
    lake = Lake(spark, source)
    counts = {}
    for table in map(lake.table_named, tables):
        df = lake.read(table)
        double_columns = [name for name, sql_type in df.dtypes if sql_type == "double"]
        counts[table.name] = null_counts(df.replace(math.nan, None, double_columns))
    return _union_with_table_name(counts).selectExpr(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "row_count - null_count AS non_null_count",
    )


def bronze_missing_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values per column in wide bronze and its three deduplicated splits."""
    map_entries = ", ".join(
        f"'{name}', array{tuple(columns)}"
        for name, columns in _BRONZE_COLUMN_SETS.items()
    )
    per_column = profile_column_sets(
        read_wide_bronze(Lake(spark, source)), _BRONZE_COLUMN_SETS
    ).selectExpr(
        "table_name",
        f"explode(map({map_entries})[table_name]) AS column_name",
        "null_columns",
        "if(table_name = 'wide', row_count, distinct_rows) AS counted",
    )
    return per_column.groupBy("table_name", "column_name").agg(
        F.expr(
            "sum(if(array_contains(null_columns, column_name), counted, 0)) AS missing_count"
        ),
        F.sum("counted").alias("row_count"),
    )


def bronze_duplicate_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicates in wide bronze and its three column sets, overall and in complete rows."""
    profile = profile_column_sets(
        read_wide_bronze(Lake(spark, source)), _BRONZE_COLUMN_SETS
    ).selectExpr(
        "*",
        "row_count - distinct_rows AS repeats",
        "size(null_columns) = 0 AS complete",
    )
    return profile.groupBy("table_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(repeats) AS duplicate_rows"),
        F.expr("sum(row_count) FILTER (WHERE complete) AS complete_rows"),
        F.expr("sum(repeats) FILTER (WHERE complete) AS complete_duplicate_rows"),
    )


def gold_null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls per column in the four gold tables. NaN and 'NA' count as non-null."""
    lake = Lake(spark, source)
    counts = _union_with_table_name(
        {table.name: null_counts(lake.read(table)) for table in GOLD_TABLES}
    )
    return counts.select("table_name", "column_name", "null_count", "row_count")


def rows_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count bronze rows per year label, largest first, to check the size of the synthetic year."""
    transactions = _with_integer_years(Lake(spark, source).read(BRONZE_TRANSACTIONS))
    counts = transactions.groupBy("txn_year").agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), "txn_year")


def describe_dates_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, min, max, mean and exact quartiles of order dates per bronze year label."""
    return summarize_years(Lake(spark, source).read(BRONZE_TRANSACTIONS)).drop(
        "row_count"
    )


def table_preview(
    spark: SparkSession,
    source: str,
    *,
    table: str = SILVER_TRANSACTIONS.name,
    rows: int = 5,
) -> DataFrame:
    """Return the first `rows` rows of a stored table, independent of its storage layout.

    Rows are ordered by row_index if present, otherwise by all columns from left to right.
    """
    lake = Lake(spark, source)
    table_def = lake.table_named(table)
    df = lake.read(table_def)
    if "row_index" not in table_def.columns:
        return df.orderBy(*table_def.columns).limit(rows)
    if lake.version(table_def).file_format == "csv":
        return df.orderBy("row_index").limit(rows)
    return first_n_by_key(df, "row_index", rows)


def summarize_years(transactions: DataFrame) -> DataFrame:
    """Compute `YEAR_SUMMARY_COLUMNS` per year label for raw or bronze transactions."""
    return describe_dates(_with_integer_years(transactions), "txn_year", "txn_date")


def _with_integer_years(transactions: DataFrame) -> DataFrame:
    df = transactions.withColumn("txn_year", truncate_to_integer("txn_year", "int"))
    return df.filter("txn_year IS NOT NULL")


def _union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
