"""Build the four silver tables. Each drops rows with missing values in its own columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import nullify_missing, truncate_columns
from tillhouse.operators.profiling import (
    NullCountObserver,
    RowMetrics,
    count_row_occurrences,
    select_fingerprints,
)
from tillhouse.operators.ranking import with_row_index
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.lake import StagedLoad, Lake
from tillhouse.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    BRONZE_RECORDS,
    BRONZE_TRANSACTIONS,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    SILVER_TRANSACTIONS,
    INTEGER_COLUMNS,
    Table,
)

# Reference year for the recorded customer ages.
AS_OF_YEAR = 2025

_SILVER_TO_BRONZE_SPLIT = {
    SILVER_CUSTOMERS: BRONZE_CUSTOMERS,
    SILVER_ORDERS: BRONZE_ORDERS,
    SILVER_PRODUCTS: BRONZE_PRODUCTS,
}


def complete_rows(bronze: DataFrame) -> DataFrame:
    """Cast the integer columns, with out-of-range values becoming null, and drop rows with nulls."""
    return truncate_columns(bronze, INTEGER_COLUMNS | {"birth_year": "int"}).dropna()


def with_file_order_index(df: DataFrame, file_format: str) -> DataFrame:
    """Add row_index to a file-backed DataFrame, ordered by file path, then position in the file."""
    if file_format == "parquet":
        with_position = df.selectExpr(
            "*", "_metadata.file_path", "_metadata.row_index AS place"
        )
    else:
        # Each CSV file is read by a single task, so the generated ids follow record order.
        position_exprs = "_metadata.file_path", "monotonically_increasing_id() AS place"
        with_position = materialize(df.selectExpr("*", *position_exprs))
    return with_row_index(with_position, "file_path", "place").selectExpr(
        *df.columns, "row_index"
    )


def silver_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Build the silver layer from bronze, overwriting any existing one, and return its wide table.

    Splits missing from bronze are derived from the wide table. Each table's report records input,
    duplicate and dropped row counts, and null counts per column before and after cleaning. The wide
    table preserves bronze's row_index, or generates one in file order if bronze has none.
    """
    bronze = Lake(spark, source)
    lake = Lake(spark, target)
    wide_df = bronze.read_checked(BRONZE_TRANSACTIONS)
    writes = [partial(_stage_wide, bronze, lake)]
    for table, split in _SILVER_TO_BRONZE_SPLIT.items():
        df = bronze.read(split) if bronze.has(split) else wide_df
        report = bronze.version(split).report
        distinct = (
            "distinct_rows" in report and report["distinct_rows"] == report["rows"]
        )
        writes.append(partial(_stage_split, lake, table, df, as_of_year, distinct))
    for staged in run_concurrently(spark, writes):
        staged.commit()
    return lake.read(SILVER_TRANSACTIONS).drop("row_index")


def silver_customer_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Write deduplicated, complete customer rows with integer ids and a derived birth year."""
    return _write_split(
        Lake(spark, source), Lake(spark, target), SILVER_CUSTOMERS, as_of_year
    )


def silver_order_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated, complete order rows with integer ids."""
    return _write_split(Lake(spark, source), Lake(spark, target), SILVER_ORDERS)


def silver_product_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated, complete product rows with integer ids."""
    return _write_split(Lake(spark, source), Lake(spark, target), SILVER_PRODUCTS)


def _write_split(
    source_lake: Lake, lake: Lake, table: Table, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    staged = _stage_split(
        lake, table, source_lake.read(BRONZE_TRANSACTIONS), as_of_year
    )
    staged.commit()
    return staged.read()


def _stage_wide(bronze: Lake, lake: Lake) -> StagedLoad:
    """Stage the wide table. Duplicates are kept, so only fingerprints are shuffled to count them."""
    df = bronze.read(BRONZE_TRANSACTIONS)
    version = bronze.version(BRONZE_TRANSACTIONS)

    def write() -> tuple[StagedLoad, RowMetrics]:
        if "row_index" in version.columns:
            indexed = bronze.read(BRONZE_RECORDS)
        else:
            indexed = with_file_order_index(df, version.file_format)
        observer = NullCountObserver(nullify_missing(indexed), df.columns)
        return (
            lake.stage(SILVER_TRANSACTIONS, complete_rows(observer.rows)),
            observer.result(),
        )

    if "distinct_rows" in version.report:
        return _with_cleaning_metrics(*write(), version.report["distinct_rows"])
    count_distinct = select_fingerprints(nullify_missing(df)).distinct().count
    (staged, input_metrics), distinct_rows = run_concurrently(
        lake.spark, [write, count_distinct]
    )
    return _with_cleaning_metrics(staged, input_metrics, distinct_rows)


def _stage_split(
    lake: Lake, table: Table, bronze: DataFrame, as_of_year: int, distinct: bool = False
) -> StagedLoad:
    """Stage a split, removing and counting duplicates in one shuffle unless already `distinct`."""
    columns = _SILVER_TO_BRONZE_SPLIT[table].columns
    df = nullify_missing(bronze.selectExpr(*columns))
    deduplicated = (
        df.withColumn("copies", F.lit(1)) if distinct else count_row_occurrences(df)
    )
    observer = NullCountObserver(deduplicated, columns, weight="copies")
    df = observer.rows.drop("copies")
    if "birth_year" in table.columns:
        df = df.withColumn("birth_year", as_of_year - F.col("age"))
    staged = lake.stage(table, complete_rows(df))
    input_metrics = observer.result()
    return _with_cleaning_metrics(
        staged, input_metrics, distinct_rows=input_metrics.rows
    )


def _with_cleaning_metrics(
    staged: StagedLoad, input_metrics: RowMetrics, distinct_rows: int
) -> StagedLoad:
    return staged.noting(
        rows_read=input_metrics.weight,
        rows_repeated=input_metrics.weight - distinct_rows,
        rows_dropped=input_metrics.weight - staged.report["rows"],
        missing_before=input_metrics.nulls,
    )
