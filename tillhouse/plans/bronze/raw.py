"""Read and normalize raw transactions for the bronze jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import move_to_year, parse_date
from tillhouse.functions.draws import DRAW_KEY
from tillhouse.functions.missing import is_missing
from tillhouse.operators.cleaning import nullify_missing
from tillhouse.operators.ranking import with_content_key, with_row_index
from tillhouse.sources.lake import Lake
from tillhouse.sources.staging import ParquetStager
from tillhouse.tables import LINE_KEY, RAW_COLUMNS, RAW_RECORDS, RAW_TRANSACTIONS


def read_keyed_transactions(
    lake: Lake,
    stage: ParquetStager | None = None,
    names: Sequence[str] = tuple(RAW_COLUMNS),
    indexed: bool = False,
) -> DataFrame:
    """Read the `names` columns of the raw table, adding `DRAW_KEY` and, if `indexed`, a row index.

    Keys depend only on the data, not on its storage layout. Ingested records are keyed by source
    file name and line number. Externally written tables are keyed by content, which requires a
    shuffle, and indexed in storage order. Pass `stage` to avoid repeating that shuffle when the
    result is read more than once.
    """
    raw_df = lake.read_checked(RAW_TRANSACTIONS)
    records = lake.read(RAW_RECORDS)
    if records.filter("file_name IS NULL OR line_no IS NULL").isEmpty():
        return with_line_keys(records.select(*LINE_KEY, *names), indexed)
    with_metadata = raw_df.selectExpr(
        *names, "_metadata.file_path", "_metadata.row_index AS place"
    )
    if indexed:
        with_metadata = with_row_index(with_metadata, "file_path", "place")
    keyed = with_content_key(with_metadata, "file_path", "place", names, DRAW_KEY)
    return stage(keyed) if stage else keyed


def with_line_keys(records: DataFrame, indexed: bool = True) -> DataFrame:
    """Replace file_name and line_no with a derived `DRAW_KEY` and, if `indexed`, a row index."""
    if indexed:
        records = with_row_index(records, *LINE_KEY)
    return records.withColumn(DRAW_KEY, F.xxhash64(*LINE_KEY)).drop(*LINE_KEY)


def normalize_raw(raw_df: DataFrame) -> DataFrame:
    """Parse order dates and convert missing values to null."""
    return nullify_missing(raw_df.withColumn("txn_date", parse_date("txn_date")))


def parse_and_shift_dates(
    spark: SparkSession, source: str, *, year: int = 2025
) -> DataFrame:
    """Parse the raw order dates and shift them to `year`, flagging missing and invalid ones."""
    parsed = (
        Lake(spark, source)
        .read(RAW_TRANSACTIONS)
        .withColumn("parsed", parse_date("txn_date"))
    )
    status = (
        F.when(F.isnotnull("parsed"), "parsed")
        .when(F.expr(is_missing("txn_date", "string")), "missing")
        .otherwise("invalid")
    )
    return parsed.select(
        F.expr("nanvl(transaction_id, NULL) AS transaction_id"),
        F.col("txn_date").alias("date_text"),
        F.col("parsed").alias("parsed_date"),
        move_to_year("parsed", year).alias("shifted_date"),
        status.alias("status"),
    )
