"""Ingest source CSV exports. Each line is keyed by file and line number and loaded only once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import union_all
from tillhouse.operators.merging import build_key_range_filter, unseen
from tillhouse.plans.landing.records import (
    parse_accepted_records,
    validate_lines,
    select_rejected_lines,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.text_lines import read_numbered_lines
from tillhouse.tables import LANDING_LINES, LINE_KEY, QUARANTINE, RAW_RECORDS, Table


def land_csv_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append lines from the CSV file or directory at `source` to the landing table.

    Files are identified by their path relative to `source`. Reloading a file appends only new
    lines. If a previously landed line has changed, the job fails without writing anything.
    """
    lake = Lake(spark, target)
    land_lines(lake, read_numbered_lines(spark, source))
    return lake.read(LANDING_LINES)


def raw_csv_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load landed lines into the typed raw table and quarantine malformed records.

    Rejected lines are stored with a reason. Lines stored by an earlier run are skipped, so reruns
    are idempotent, even after an interruption. Returns the raw table.
    """
    lake = Lake(spark, target)
    ingest_lines(lake, Lake(spark, source).read(LANDING_LINES))
    return lake.read(RAW_RECORDS)


def raw_csv_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine records that fail validation so they can be corrected upstream.

    The reason is 'shape' for bad quoting or a wrong field count, and 'number' for a numeric field
    that is neither missing nor a plain number that fits its type. Returns the quarantine table.
    """
    lake = Lake(spark, target)
    lines = _exclude_stored_lines(
        lake, [QUARANTINE], Lake(spark, source).read(LANDING_LINES)
    )
    lake.append(QUARANTINE, select_rejected_lines(validate_lines(lines)))
    return lake.read(QUARANTINE)


def land_lines(lake: Lake, lines: DataFrame) -> None:
    """Append new lines to the landing table, failing if an existing line's text has changed."""
    if lake.has(LANDING_LINES):
        join_keys = list(LINE_KEY)
        existing = lake.read(LANDING_LINES).filter(
            build_key_range_filter(lines, "file_name")
        )
        existing = existing.join(
            lines.select("file_name").distinct(), "file_name", "left_semi"
        )
        existing = existing.selectExpr(*join_keys, "xxhash64(line_text) AS known")
        joined = materialize(lines.join(existing, join_keys, "left"))
        if changed := joined.filter("known != xxhash64(line_text)").first():
            raise ValueError(
                f"line {changed.line_no} of {changed.file_name} was landed before with other text;"
                " deliver a corrected file under a new path"
            )
        lines = joined.filter("known IS NULL")
        if lines.isEmpty():
            return
    lake.append(LANDING_LINES, lines)


def ingest_lines(lake: Lake, lines: DataFrame) -> None:
    """Route lines to the raw or quarantine table, skipping those already in either."""
    validated = validate_lines(
        _exclude_stored_lines(lake, [RAW_RECORDS, QUARANTINE], lines)
    )
    run_concurrently(
        lake.spark,
        [
            partial(lake.append, RAW_RECORDS, parse_accepted_records(validated)),
            partial(lake.append, QUARANTINE, select_rejected_lines(validated)),
        ],
    )


def _exclude_stored_lines(
    lake: Lake, tables: list[Table], lines: DataFrame
) -> DataFrame:
    """Filter out lines already stored in `tables` to avoid validating them again."""
    stored_keys = [
        lake.read(table).select(*LINE_KEY) for table in tables if lake.has(table)
    ]
    return (
        materialize(unseen(lines, union_all(stored_keys), list(LINE_KEY)))
        if stored_keys
        else lines
    )
