"""Validation and parsing rules for landed CSV lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import ANY_FIELD, matches_field_patterns, split_fields
from tillhouse.functions.missing import MISSING_TEXTS, is_missing_text, unless_missing
from tillhouse.functions.numbers import SHORT_NUMBER, is_plain_number, number_in
from tillhouse.tables import LINE_KEY, RAW_COLUMNS

# SQL expressions that extract each raw column's string value from the `fields` array.
FIELD_EXPRS = {
    name: f"get(fields, {position})" for position, name in enumerate(RAW_COLUMNS)
}

_IS_DATA_LINE = "line_no != 1 AND line_text != ''"
_IS_WELL_FORMED = matches_field_patterns("line_text", [ANY_FIELD] * len(RAW_COLUMNS))
_IS_REJECTED = "outcome IN ('shape', 'number')"


def parse_well_formed_records(lines: DataFrame) -> DataFrame:
    """Parse lines with valid quoting and the expected field count into a `fields` string array."""
    return _with_fields(lines.filter(f"{_IS_DATA_LINE} AND {_IS_WELL_FORMED}"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `outcome`: 'skipped' for headers and empty lines, 'accepted', or the rejection reason.

    A single regex accepts nearly all valid lines. Only the rest are split and validated per field.
    """
    outcome = f"""CASE WHEN NOT ({_IS_DATA_LINE}) THEN 'skipped'
                       WHEN {_has_only_short_numbers()} THEN 'accepted'
                       WHEN NOT ({_IS_WELL_FORMED}) THEN 'shape'
                       WHEN {_has_unparseable_number()} THEN 'number'
                       ELSE 'accepted' END"""
    return lines.withColumn("outcome", F.expr(outcome))


def parse_accepted_records(validated: DataFrame) -> DataFrame:
    """Parse accepted lines into typed raw records, converting missing-value markers to null."""
    columns = []
    for name, sql_type in RAW_COLUMNS.items():
        convert = unless_missing if sql_type == "string" else number_in
        columns.append(f"{convert(FIELD_EXPRS[name], sql_type)} AS {name}")
    return _with_fields(validated.filter("outcome = 'accepted'")).selectExpr(
        *LINE_KEY, *columns
    )


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return rejected lines with their original text and rejection `reason`."""
    return validated.filter(_IS_REJECTED).selectExpr(
        *LINE_KEY, "line_text", "outcome AS reason"
    )


def file_tallies(validated: DataFrame) -> DataFrame:
    """Count accepted, rejected and skipped lines per file."""
    return validated.groupBy("file_name").agg(
        F.expr("count_if(outcome = 'accepted') AS accepted_lines"),
        F.expr(f"count_if({_IS_REJECTED}) AS rejected_lines"),
        F.expr("count_if(outcome = 'skipped') AS skipped_lines"),
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", F.expr(split_fields("line_text")))


def _has_only_short_numbers() -> str:
    missing_pattern = "|".join(map(re.escape, MISSING_TEXTS))
    patterns = (
        (
            ANY_FIELD
            if sql_type == "string"
            else f"(?:{SHORT_NUMBER[sql_type]}|{missing_pattern})"
        )
        for sql_type in RAW_COLUMNS.values()
    )
    return matches_field_patterns("line_text", patterns)


def _has_unparseable_number() -> str:
    is_valid = f"""CASE WHEN kind = 'string' OR {is_missing_text("field")} THEN true
                        WHEN kind = 'int' THEN {is_plain_number("field", "int")}
                        ELSE {is_plain_number("field", "double")} END"""
    fields = split_fields("line_text")
    sql_types = f"array{tuple(RAW_COLUMNS.values())}"
    return f"array_contains(zip_with({fields}, {sql_types}, (field, kind) -> {is_valid}), false)"
