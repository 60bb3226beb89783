"""Single-pass profiling of row counts, nulls and duplicates."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    decode_null_bitmask,
    null_bitmask,
    null_bitmask_for,
)
from tillhouse.session import create_small_df

QUARTILES = (0.25, 0.5, 0.75)


def null_counts(rows: DataFrame) -> DataFrame:
    """Return one row per column: column_name, column_no, data_type, null_count and row_count."""
    column_structs = ", ".join(
        f"('{name}' AS column_name, {position} AS column_no, '{sql_type}' AS data_type,"
        f" count(*) - count({name}) AS null_count, count(*) AS row_count)"
        for position, (name, sql_type) in enumerate(rows.dtypes, start=1)
    )
    return rows.selectExpr(f"array({column_structs}) AS counts").select(
        F.inline("counts")
    )


class RowMetrics(NamedTuple):
    """Observed row count, per-column null counts and total row weight."""

    rows: int
    nulls: dict[str, int]
    weight: int


class NullCountObserver:
    """Collects the row count and null counts for `columns` during the first action on `self.rows`.

    No extra scan is needed. When observed in the action's final stage, the counts are also
    unaffected by task retries.
    """

    def __init__(self, rows: DataFrame, columns: Iterable[str], weight: str = "1"):
        self._columns = list(columns)
        self._observation = Observation()
        count_exprs = ", ".join(f"count({name})" for name in ["*", *self._columns])
        metrics_expr = F.expr(f"array(sum({weight}), {count_exprs}) AS counts")
        self.rows = rows.observe(self._observation, metrics_expr)

    def result(self) -> RowMetrics:
        weight, row_count, *non_null_counts = (
            count or 0 for count in self._observation.get["counts"]
        )
        return RowMetrics(
            row_count,
            {name: row_count - n for name, n in zip(self._columns, non_null_counts)},
            weight,
        )


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare as equal."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def profile_column_sets(
    rows: DataFrame, column_sets: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count total and distinct rows for several column sets in a single scan.

    Returns table_name, null_columns, row_count and distinct_rows for each column set and each null
    pattern found in it. The pattern with no nulls is always included. Only fingerprints are
    shuffled, not full rows.
    """
    all_cols, struct_exprs = rows.columns, []
    for name, columns in column_sets.items():
        null_mask = f"nulls & {null_bitmask_for(columns, all_cols)}"
        hash_exprs = ", ".join(fingerprint(columns, null_mask))
        struct_exprs.append(
            f"('{name}' AS table_name, {null_mask} AS nulls, {hash_exprs})"
        )
    bitmask_df = rows.withColumn("nulls", F.expr(null_bitmask(all_cols)))
    distinct_df = count_row_occurrences(
        bitmask_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    )

    counts_df = distinct_df.selectExpr(
        "table_name", "nulls", "copies", "1L AS versions"
    )
    zeros_df = create_small_df(
        rows.sparkSession,
        [(name, 0, 0, 0) for name in column_sets],
        counts_df.schema.toDDL(),
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy("table_name", "nulls")
        .agg(
            F.sum("copies").alias("row_count"), F.sum("versions").alias("distinct_rows")
        )
        .withColumn("null_columns", F.expr(decode_null_bitmask("nulls", all_cols)))
        .drop("nulls")
    )


def with_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the `FINGERPRINT_COLUMNS`, computed over `columns`."""
    bitmask_df = rows.withColumn("_nulls", F.expr(null_bitmask(columns)))
    return bitmask_df.selectExpr(*rows.columns, *fingerprint(columns, "_nulls"))


def select_fingerprints(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and a full-row fingerprint that can replace the row in counts."""
    return with_fingerprint(rows, rows.columns).select(
        *passthrough_cols, *FINGERPRINT_COLUMNS
    )


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one row."""
    return count_row_occurrences(rows.select(key)).filter("copies > 1")


def describe_dates(rows: DataFrame, group_col: str, date_col: str) -> DataFrame:
    """Return per-group row and date counts, min and max dates, mean and exact quartiles.

    The mean and quartiles are in days since the Unix epoch. Quartiles are computed from daily row
    counts, so each group buffers at most one value per calendar day.
    """
    daily_counts_df = count_row_occurrences(
        rows.select(group_col, date_col)
    ).withColumn("day", F.unix_date(date_col))
    non_null_count = F.sum(F.when(F.isnotnull(date_col), F.col("copies")))
    summary_df = daily_counts_df.groupBy(group_col).agg(
        F.sum("copies").alias("row_count"),
        F.coalesce(non_null_count, F.lit(0)).alias("date_count"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
        (F.sum(F.col("day") * F.col("copies")) / non_null_count).alias("mean_day"),
        F.percentile("day", QUARTILES, F.col("copies")).alias("quartiles"),
    )
    quartile_names = ("q1_day", "median_day", "q3_day")
    quartiles = {name: F.get("quartiles", i) for i, name in enumerate(quartile_names)}
    return summary_df.withColumns(quartiles).drop("quartiles")
