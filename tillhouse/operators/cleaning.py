"""Missing-value normalization, integer truncation and deduplication by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.missing import unless_missing
from tillhouse.functions.numbers import truncate_to_integer


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace NaN and missing-value strings with null, so downstream steps only handle nulls."""
    return df.selectExpr(
        *(f"{unless_missing(name, sql_type)} AS {name}" for name, sql_type in df.dtypes)
    )


def truncate_columns(df: DataFrame, integer_types: Mapping[str, str]) -> DataFrame:
    """Truncate the given columns to integers, if present. Values that do not fit become null."""
    existing_cols = [name for name in df.columns if name in integer_types]
    return df.withColumns(
        {name: truncate_to_integer(name, integer_types[name]) for name in existing_cols}
    )


def nulls_last_sort_keys(column: str) -> list[Column]:
    """Return sort keys that order `column` ascending with nulls last."""
    return [F.isnull(column), F.col(column)]


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by`. Null keys form one group.

    The remaining columns break ties, so the result does not depend on input order or partitioning.
    Partial aggregation shuffles only one row per key per task, even for skewed keys.
    """
    value_cols = ", ".join(name for name in df.columns if name != key)
    ranked_row = F.struct(
        F.struct(*order_by).alias("rank"), F.expr(f"struct({value_cols}) AS row")
    )
    deduped_df = df.groupBy(key).agg(F.min(ranked_row).alias("first"))
    return deduped_df.selectExpr(key, "first.row.*").selectExpr(*df.columns)
