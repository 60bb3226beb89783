"""Merge batches of updates into a target table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.cleaning import first_per_key
from tillhouse.operators.columns import union_all

_KEY_RANGES = 16
# Log-scale buckets per power of two for integer keys, giving at most 32,000 buckets in total.
_BUCKETS_PER_OCTAVE = 256


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return `target_df` with `updates_df` upserted, matching on `key` with null-safe equality.

    Both sides must have one row per key, which also rules out join skew.
    """
    return unchanged_rows(target_df, updates_df, key).unionByName(updates_df)


def latest_per_key(batches: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's row from the last batch containing it. Keys must be unique per batch."""
    if len(batches) == 1:
        return batches[0]
    combined_df = union_all(
        df.withColumn("_age", F.lit(age)) for age, df in enumerate(reversed(batches))
    )
    return first_per_key(combined_df, key, ["_age"]).drop("_age")


def unchanged_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `target_df` that upserting `updates_df` would leave unchanged."""
    return _join_on_key(target_df, updates_df, key, "left_anti")


def changed_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `target_df` that upserting `updates_df` would replace."""
    return _join_on_key(
        target_df.filter(build_key_range_filter(updates_df, key)),
        updates_df,
        key,
        "left_semi",
    )


def unseen(
    incoming_df: DataFrame, target_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the rows of `incoming_df` whose key is not in `target_df`.

    Only target keys within the batch's key ranges are read. A semi-join then narrows them to the
    incoming keys, since a direct anti-join would have to shuffle them all.
    """
    candidate_keys_df = target_df.filter(
        build_key_range_filter(incoming_df, key_cols[0])
    ).select(*key_cols)
    return incoming_df.join(
        candidate_keys_df.join(incoming_df.select(*key_cols), key_cols, "left_semi"),
        key_cols,
        "left_anti",
    )


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that covers every value of `key` in `batch_df`.

    Predicate pushdown lets the Parquet reader skip a large table's row groups outside the ranges.
    Integer keys are split at their largest gaps, so a single outlier does not widen a range.
    """
    key_col, bucket = F.col(key), F.isnull(key)
    if isinstance(batch_df.schema[key].dataType, IntegralType):
        bucket = F.signum(key_col) * F.floor(
            _BUCKETS_PER_OCTAVE * F.log2(F.abs(key_col * 1.0) + 1)
        )
    bucket_stats = (
        batch_df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    )
    bounds = sorted((low, high) for _, low, high in bucket_stats if low is not None)

    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i][0] - bounds[i - 1][1]
    )
    splits = sorted({0, *indices_by_gap[1 - _KEY_RANGES :], len(bounds)})
    range_filters = (
        key_col.between(bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(splits)
    )
    return reduce(
        operator.or_,
        range_filters,
        key_col.isNull() & F.lit(len(bounds) < len(bucket_stats)),
    )


def _join_on_key(
    target_df: DataFrame, updates_df: DataFrame, key: str, how: str
) -> DataFrame:
    update_keys_df = updates_df.select(F.col(key).alias("_changed"))
    return target_df.join(update_keys_df, F.equal_null(key, "_changed"), how)
