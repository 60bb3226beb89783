"""Row numbering and ranking without shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.fingerprints import FINGERPRINT_COLUMNS
from tillhouse.operators.joins import join_dimensions
from tillhouse.operators.profiling import with_fingerprint
from tillhouse.session import materialize

# Number of low bits that monotonically_increasing_id() uses for the position within a partition.
_POSITION_BITS = 33
# Maximum rows per file chunk when numbering duplicate rows.
_STRETCH = 2**20
# A double represents every integer exactly up to this value.
_MAX_ID = 2**53


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive `bigint` row numbers as `output_col`, from `start` in `order_by` order.

    Each sorted partition numbers its own rows, offset by the sizes of the preceding partitions.
    `order_by` must uniquely identify each row for the result to be independent of partitioning.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition = f"CAST(shiftright(_slot, {_POSITION_BITS}) AS int)"
    position = f"_slot % {2**_POSITION_BITS}"

    sizes = dict(sorted_df.groupBy(F.expr(partition)).count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number = F.expr(f"array({offsets})[{partition}] + {position}")
    return sorted_df.withColumn(output_col, row_number).drop("_slot")


def with_row_index(df: DataFrame, file_col: str, position_col: str) -> DataFrame:
    """Add `row_index`, ordered by file and position, and its exclusive upper bound `index_span`.

    Per-file offsets are joined back to avoid a global sort. Only one row per file goes through a
    single task, which is the same scale as Spark's own file listing.
    """
    file_bounds = df.groupBy(file_col).agg(
        F.min(position_col).alias("low"), F.max(position_col).alias("high")
    )
    file_span = F.col("high") - F.col("low") + 1
    offsets = file_bounds.select(
        file_col,
        (F.sum(file_span).over(Window.orderBy(file_col)) - F.col("high") - 1).alias(
            "_offset"
        ),
        F.sum(file_span).over(Window.partitionBy()).alias("index_span"),
    )
    indexed = join_dimensions(df, **{file_col: materialize(offsets)})
    return indexed.selectExpr(
        *df.columns, f"_offset + {position_col} AS row_index", "index_span"
    )


def with_content_key(
    df: DataFrame,
    file_col: str,
    position_col: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 64-bit key that hashes `columns` and the row's number among its duplicates.

    The keys are independent of the storage layout. `file_col` and `position_col` only split the
    rows into separately numbered chunks, which limits skew from heavily duplicated rows. Both
    columns are dropped from the result.
    """
    chunk_id = F.xxhash64(file_col, F.expr(f"{position_col} DIV {_STRETCH}"))
    df = with_fingerprint(
        df.withColumn("_stretch", chunk_id).drop(file_col, position_col), columns
    )
    group_cols = [*FINGERPRINT_COLUMNS, "_stretch"]
    counts = df.groupBy(group_cols).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("_stretch")
    )
    offsets = counts.select(
        *group_cols, (running_count - F.col("count")).alias("_earlier")
    )
    offsets = offsets.filter("_earlier > 0")
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy("_stretch"))
    key = F.xxhash64(
        *FINGERPRINT_COLUMNS, F.coalesce("_earlier", F.lit(0)) + row_number
    )
    return (
        df.join(offsets, group_cols, "left")
        .withColumn(output_col, key)
        .drop(*group_cols, "_earlier")
    )


def find_free_id_range_start(
    df: DataFrame, id_col: str, count: int, min_id: int = 1
) -> int:
    """Return the first of `count` consecutive ids not used by the floored values of `id_col`.

    The range starts after the highest id in use, unless it would exceed the exact integer range of
    a double. In that case, ids are bucketed by power of two and the highest sufficiently wide gap
    between buckets is used.
    """
    used_ids = df.filter(F.col(id_col).between(min_id, _MAX_ID)).select(
        F.floor(id_col).alias("id")
    )
    buckets = (
        used_ids.groupBy(F.length(F.bin("id"))).agg(F.min("id"), F.max("id")).collect()
    )
    gap_end = _MAX_ID
    for _, low, high in [*sorted(buckets, reverse=True), (0, 0, min_id - 1)]:
        if gap_end - high > count:
            return high + 1
        gap_end = low
    raise ValueError(f"{id_col} leaves no room for {count} new ids")


def first_n_by_key(df: DataFrame, key_col: str, n: int) -> DataFrame:
    """Return the first `n` rows ordered by `key_col`, which must not contain nulls.

    The cutoff is computed from the key column alone. Pushing it down as a filter lets the scan of
    the remaining columns skip Parquet row groups with no matching rows.
    """
    cutoff = df.select(key_col).orderBy(key_col).limit(n).agg(F.max(key_col)).first()[0]
    return df.filter(F.col(key_col) <= cutoff).orderBy(key_col).limit(n)


def rank_top_n(df: DataFrame, label_col: str, measure_col: str, n: int) -> DataFrame:
    """Return the rank (`place`), label and measure of the top `n` rows by `measure_col`.

    Ties are broken by label and nulls sort last. Each task computes a local top N, so the window
    only ranks the final `n` rows.
    """
    order_by = [F.desc_nulls_last(measure_col), F.asc_nulls_last(label_col)]
    top_rows = df.select(label_col, measure_col).orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
