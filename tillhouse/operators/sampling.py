"""Exact-size sampling with replacement, without shuffling the input rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import DRAW_KEY, poisson_quantile, random_bits, uniform
from tillhouse.operators.ranking import number_rows

# Flag column that distinguishes sampled copies from their source rows.
IS_SAMPLED = "is_drawn"
# Copy number column: 0 for the source row, 1 and up (possibly with gaps) for its copies.
COPY_NO = "copy_no"

_HISTOGRAM_BUCKETS = 1024
_MAX_SORT_ROWS = 20_000


def append_sample(
    df: DataFrame, condition: Column, population_size: int, sample_size: int, seed: int
) -> DataFrame:
    """Append exactly `sample_size` rows to `df`, sampled uniformly with replacement.

    The sample is taken from the `population_size` rows that match `condition`.

    `DataFrame.sample` gives each row a Poisson-distributed number of copies, so its size is only
    approximate. This function oversamples slightly in the same way, assigns each copy a random key
    and keeps the `sample_size` lowest keys. Finding the cutoff reads only the keys. The source rows
    and their copies are then produced in a single scan.

    `df` must have a unique `DRAW_KEY` column. The sample depends only on that key and the seed, and
    each sampled row gets a new `DRAW_KEY`.
    """
    if sample_size == 0:
        return df.withColumns({COPY_NO: F.lit(0), IS_SAMPLED: F.lit(False)})
    combined = _oversample(df, condition, population_size, sample_size, seed)
    # The surplus almost never reaches twice its mean, so the cutoff is at the top of the key range.
    likely_from = int(
        2**63 * sample_size / (sample_size + 2 * _oversampling_margin(sample_size))
    )
    cutoff = find_nth_lowest_key(
        combined.filter(condition & F.col(IS_SAMPLED)),
        sample_size,
        likely_from=likely_from,
    )
    return combined.filter(~F.col(IS_SAMPLED) | (F.col(DRAW_KEY) <= cutoff))


def numbered_sample(
    df: DataFrame,
    population_size: int,
    sample_size: int,
    seed: int,
    output_col: str,
    start: int,
) -> DataFrame:
    """Sample from all of `df` as in `append_sample`, returning only the sampled rows.

    Rows are numbered from `start` in `output_col`. Numbering already sorts the copies by key, so
    no separate cutoff search is needed.
    """
    if sample_size == 0:
        return df.filter(F.lit(False)).withColumn(
            output_col, F.lit(start).cast("bigint")
        )
    source_df = df.withColumn("_source", F.col(DRAW_KEY))
    copies = _oversample(
        source_df, F.lit(True), population_size, sample_size, seed
    ).filter(IS_SAMPLED)
    numbered = number_rows(
        copies.drop(IS_SAMPLED, COPY_NO), [DRAW_KEY, "_source"], output_col, start
    )
    return numbered.filter(F.col(output_col) < start + sample_size).drop("_source")


def find_nth_lowest_key(
    df: DataFrame, n: int, sortable_rows: int = _MAX_SORT_ROWS, likely_from: int = 0
) -> int:
    """Return the exact `n`-th lowest `DRAW_KEY`.

    Assumes that keys are non-negative and that `df` has not many more than `n` rows.

    Successive histograms narrow the key range until it is small enough to sort. The first pass puts
    all keys below `likely_from` in one bucket, so a good estimate saves passes.
    """
    candidates = df.select(DRAW_KEY)
    count = n
    low = likely_from
    end = 2**63
    while count > sortable_rows:
        width = -((low - end) // _HISTOGRAM_BUCKETS)
        bucket_expr = F.expr(
            f"if({DRAW_KEY} < {low}L, -1, ({DRAW_KEY} - {low}L) DIV {width}L)"
        )
        for bucket, count in sorted(candidates.groupBy(bucket_expr).count().collect()):
            if n <= count:
                break
            n -= count
        else:
            raise ValueError("the table has too few rows")
        start = low + bucket * width
        low, end = (0, low) if bucket < 0 else (start, min(start + width, end))
        if end - low == 1:
            return low
        candidates = candidates.filter(F.col(DRAW_KEY).between(low, end - 1))
    nth_row = candidates.orderBy(DRAW_KEY).offset(n - 1).first()
    if nth_row is None:
        raise ValueError("the table has too few rows")
    return nth_row[0]


def _oversampling_margin(sample_size: int) -> float:
    """Return a margin of ten standard deviations, keeping the shortfall probability below 1e-20."""
    return 10 * math.sqrt(sample_size) + 50


def _oversample(
    df: DataFrame, condition: Column, population_size: int, sample_size: int, seed: int
) -> DataFrame:
    if population_size == 0:
        raise ValueError("cannot draw from an empty table")
    mean_copies = (sample_size + _oversampling_margin(sample_size)) / population_size
    copy_count = F.when(condition, poisson_quantile("_chance", mean_copies)).otherwise(
        0
    )
    return (
        df.withColumn("_chance", uniform(seed, "copies"))
        .withColumn(COPY_NO, F.explode(F.sequence(F.lit(0), copy_count)))
        .withColumn(IS_SAMPLED, F.col(COPY_NO) > 0)
        .withColumn(DRAW_KEY, F.xxhash64(DRAW_KEY, COPY_NO))
        .withColumn(DRAW_KEY, random_bits(seed, "draw"))
        .drop("_chance")
    )
