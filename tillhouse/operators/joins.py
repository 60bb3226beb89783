"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import materialize, get_shared_dir, get_shuffle_partitions

# Rows sampled per shuffle partition to detect skew; the join itself always processes every row.
_PROBE_ROWS_PER_TASK = 2_000
# Maximum dimension size per task for a shuffle hash join, which avoids sorting the fact table.
_HASH_TABLE_BYTES = 32 * 1024**2
# Maximum number of 64-bit cells in a bitmap filter.
_BITMAP_FILTER_CELLS = 2**20
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date")


def join_dimensions(
    fact_df: DataFrame, how: str = "inner", **dimensions: DataFrame
) -> DataFrame:
    """Inner or left join `fact_df` to each dimension, using its keyword name as the join key.

    The key must be unique in the dimension. Dimensions whose measured size is within the session's
    broadcast threshold are broadcast. Larger ones use a shuffle join, with skewed keys salted.
    """
    spark, joined_df = fact_df.sparkSession, fact_df
    # Fail fast if the shared directory is missing, even though only large tables need it.
    get_shared_dir(spark)
    for key, dim_df in dimensions.items():
        size_bytes = measure_size_bytes(dim_df)
        if size_bytes <= get_broadcast_threshold(spark):
            joined_df = joined_df.join(F.broadcast(dim_df), key, how)
            continue
        strategy = choose_shuffle_join_hint(spark, size_bytes)
        skewed_keys_df = materialize(find_skewed_keys(fact_df, key))
        if skewed_keys_df.isEmpty():
            joined_df = joined_df.join(dim_df.hint(strategy), key, how)
        else:
            salted_dim_df = _replicate_per_salt(dim_df, key, skewed_keys_df).hint(
                strategy
            )
            joined_df = (
                _with_salt(joined_df, key, skewed_keys_df)
                .join(salted_dim_df, [key, "_salt"], how)
                .drop("_salt")
            )
    return joined_df


def choose_shuffle_join_hint(spark: SparkSession, size_bytes: int) -> str:
    """Choose the hint for the smaller side of a shuffle join, given its size in bytes.

    An explicit hint also stops Spark from auto-broadcasting based on compressed file sizes.
    """
    return (
        "shuffle_hash"
        if size_bytes <= _HASH_TABLE_BYTES * get_shuffle_partitions(spark)
        else "merge"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus a few false positives, without shuffling `df`.

    The keys are hashed into a broadcast bitmap whose size is bounded regardless of the key count.
    """
    cell_expr = f"pmod(shiftright(xxhash64({key}), 6), {_BITMAP_FILTER_CELLS}) AS _cell"
    bit_expr = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap_df = keys_df.groupBy(F.expr(cell_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS _bits")
    )
    joined_df = df.selectExpr("*", cell_expr).join(F.broadcast(bitmap_df), "_cell")
    return joined_df.filter(f"(_bits & {bit_expr}) != 0").select(*df.columns)


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the skewed keys and the number of salt buckets (`_slices`) each one needs.

    A key is skewed if it has more than half the rows of an average shuffle partition, so there are
    fewer than two skewed keys per partition regardless of table size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    row_count = max(df.count(), 1)
    fraction = min(1.0, _PROBE_ROWS_PER_TASK * num_partitions / row_count)
    rows_per_partition = row_count * fraction / num_partitions
    counts_df = df.select(key).sample(fraction, seed=1).groupBy(key).count()
    num_salts = F.ceil(F.col("count") / (rows_per_partition / 8)).cast("int")
    return counts_df.filter(F.col("count") > rows_per_partition / 2).select(
        key, num_salts.alias("_slices")
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of `df` from its values, since file sizes understate it."""
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"] + [
        f"coalesce(octet_length(string({name})), 0)"
        for name, sql_type in df.dtypes
        if sql_type not in _FIXED_WIDTH_TYPES
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative where broadcasts are turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _with_salt(fact_df: DataFrame, key: str, skewed_keys_df: DataFrame) -> DataFrame:
    """Add a `_salt` column that distributes each skewed key's rows across its salt buckets.

    Null keys never match, so they can take any salt. The salt is deterministic on task retry, and
    hashing the partition id spreads duplicate rows as well.
    """
    row_hash = F.hash(F.spark_partition_id(), *fact_df.columns)
    bucket = F.pmod(row_hash, F.coalesce("_slices", F.lit(1)))
    salt = F.when(F.isnull(key), row_hash).otherwise(bucket)
    return fact_df.join(F.broadcast(skewed_keys_df), key, "left").select(
        *fact_df.columns, salt.alias("_salt")
    )


def _replicate_per_salt(
    dim_df: DataFrame, key: str, skewed_keys_df: DataFrame
) -> DataFrame:
    salts = F.expr("explode(sequence(0, coalesce(_slices, 1) - 1)) AS _salt")
    return dim_df.join(F.broadcast(skewed_keys_df), key, "left").select(
        *dim_df.columns, salts
    )
