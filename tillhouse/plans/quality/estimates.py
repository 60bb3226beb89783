"""Approximate statistics for very large tables, scanning once and shuffling only small sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, format_month
from tillhouse.operators.profiling import QUARTILES
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_ORDERS, SILVER_TRANSACTIONS

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_KEY_COLUMNS = ("transaction_id", "customer_id", "product_id")


def approx_date_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order date quartiles per year label; the count, minimum and maximum are exact."""
    orders = Lake(spark, source).read(GOLD_ORDERS)
    dated_orders = orders.filter("order_year IS NOT NULL AND order_date IS NOT NULL")
    quartiles = F.percentile_approx("order_date", QUARTILES, _RANK_ACCURACY)
    return dated_orders.groupBy("order_year").agg(
        F.count("*").alias("date_count"),
        F.min("order_date").alias("min_date"),
        quartiles[0].alias("q1_date"),
        quartiles[1].alias("median_date"),
        quartiles[2].alias("q3_date"),
        F.max("order_date").alias("max_date"),
    )


def approx_distinct_keys(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct transactions, customers and products per month to size the gold tables.

    Rows without a date are grouped under 'unknown'. The 'all' row merges the monthly HyperLogLog
    sketches, which avoids a second table scan.
    """
    silver = Lake(spark, source).read(SILVER_TRANSACTIONS)
    sketches = silver.groupBy(truncate_to_month("txn_date").alias("month")).agg(
        F.count("*").alias("row_count"),
        *(F.hll_sketch_agg(key, _SKETCH_BITS).alias(key) for key in _KEY_COLUMNS),
    )
    monthly = sketches.select(
        F.coalesce(format_month("month"), F.lit("unknown")).alias("order_ym"),
        "row_count",
        *_KEY_COLUMNS,
    )
    overall = sketches.select(
        F.lit("all").alias("order_ym"),
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        *(F.hll_union_agg(key).alias(key) for key in _KEY_COLUMNS),
    )
    return monthly.unionByName(overall).select(
        "order_ym",
        "row_count",
        *(F.hll_sketch_estimate(key).alias(f"{key}s") for key in _KEY_COLUMNS),
    )
