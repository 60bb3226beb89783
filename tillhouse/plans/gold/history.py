"""Customer attribute history. The customer table itself reflects only one order per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_TRANSACTIONS

TRACKED_COLUMNS = ("city", "state_name", "country", "income", "customer_segment")


def customer_history(
    spark: SparkSession, source: str, *, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked` columns (by default location, income and segment).

    Each day uses the customer's order with the highest id. valid_from is inclusive; valid_to is
    exclusive, and null for the current period. Orders are aggregated to one row per customer and
    day before windowing, which limits skew from high-volume customers.
    """
    transactions = Lake(spark, source).read(GOLD_TRANSACTIONS)
    daily_profiles = (
        transactions.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", F.col("order_date").alias("valid_from"))
        .agg(F.max_by(F.struct(*tracked), "order_id").alias("profile"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = daily_profiles.withColumn(
        "before", F.lag("profile").over(customer_window)
    ).filter("profile IS DISTINCT FROM before")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("period_no"),
        "valid_from",
        F.lead("valid_from").over(customer_window).alias("valid_to"),
        "profile.*",
    )
