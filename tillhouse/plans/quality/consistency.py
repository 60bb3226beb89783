"""Detect inconsistent gold values that distort downstream reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.profiling import count_row_occurrences
from tillhouse.plans.bronze.delivery import delivery_term_for_segment
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_ORDERS, GOLD_TRANSACTIONS

# The columns that the reports and the segmentation group or filter by.
LABEL_COLUMNS = (
    "city",
    "country",
    "income",
    "customer_segment",
    "order_month",
    "payment_method",
    "product_category",
    "product_brand",
    "product_type",
)


def label_variants(
    spark: SparkSession, source: str, *, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find spelling variants that split a label across multiple report groups.

    Variants differ only in case, leading or trailing spaces, or Unicode form. The most frequent is
    canonical, with ties broken by code point. Every other variant is returned with its row count.
    """
    wide = Lake(spark, source).read(GOLD_TRANSACTIONS)
    labels = wide.unpivot([], list(columns), "column_name", "label").filter(
        "label IS NOT NULL"
    )
    variants = count_row_occurrences(labels).withColumn(
        "meaning", F.collate(F.trim("label"), "UNICODE_CI")
    )
    canonical_labels = variants.groupBy("column_name", "meaning").agg(
        F.expr("min_by(label, (-copies, label)) AS usual_label")
    )
    return (
        variants.join(canonical_labels, ["column_name", "meaning"])
        .filter("label != usual_label")
        .selectExpr("column_name", "label", "usual_label", "copies AS row_count")
    )


def date_label_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per calendar year whose year or month label does not match the order date.

    The seasonality report uses the labels, while forecasts use the dates. misfiled_units counts
    the units they assign to different months. Orders without a date are excluded.
    """
    orders = Lake(spark, source).read(GOLD_ORDERS).filter("order_date IS NOT NULL")
    # Aggregate by day first so that only a few thousand dates need formatting.
    daily_totals = orders.groupBy("order_date", "order_year", "order_month").agg(
        F.count("*").alias("orders"), F.sum("order_total_purchases").alias("units")
    )
    flagged = daily_totals.selectExpr(
        "*",
        "order_year IS DISTINCT FROM year(order_date) AS wrong_year",
        "order_month IS DISTINCT FROM date_format(order_date, 'MMMM') AS wrong_month",
    )
    return flagged.groupBy(F.year("order_date").alias("calendar_year")).agg(
        F.expr("sum(orders) AS order_count"),
        F.expr("sum(if(wrong_year, orders, 0)) AS wrong_year_orders"),
        F.expr("sum(if(wrong_month, orders, 0)) AS wrong_month_orders"),
        F.expr("coalesce(sum(units) FILTER (WHERE wrong_month), 0) AS misfiled_units"),
    )


def delivery_terms_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report average shipping and transit days and delivery term violations per customer segment.

    Durations cover only orders with all three dates. off_terms_orders is null for a segment with
    no delivery terms or no such orders.
    """
    wide = Lake(spark, source).read(GOLD_TRANSACTIONS)
    has_all_dates = F.expr(
        "order_date IS NOT NULL AND ship_date IS NOT NULL AND delivery_date IS NOT NULL"
    )
    days_to_ship = F.when(has_all_dates, F.datediff("ship_date", "order_date"))
    days_in_transit = F.when(has_all_dates, F.datediff("delivery_date", "ship_date"))
    meets_terms = (
        days_to_ship == delivery_term_for_segment("days_to_ship")
    ) & days_in_transit.between(
        delivery_term_for_segment("fastest_delivery"),
        delivery_term_for_segment("slowest_delivery"),
    )
    return wide.groupBy("customer_segment").agg(
        F.count("*").alias("order_count"),
        F.count_if(has_all_dates).alias("timed_orders"),
        F.avg(days_to_ship).alias("avg_days_to_ship"),
        F.avg(days_in_transit).alias("avg_days_in_transit"),
        F.sum((~meets_terms).cast("int")).alias("off_terms_orders"),
    )
