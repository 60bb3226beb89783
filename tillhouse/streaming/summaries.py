"""Streaming jobs that maintain running aggregates.

Writes are idempotent when a micro-batch is replayed after a restart. Each job either writes the
current aggregates from checkpointed state or records the last committed batch ID in its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, format_month
from tillhouse.plans.reports.sales import aggregate_orders
from tillhouse.plans.segments.features import FEATURE_COLUMNS, build_customer_features
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import (
    StreamConfig,
    read_table_stream,
    estimate_state_partitions,
    run_stream,
)
from tillhouse.tables import GOLD_ORDERS, GOLD_PRODUCTS, GOLD_TRANSACTIONS, Table

MONTHLY_SALES = Table(
    "reports",
    "monthly_sales",
    {
        "order_ym": "string",
        "order_count": "bigint",
        "total_units": "bigint",
        "total_amount": "double",
    },
)
CATEGORY_REVENUE = Table(
    "reports",
    "category_revenue",
    {"product_category": "string", "total_revenue": "bigint", "total_amount": "double"},
)
CUSTOMER_FEATURES = Table("gold", "customer_features", FEATURE_COLUMNS)


def stream_monthly_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    config: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain order count, units and sales amount per calendar month; null dates form one row."""
    lake = Lake(spark, target)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.replace(MONTHLY_SALES, batch_df)

    orders_df = read_table_stream(Lake(spark, source), GOLD_ORDERS, config)
    monthly_sales_df = aggregate_orders(
        orders_df, truncate_to_month("order_date").alias("month")
    ).select(
        format_month("month").alias("order_ym"),
        F.col("orders").alias("order_count"),
        F.col("units").alias("total_units"),
        "total_amount",
    )
    # The state holds only one row per calendar month, regardless of order volume.
    run_stream(
        monthly_sales_df,
        write_batch,
        lake,
        MONTHLY_SALES.name,
        config,
        "complete",
        state_partitions=2,
    )
    return lake.read_or_empty(MONTHLY_SALES)


def stream_revenue_by_category(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    config: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain units sold and sales amount per product category as orders arrive.

    Each micro-batch is aggregated by product, joined to the products table and added to the stored
    report, which is the only state. Aggregating before the join avoids skew from popular products.
    """
    source_lake = Lake(spark, source)
    target_lake = Lake(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target_lake.has_batch(CATEGORY_REVENUE, batch_id):
            return
        categories_df = source_lake.read(GOLD_PRODUCTS).select(
            "product_id", "product_category"
        )
        sales_df = aggregate_orders(batch_df, "product_id").join(
            categories_df, "product_id"
        )
        sales_df = sales_df.selectExpr(
            "product_category", "units AS total_revenue", "total_amount"
        )
        grouped_sales = sales_df.unionByName(
            target_lake.read_or_empty(CATEGORY_REVENUE)
        ).groupBy("product_category")
        totals_df = grouped_sales.agg(
            *(F.sum(name).alias(name) for name in ("total_revenue", "total_amount"))
        )
        target_lake.stage(CATEGORY_REVENUE, totals_df).making(
            last_batch=batch_id
        ).commit()

    run_stream(
        read_table_stream(source_lake, GOLD_ORDERS, config),
        write_batch,
        target_lake,
        CATEGORY_REVENUE.name,
        config,
    )
    return target_lake.read_or_empty(CATEGORY_REVENUE)


def stream_customer_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    config: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain each customer's features, even when transactions arrive out of order."""
    source_lake = Lake(spark, source)
    target_lake = Lake(spark, target)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target_lake.amend(CUSTOMER_FEATURES, batch_df)

    features_df = build_customer_features(
        read_table_stream(source_lake, GOLD_TRANSACTIONS, config)
    )
    state_partitions = estimate_state_partitions(source_lake, GOLD_TRANSACTIONS)
    run_stream(
        features_df,
        write_batch,
        target_lake,
        CUSTOMER_FEATURES.name,
        config,
        "update",
        state_partitions,
    )
    return target_lake.read_or_empty(CUSTOMER_FEATURES)
