"""Split the wide bronze table into customer, order and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import nullify_missing
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    BRONZE_TRANSACTIONS,
    Table,
)


def read_wide_bronze(lake: Lake) -> DataFrame:
    """Read the wide bronze table, converting missing values to null."""
    return nullify_missing(lake.read(BRONZE_TRANSACTIONS))


def extract_split(wide_df: DataFrame, split: Table) -> DataFrame:
    """Select a split's columns and deduplicate the rows.

    The columns include the transaction id, so entity keys can still repeat.
    """
    return wide_df.selectExpr(*split.columns).distinct()


def bronze_customer_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the distinct customer rows of the wide bronze table as CSV, and return them."""
    return _write_split(Lake(spark, source), Lake(spark, target), BRONZE_CUSTOMERS)


def bronze_order_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the distinct order rows of the wide bronze table as CSV, and return them."""
    return _write_split(Lake(spark, source), Lake(spark, target), BRONZE_ORDERS)


def bronze_product_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the distinct product rows of the wide bronze table as CSV, and return them."""
    return _write_split(Lake(spark, source), Lake(spark, target), BRONZE_PRODUCTS)


def _write_split(source_lake: Lake, target_lake: Lake, split: Table) -> DataFrame:
    return target_lake.replace(
        split, extract_split(read_wide_bronze(source_lake), split)
    )
