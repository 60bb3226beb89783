"""Row-level listings of customers and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimensions, prefilter_by_keys
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_CUSTOMERS, GOLD_ORDERS, GOLD_PRODUCTS

_CUSTOMER_PROFILE_COLUMNS = (
    "customer_id",
    "customer_name",
    "state_name",
    "country",
    "age",
    "gender",
    "income",
    "customer_segment",
)
_ORDER_COLUMNS = ("order_date", "order_total_purchases", "order_total_amount")
_CUSTOMER_ATTRIBUTES = ("city", "country", "customer_segment")
_PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_category",
    "product_brand",
    "product_type",
)


def usa_customers(
    spark: SparkSession, source: str, *, country: str = "USA"
) -> DataFrame:
    """Return the profiles of customers whose country exactly matches `country`."""
    customers = Lake(spark, source).read(GOLD_CUSTOMERS)
    return customers.filter(F.col("country") == country).selectExpr(
        *_CUSTOMER_PROFILE_COLUMNS
    )


def customer_product_orders(spark: SparkSession, source: str) -> DataFrame:
    """Join customers to products on product_id, then to orders on the product's order_id.

    The matched order may belong to another customer. Use `orders_with_dimensions` to join on each
    order's own foreign keys.
    """
    lake = Lake(spark, source)
    return _with_stored_product_and_order(lake, lake.read(GOLD_CUSTOMERS))


def regular_customer_orders(
    spark: SparkSession, source: str, *, segment: str = "Regular"
) -> DataFrame:
    """Return `customer_product_orders` for customers whose segment exactly matches `segment`."""
    lake = Lake(spark, source)
    customers = lake.read(GOLD_CUSTOMERS).filter(F.col("customer_segment") == segment)
    return _with_stored_product_and_order(lake, customers)


def orders_with_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Enrich orders with customer and product attributes, keeping only orders that match both."""
    lake = Lake(spark, source)
    fact_columns = ("order_id", "customer_id", "product_id", *_ORDER_COLUMNS)
    enriched = join_dimensions(
        lake.read(GOLD_ORDERS).selectExpr(*fact_columns),
        customer_id=lake.read(GOLD_CUSTOMERS).selectExpr(
            "customer_id", *_CUSTOMER_ATTRIBUTES
        ),
        product_id=lake.read(GOLD_PRODUCTS).selectExpr(
            "product_id", *_PRODUCT_ATTRIBUTES
        ),
    )
    return enriched.selectExpr(
        *fact_columns, *_CUSTOMER_ATTRIBUTES, *_PRODUCT_ATTRIBUTES
    )


def join_products_to_orders(lake: Lake, customers: DataFrame) -> DataFrame:
    """Join the products referenced by `customers` to orders on the product's order_id.

    Orders is by far the largest table, so it is prefiltered by join key before the shuffle.
    """
    products = lake.read(GOLD_PRODUCTS).select("product_id", "product_name", "order_id")
    referenced = products.join(
        customers.select("product_id").distinct(), "product_id", "left_semi"
    )
    orders = lake.read(GOLD_ORDERS).select(
        "order_id", "order_date", "order_total_purchases"
    )
    return referenced.join(
        prefilter_by_keys(orders, referenced, "order_id"), "order_id"
    ).drop("order_id")


def _with_stored_product_and_order(lake: Lake, customers: DataFrame) -> DataFrame:
    profiles = customers.select("customer_id", "city", "age", "gender", "product_id")
    joined = join_dimensions(
        profiles, product_id=materialize(join_products_to_orders(lake, profiles))
    )
    return joined.selectExpr(
        *profiles.columns, "product_name", "order_date", "order_total_purchases"
    )
