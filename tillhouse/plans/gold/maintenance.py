"""Idempotent updates to gold tables. An interrupted job leaves the existing table intact.

Tables are updated in `target`. A table missing from `target` is initialized from `source`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import first_per_key
from tillhouse.operators.merging import upsert
from tillhouse.plans.gold.star import get_primary_key, star_columns, with_gold_names
from tillhouse.session import cached
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    GOLD_CUSTOMERS,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    SILVER_TRANSACTIONS,
    Table,
)


def gold_orders_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for each order in the silver batch into gold orders."""
    return _upsert_batch(
        Lake(spark, source), Lake(spark, target), GOLD_ORDERS, merge_orders
    )


def gold_customers_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for each customer in the silver batch into gold customers."""
    return _upsert_batch(
        Lake(spark, source), Lake(spark, target), GOLD_CUSTOMERS, merge_customers
    )


def gold_products_add_new(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new products from the silver batch, keeping the existing row on an id conflict."""
    source_lake = Lake(spark, source)
    lake = Lake(spark, target)
    if not lake.has(GOLD_PRODUCTS):
        lake.create(GOLD_PRODUCTS, source_lake.read(GOLD_PRODUCTS))
    add_new_products(lake, source_lake.read(SILVER_TRANSACTIONS))
    return lake.read(GOLD_PRODUCTS)


def gold_rename_in_place(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    name: str = "wide_transactions",
) -> DataFrame:
    """Rename the columns of the wide gold table `name` from their silver names to their gold names.

    The table name and rows are unchanged. Fails if a column is missing under both its old and new
    names, and skips the write if all columns are already renamed.
    """
    lake = Lake(spark, target)
    table = Table("gold", name, SILVER_TRANSACTIONS.columns)
    if not lake.has(table):
        lake.create(table, Lake(spark, source).read_checked(SILVER_TRANSACTIONS))

    stored = lake.read_as_stored(table)
    renamed = with_gold_names(stored)
    if renamed.columns == stored.columns:
        return stored
    return lake.replace(Table("gold", name, dict(renamed.dtypes)), renamed)


def merge_orders(lake: Lake, silver: DataFrame) -> None:
    """Upsert orders by rewriting files, since updates affect recent orders, which are colocated."""
    lake.merge(GOLD_ORDERS, _get_latest_records(silver, GOLD_ORDERS), "order_id")


def merge_customers(lake: Lake, silver: DataFrame) -> None:
    """Upsert customers as amendments, since a daily batch touches rows across all files."""
    lake.amend(GOLD_CUSTOMERS, _get_latest_records(silver, GOLD_CUSTOMERS))


def add_new_products(lake: Lake, silver: DataFrame) -> None:
    with cached(
        first_per_key(
            _prepare_batch(silver, GOLD_PRODUCTS), "product_id", ["row_index"]
        )
    ) as products:
        lake.append_new(GOLD_PRODUCTS, products, ["product_id"])


def _upsert_batch(
    source_lake: Lake,
    lake: Lake,
    table: Table,
    merge_fn: Callable[[Lake, DataFrame], None],
) -> DataFrame:
    silver = source_lake.read(SILVER_TRANSACTIONS)
    key = get_primary_key(table)
    if lake.has(table):
        merge_fn(lake, silver)
        return lake.read(table)
    # Apply the first batch during the initial copy to avoid writing the table twice.
    merged = upsert(source_lake.read(table), _get_latest_records(silver, table), key)
    return lake.create(table, merged.repartitionByRange(key))


def _get_latest_records(silver: DataFrame, table: Table) -> DataFrame:
    row_index_desc = F.bitwise_not("row_index")
    return first_per_key(
        _prepare_batch(silver, table), get_primary_key(table), [row_index_desc]
    ).drop("row_index")


def _prepare_batch(silver: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and row_index, dropping rows with a null order id or key."""
    batch = star_columns(with_gold_names(silver), table, "row_index")
    return batch.filter(
        f"order_id IS NOT NULL AND {get_primary_key(table)} IS NOT NULL"
    )
