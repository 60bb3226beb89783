"""Deduplicate transactions and build the star schema of orders, customers and products."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import first_per_key, nulls_last_sort_keys
from tillhouse.operators.columns import rename_columns
from tillhouse.operators.profiling import find_duplicate_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import register_views
from tillhouse.sources.lake import StagedLoad, Lake
from tillhouse.tables import (
    GOLD_CUSTOMERS,
    GOLD_RENAMES,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    GOLD_TABLES,
    GOLD_TRANSACTIONS,
    SILVER_TRANSACTIONS,
    STAR_RENAMES,
    Table,
)


def get_primary_key(table: Table) -> str:
    """Return a gold table's primary key, which is its first column."""
    return next(iter(table.columns))


def with_gold_names(silver: DataFrame) -> DataFrame:
    return rename_columns(silver, GOLD_RENAMES)


def star_columns(wide: DataFrame, table: Table, *more: str) -> DataFrame:
    """Select a fact or dimension table's columns, plus `more`, from the wide gold table."""
    return rename_columns(wide, STAR_RENAMES).selectExpr(*table.columns, *more)


def clean_transactions(silver: DataFrame) -> DataFrame:
    """Return the earliest record per transaction with gold column names, dropping null ids.

    Date ties are broken by column values rather than row_index, so the result is deterministic
    even if silver is rebuilt with a different file layout.
    """
    valid_df = with_gold_names(silver.drop("row_index")).filter("order_id IS NOT NULL")
    return first_per_key(valid_df, "order_id", nulls_last_sort_keys("order_date"))


def get_earliest_records(silver: DataFrame) -> DataFrame:
    """Return the earliest silver row per transaction id, by date (nulls last), then row_index."""
    valid_df = silver.filter("transaction_id IS NOT NULL")
    return first_per_key(
        valid_df, "transaction_id", [*nulls_last_sort_keys("txn_date"), "row_index"]
    )


def build_order_facts(wide: DataFrame) -> DataFrame:
    """Build order facts, range-partitioned by key so merging recent orders touches few files."""
    return star_columns(wide, GOLD_ORDERS).repartitionByRange("order_id")


def dimension(wide: DataFrame, table: Table) -> DataFrame:
    """Build the customer or product dimension from the row with the lowest order id per key."""
    return first_per_key(
        star_columns(wide, table), get_primary_key(table), ["order_id"]
    )


def gold_star_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Build the four gold tables from silver, register them as views and return the wide table.

    The star schema is derived from the staged wide table, so all four reflect the same deduplicated
    rows. Tables are committed, with per-column null counts, only after all key uniqueness checks
    pass. Unless `replace` is set, the job fails without making changes if any table exists. An
    initial build that was interrupted while committing can be rerun without `replace`.
    """
    lake = Lake(spark, target)
    start_marker, finish_marker = (
        f"{lake.root}/gold/_star_{stage}" for stage in ("begun", "finished")
    )
    partially_committed = lake.files.exists(start_marker) and not lake.files.exists(
        finish_marker
    )
    if not (replace or partially_committed):
        lake.require_absent(*GOLD_TABLES)
    silver = Lake(spark, source).read_checked(SILVER_TRANSACTIONS)

    staged_wide = lake.stage(GOLD_TRANSACTIONS, clean_transactions(silver))
    wide = staged_wide.read()
    star_dfs = {
        GOLD_ORDERS: build_order_facts(wide),
        GOLD_CUSTOMERS: dimension(wide, GOLD_CUSTOMERS),
        GOLD_PRODUCTS: dimension(wide, GOLD_PRODUCTS),
    }
    # Orders and the wide table have the same keys, so one uniqueness check covers both.
    writes = [
        partial(_stage_with_unique_key, lake, table, df)
        for table, df in star_dfs.items()
    ]
    staged_loads = [staged_wide, *run_concurrently(spark, writes)]
    lake.files.mark(start_marker)
    for staged_load in staged_loads:
        staged_load.commit()
    lake.files.mark(finish_marker)
    register_views(lake, GOLD_TABLES)
    return wide


def gold_order_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the gold order fact table from the wide table and report per-column null counts.

    Fails without making changes if the table already exists.
    """
    wide = Lake(spark, source).read(GOLD_TRANSACTIONS)
    return Lake(spark, target).create(GOLD_ORDERS, build_order_facts(wide))


def gold_customer_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per customer, with all values from a single order, and report null counts."""
    wide = Lake(spark, source).read(GOLD_TRANSACTIONS)
    return Lake(spark, target).replace(GOLD_CUSTOMERS, dimension(wide, GOLD_CUSTOMERS))


def gold_product_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per product id, with all values from a single order, and report null counts."""
    wide = Lake(spark, source).read(GOLD_TRANSACTIONS)
    return Lake(spark, target).replace(GOLD_PRODUCTS, dimension(wide, GOLD_PRODUCTS))


def keep_earliest_transaction(spark: SparkSession, source: str) -> DataFrame:
    """Keep each transaction's earliest record to drop synthetic or resent duplicates."""
    return get_earliest_records(Lake(spark, source).read(SILVER_TRANSACTIONS))


def _stage_with_unique_key(lake: Lake, table: Table, rows: DataFrame) -> StagedLoad:
    staged_load = lake.stage(table, rows)
    key = get_primary_key(table)
    if duplicate_count := find_duplicate_keys(staged_load.read(), key).count():
        raise ValueError(f"{table.name} has {duplicate_count} repeated values of {key}")
    return staged_load
