"""Audit key integrity and the rows and revenue dropped by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.fingerprints import decode_null_bitmask, null_bitmask
from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.columns import union_all
from tillhouse.operators.profiling import count_row_occurrences, select_fingerprints
from tillhouse.plans.bronze.splits import read_wide_bronze
from tillhouse.plans.gold.star import get_earliest_records
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    GOLD_CUSTOMERS,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    PRODUCT_DESCRIPTION_COLUMNS,
    SILVER_TRANSACTIONS,
    Table,
)

_STAR_TABLES = (GOLD_ORDERS, GOLD_CUSTOMERS, GOLD_PRODUCTS)
# (from, to) table pairs per id column: every id in the first table should exist in the second.
_KEY_RELATIONSHIPS = {
    "customer_id": [
        (GOLD_ORDERS, GOLD_CUSTOMERS),
        (GOLD_CUSTOMERS, GOLD_ORDERS),
        (GOLD_PRODUCTS, GOLD_CUSTOMERS),
    ],
    "product_id": [
        (GOLD_ORDERS, GOLD_PRODUCTS),
        (GOLD_CUSTOMERS, GOLD_PRODUCTS),
        (GOLD_PRODUCTS, GOLD_ORDERS),
    ],
    "order_id": [(GOLD_CUSTOMERS, GOLD_ORDERS), (GOLD_PRODUCTS, GOLD_ORDERS)],
}


def silver_reject_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Report the rows and revenue dropped in silver for each combination of missing columns."""
    bronze = read_wide_bronze(Lake(spark, source))
    with_null_mask = bronze.withColumn("nulls", F.expr(null_bitmask(bronze.columns)))
    losses = with_null_mask.groupBy("nulls").agg(
        F.expr("count_if(nulls != 0) AS row_count"),
        F.sum(finite_or_null("total_amount")).alias("lost_amount"),
    )
    missing_columns = f"array_join({decode_null_bitmask('nulls', bronze.columns)}, ',') AS missing_columns"
    return losses.filter("row_count > 0").selectExpr(
        missing_columns, "row_count", "lost_amount"
    )


def dedupe_loss_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compare rows and revenue per year label before and after deduplicating transactions."""
    silver = Lake(spark, source).read(SILVER_TRANSACTIONS)
    transactions = silver.select(
        "transaction_id",
        "txn_date",
        "row_index",
        "txn_year",
        finite_or_null("total_amount").alias("money"),
    )
    before = transactions.withColumn("kept", F.lit(False))
    after = get_earliest_records(transactions).withColumn("kept", F.lit(True))
    metrics = (
        "count_if(NOT kept) AS rows_before",
        "count_if(transaction_id IS NULL) AS null_id_rows",
        "count_if(kept) AS rows_kept",
        "count_if(NOT kept AND transaction_id IS NOT NULL) - count_if(kept) AS rows_displaced",
        "coalesce(sum(money) FILTER (WHERE NOT kept), 0) AS amount_before",
        "coalesce(sum(money) FILTER (WHERE kept), 0) AS amount_kept",
    )
    return before.unionByName(after).groupBy("txn_year").agg(*map(F.expr, metrics))


def transaction_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Profile each transaction id to distinguish exact duplicates from conflicting records.

    Rows are aggregated by version, then customer, then id to handle skew. A hot placeholder id is
    spread across all tasks, and only its partial aggregates are shuffled to a single task.
    """
    silver = Lake(spark, source).read(SILVER_TRANSACTIONS).drop("row_index")
    versions = count_row_occurrences(
        select_fingerprints(silver, "transaction_id", "customer_id", "txn_date")
    )
    return versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def product_id_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find ids shared by multiple products and count the rows a lookup by id would mislabel."""
    silver = Lake(spark, source).read(SILVER_TRANSACTIONS)
    descriptions = count_row_occurrences(
        silver.select("product_id", *PRODUCT_DESCRIPTION_COLUMNS).dropna()
    )
    counts_by_id = descriptions.groupBy("product_id").agg(
        F.count("*").alias("descriptions"),
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - F.max("copies")).alias("mislabelled_rows"),
    )
    return counts_by_id.filter("descriptions > 1")


def star_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned foreign keys in gold, and customers and products without orders."""
    lake = Lake(spark, source)
    star_dfs = {table: lake.read(table) for table in _STAR_TABLES}
    return union_all(
        _check_referential_integrity(star_dfs, column) for column in _KEY_RELATIONSHIPS
    )


def _check_referential_integrity(
    star_dfs: dict[Table, DataFrame], column: str
) -> DataFrame:
    """Run all checks for an id column from a single aggregation of row counts per id and table."""
    id_occurrences = union_all(
        df.selectExpr(
            f"{column} AS id", *(f"{int(t is table)} AS {t.name}" for t in star_dfs)
        )
        for table, df in star_dfs.items()
    )
    counts_by_id = id_occurrences.groupBy("id").agg(
        *(F.sum(table.name).alias(table.name) for table in star_dfs)
    )
    checks = ", ".join(
        f"""('{from_table.name}' AS from_table, '{column}' AS id_column, '{to_table.name}' AS to_table,
            coalesce(sum({from_table.name}), 0) AS row_count,
            coalesce(sum({from_table.name}) FILTER (WHERE id IS NULL), 0) AS null_rows,
            coalesce(sum({from_table.name}) FILTER (WHERE id IS NOT NULL AND {to_table.name} = 0), 0)
                AS unmatched_rows)"""
        for from_table, to_table in _KEY_RELATIONSHIPS[column]
    )
    return counts_by_id.selectExpr(f"array({checks}) AS checks").select(
        F.inline("checks")
    )
