"""Generate product ids, missing from the exports: random per row, or one per distinct product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import uniform_integer
from tillhouse.operators.cleaning import nullify_missing
from tillhouse.operators.columns import require_columns
from tillhouse.operators.joins import join_dimensions
from tillhouse.operators.profiling import with_fingerprint
from tillhouse.operators.ranking import number_rows
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    PRODUCT_DESCRIPTION_COLUMNS,
    RAW_COLUMNS,
    RAW_TRANSACTIONS,
    Table,
)

# The range of five-digit ids.
MIN_PRODUCT_ID = 10_000
MAX_RANDOM_PRODUCT_ID = 99_999

IDENTIFIED_TRANSACTIONS = Table(
    "bronze", "identified_transactions", RAW_COLUMNS | {"product_id": "bigint"}
)


def with_random_product_ids(transactions: DataFrame, seed: int) -> DataFrame:
    """Add a random five-digit product_id based on `DRAW_KEY`; ids may collide across products."""
    require_columns(transactions, ["products"])
    product_id = uniform_integer(seed, "product", MIN_PRODUCT_ID, MAX_RANDOM_PRODUCT_ID)
    return transactions.withColumn("product_id", product_id)


def assign_product_ids(transactions: DataFrame) -> DataFrame:
    """Return distinct descriptions with a row_count and a consecutive product_id in sort order."""
    counts = transactions.groupBy(*PRODUCT_DESCRIPTION_COLUMNS).agg(
        F.count("*").alias("row_count")
    )
    return number_rows(
        counts, PRODUCT_DESCRIPTION_COLUMNS, "product_id", start=MIN_PRODUCT_ID
    )


def join_product_ids(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add product_id to each transaction by joining to `products` on the product description."""
    # Fingerprints are null-safe join keys, and are cheaper to shuffle and sort than descriptions.
    id_lookup = with_fingerprint(products, PRODUCT_DESCRIPTION_COLUMNS).selectExpr(
        "hash_1", "hash_2 AS expected", "product_id"
    )
    joined = join_dimensions(
        with_fingerprint(transactions, PRODUCT_DESCRIPTION_COLUMNS), hash_1=id_lookup
    )
    return joined.filter("hash_2 = expected").selectExpr(
        *transactions.columns, "product_id"
    )


def product_ids_per_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign a unique id to each distinct product.

    Ids are consecutive and ordered by description. Writes every raw row with its product id and
    missing values converted to null. Returns the products with their ids and row counts.
    """
    raw_df = nullify_missing(Lake(spark, source).read(RAW_TRANSACTIONS))
    products = assign_product_ids(raw_df)
    Lake(spark, target).replace(
        IDENTIFIED_TRANSACTIONS, join_product_ids(products, raw_df)
    )
    return products.select(*PRODUCT_DESCRIPTION_COLUMNS, "product_id", "row_count")
