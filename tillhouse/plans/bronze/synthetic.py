"""Generate a synthetic sales year for growth planning by sampling from a real year."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import move_to_year
from tillhouse.functions.draws import DRAW_KEY, uniform
from tillhouse.operators.ranking import find_free_id_range_start
from tillhouse.operators.sampling import (
    COPY_NO,
    IS_SAMPLED,
    append_sample,
    numbered_sample,
)
from tillhouse.plans.bronze.raw import normalize_raw, read_keyed_transactions
from tillhouse.plans.quality.profiles import YEAR_SUMMARY_COLUMNS, summarize_years
from tillhouse.sources.lake import Lake
from tillhouse.sources.staging import staging
from tillhouse.tables import DATED_COLUMNS, GOLD_ORDERS, Table

AUGMENTED_TRANSACTIONS = Table(
    "bronze",
    "augmented_transactions",
    DATED_COLUMNS | {"is_synthetic": "boolean"},
    "csv",
)
AUGMENTED_YEARS = Table("reports", "augmented_years", YEAR_SUMMARY_COLUMNS)


@dataclass(frozen=True)
class SyntheticYear:
    """Configuration for a synthetic year.

    The sample size is `growth` times the row count of `base_year`. Sampled rows are shifted to
    `target_year` and their totals are multiplied by a random uplift.
    """

    base_year: int = 2024
    target_year: int = 2025
    growth: float = 1.4
    lowest_uplift: float = 1.15
    highest_uplift: float = 1.25

    def __post_init__(self) -> None:
        if self.growth < 0 or self.lowest_uplift > self.highest_uplift:
            raise ValueError(
                f"growth must not be negative, nor the uplift range reversed: {self}"
            )

    def size(self, base_count: int) -> int:
        """Compute the sample size with exact arithmetic, since 45 * 1.4 < 63 in floating point."""
        return math.floor(base_count * Fraction(str(self.growth)))

    def changes(
        self, seed: int, *, year: str, date: str, total: str
    ) -> dict[str, Column]:
        """Return update expressions for a sampled row's `year`, `date` and `total` columns."""
        return {
            year: F.lit(self.target_year),
            date: move_to_year(date, self.target_year),
            total: F.col(total)
            * uniform(seed, "uplift", self.lowest_uplift, self.highest_uplift),
        }


def with_synthetic_year(
    transactions: DataFrame, year: SyntheticYear, seed: int
) -> DataFrame:
    """Append synthetic transactions, each keeping the transaction id of its source row.

    If the input has a row index, each synthetic row gets a unique index after all real rows.
    """
    in_base_year = F.col("txn_year") == year.base_year
    base_count = transactions.filter(in_base_year).count()
    combined = append_sample(
        transactions, in_base_year, base_count, year.size(base_count), seed
    )
    updates = year.changes(seed, year="txn_year", date="txn_date", total="total_amount")
    if "row_index" in transactions.columns:
        updates["row_index"] = F.col("row_index") + F.col(COPY_NO) * F.col("index_span")
    return combined.withColumns(
        {
            name: F.when(F.col(IS_SAMPLED), expr).otherwise(F.col(name))
            for name, expr in updates.items()
        }
    ).withColumnRenamed(IS_SAMPLED, "is_synthetic")


def with_unique_synthetic_ids(combined: DataFrame) -> DataFrame:
    """Derive synthetic transaction ids from row_index, unique even after truncation to integers."""
    max_index = combined.agg(F.max("row_index")).first()[0] or 0
    start = find_free_id_range_start(combined, "transaction_id", max_index + 1)
    new_id = F.when(F.col("is_synthetic"), (start + F.col("row_index")).cast("double"))
    return combined.withColumn(
        "transaction_id", new_id.otherwise(F.col("transaction_id"))
    )


def augment_year(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    year: SyntheticYear = SyntheticYear(),
    seed: int = 1,
) -> DataFrame:
    """Append a synthetic year to the raw transactions and write the result to bronze as CSV.

    Also writes the `augmented_years` report, with a row count and date summary for each year.
    """
    source_lake = Lake(spark, source)
    target_lake = Lake(spark, target)
    with staging(spark) as stage:
        combined = with_synthetic_year(
            normalize_raw(read_keyed_transactions(source_lake, stage)), year, seed
        )
        target_lake.replace_all(
            {
                AUGMENTED_TRANSACTIONS: combined,
                AUGMENTED_YEARS: summarize_years(combined),
            }
        )
    return target_lake.read(AUGMENTED_TRANSACTIONS)


def augment_year_fresh_keys(
    spark: SparkSession,
    source: str,
    *,
    year: SyntheticYear = SyntheticYear(),
    seed: int = 1,
) -> DataFrame:
    """Generate a synthetic year of orders with new ids, so they survive deduplication by key.

    New ids are consecutive and start after the highest existing id. The sample depends only on the
    seed and the order ids, not on the table's storage layout.
    """
    orders = Lake(spark, source).read(GOLD_ORDERS)
    in_base_year = F.col("order_year") == year.base_year
    max_id, base_count = orders.agg(F.max("order_id"), F.count_if(in_base_year)).first()
    base_orders = orders.filter(in_base_year).selectExpr(
        "order_id AS source_order_id",
        "order_date",
        "order_year",
        "order_total_purchases",
        "price",
        "order_total_amount",
        "product_id",
        "customer_id",
    )
    keyed = base_orders.withColumn(DRAW_KEY, F.col("source_order_id"))
    first_id = (max_id or 0) + 1
    sampled = numbered_sample(
        keyed, base_count, year.size(base_count), seed, "order_id", first_id
    )
    updates = year.changes(
        seed, year="order_year", date="order_date", total="order_total_amount"
    )
    return sampled.withColumns(updates).selectExpr("order_id", *base_orders.columns)
