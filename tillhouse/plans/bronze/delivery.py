"""Generate ship and delivery dates, missing from the exports, from per-segment delivery terms."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.draws import uniform_integer
from tillhouse.plans.bronze.raw import read_keyed_transactions
from tillhouse.sources.lake import Lake


class DeliveryTerms(NamedTuple):
    days_to_ship: int
    fastest_delivery: int
    slowest_delivery: int


# Calendar days from order to shipping, and from shipping to delivery.
DELIVERY_TERMS = {
    "Regular": DeliveryTerms(days_to_ship=4, fastest_delivery=2, slowest_delivery=3),
    "Premium": DeliveryTerms(days_to_ship=3, fastest_delivery=1, slowest_delivery=2),
    "New": DeliveryTerms(days_to_ship=4, fastest_delivery=3, slowest_delivery=4),
}


def delivery_term_for_segment(field: str) -> Column:
    """Look up a `DeliveryTerms` field by exact customer segment; unknown segments return null."""
    cases = (
        f"WHEN '{segment}' THEN {getattr(terms, field)}"
        for segment, terms in DELIVERY_TERMS.items()
    )
    return F.expr(f"CASE customer_segment {' '.join(cases)} END")


def with_delivery_dates(transactions: DataFrame, seed: int) -> DataFrame:
    """Add ship_date and delivery_date to transactions that have a `DRAW_KEY` column.

    Both are null if the transaction date is null or the customer segment is unknown.
    """
    days_in_transit = uniform_integer(
        seed,
        "delivery",
        delivery_term_for_segment("fastest_delivery"),
        delivery_term_for_segment("slowest_delivery"),
    )
    shipped = transactions.withColumn(
        "ship_date", F.date_add("txn_date", delivery_term_for_segment("days_to_ship"))
    )
    return shipped.withColumn(
        "delivery_date", F.date_add("ship_date", days_in_transit.cast("int"))
    )


def ship_and_delivery_dates(
    spark: SparkSession, source: str, *, seed: int = 1
) -> DataFrame:
    """Generate ship and delivery dates for each raw transaction based on its customer segment."""
    columns = "transaction_id", "customer_segment", "txn_date"
    raw_df = read_keyed_transactions(Lake(spark, source), names=columns)
    return with_delivery_dates(
        raw_df.withColumn("txn_date", parse_date("txn_date")), seed
    ).selectExpr(
        "nanvl(transaction_id, NULL) AS transaction_id",
        "customer_segment",
        "txn_date",
        "ship_date",
        "delivery_date",
    )
