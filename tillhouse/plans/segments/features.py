"""Build and scale the seven customer features used for clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.cleaning import nulls_last_sort_keys
from tillhouse.operators.joins import join_dimensions
from tillhouse.operators.ranking import number_rows
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_TRANSACTIONS

FEATURE_COLUMNS = {
    "customer_id": "bigint",
    "total_amount_spent": "double",
    "total_transactions": "bigint",
    "average_spend_per_transaction": "double",
    "total_quantity_purchased": "bigint",
    "average_rating": "double",
    "customer_age": "int",
    "income": "string",
}

# Feature name -> scaled column name, in feature vector order.
SCALED_NAMES = {
    "total_amount_spent": "scaled_spent",
    "total_transactions": "scaled_orders",
    "average_spend_per_transaction": "scaled_price",
    "total_quantity_purchased": "scaled_units",
    "average_rating": "scaled_rating",
    "customer_age": "scaled_age",
    "income_encoded": "scaled_income",
}
NUMERIC_FEATURES = list(SCALED_NAMES)
SCALED_FEATURES = list(SCALED_NAMES.values())

# Only customers with all seven features can be clustered.
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES)

# Relative and absolute tolerance for floating-point rounding error in sums and means.
_EPSILON = 1e-10


def build_customer_features(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate batch or streaming transactions into `FEATURE_COLUMNS` per customer.

    Age, income and any `extra_columns` come from the customer's first order: the one with the
    earliest date (nulls last), with ties broken by lowest order id.
    """
    first_order = F.min_by(
        F.struct("age", "income", *extra_columns),
        F.struct(*nulls_last_sort_keys("order_date"), "order_id"),
    )
    return transactions.groupBy("customer_id").agg(
        F.sum(finite_or_null("order_total_amount")).alias("total_amount_spent"),
        F.count("*").alias("total_transactions"),
        F.avg(finite_or_null("order_amount")).alias("average_spend_per_transaction"),
        F.sum("order_total_purchases").alias("total_quantity_purchased"),
        F.avg("ratings").alias("average_rating"),
        first_order["age"].alias("customer_age"),
        *(first_order[name].alias(name) for name in ("income", *extra_columns)),
    )


def build_income_index(customers: DataFrame) -> DataFrame:
    """Index income categories from 0 by descending customer count, then by label, with null last."""
    counts = customers.groupBy("income").agg(F.count("*").alias("customers"))
    indexed = number_rows(
        counts, [F.isnull("income"), F.desc("customers"), "income"], "number"
    )
    return indexed.selectExpr("income", "customers", "int(number) AS income_encoded")


def encode_incomes(customers: DataFrame, income_index: DataFrame) -> DataFrame:
    """Add income_encoded from `income_index`; null and unseen labels share the next index."""
    lookup = income_index.filter("income IS NOT NULL").select(
        "income", "income_encoded"
    )
    encoded = join_dimensions(customers, how="left", income=lookup).fillna(
        {"income_encoded": lookup.count()}
    )
    return encoded.selectExpr(*customers.columns, "income_encoded")


@dataclass(frozen=True)
class Scaler:
    """Feature scaler holding the sample size and each feature's sample standard deviation."""

    points: int
    deviations: Sequence[float]

    @classmethod
    def fit(cls, encoded: DataFrame) -> Scaler:
        """Compute standard deviations, using 0 for features constant up to rounding error."""
        stat_exprs = (
            f"(min({name}), max({name}), stddev_samp({name}))"
            for name in NUMERIC_FEATURES
        )
        count, *feature_stats = (
            encoded.filter(HAS_ALL_FEATURES).selectExpr("count(*)", *stat_exprs).first()
        )

        def stddev_or_zero(
            min_value: float, max_value: float, stddev: float | None
        ) -> float:
            is_finite = stddev is not None and math.isfinite(stddev)
            has_variance = is_finite and not math.isclose(
                min_value, max_value, rel_tol=_EPSILON, abs_tol=_EPSILON
            )
            return stddev if has_variance else 0.0

        return cls(count, [stddev_or_zero(*stats) for stats in feature_stats])

    def scale(self, encoded: DataFrame) -> DataFrame:
        """Add the `SCALED_FEATURES` columns without mean centring. Constant features become 0."""
        scale_exprs = (
            f"{name} / {stddev}D AS {scaled_name}" if stddev else f"0D AS {scaled_name}"
            for (name, scaled_name), stddev in zip(
                SCALED_NAMES.items(), self.deviations
            )
        )
        return encoded.selectExpr("*", *scale_exprs)


def build_scaled_features(
    transactions: DataFrame, *extra_columns: str
) -> tuple[DataFrame, int]:
    """Return customers with no missing features, with scaled columns added, and their count."""
    customers = materialize(build_customer_features(transactions, *extra_columns))
    encoded = encode_incomes(customers, build_income_index(customers))
    scaler = Scaler.fit(encoded)
    return scaler.scale(encoded).filter(HAS_ALL_FEATURES), scaler.points


def customer_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's spending, activity and rating, plus age and income at first order.

    By business definition, average_spend_per_transaction is the mean unit price.
    """
    return build_customer_features(Lake(spark, source).read(GOLD_TRANSACTIONS))


def income_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Return the income categories indexed by descending customer count."""
    return build_income_index(customer_features(spark, source))


def scaled_customer_features(spark: SparkSession, source: str) -> DataFrame:
    """Return features scaled to unit standard deviation, for customers who have all seven."""
    points, _ = build_scaled_features(Lake(spark, source).read(GOLD_TRANSACTIONS))
    return points.selectExpr("customer_id", *SCALED_FEATURES)
