"""Chart data for the distribution of customers' average units per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.distribution import Distribution
from tillhouse.plans.reports.sales import avg_purchase_per_customer


def avg_purchase_histogram(
    spark: SparkSession, source: str, *, bins: int = 30
) -> DataFrame:
    """Count customers in equal-width bins of average units per order."""
    return (
        _avg_purchase_distribution(spark, source)
        .histogram(bins)
        .withColumnRenamed("weight", "customers")
    )


def avg_purchase_density(
    spark: SparkSession, source: str, *, points: int = 200
) -> DataFrame:
    """Compute the exact Gaussian kernel density estimate of customers' average units per order."""
    return (
        _avg_purchase_distribution(spark, source)
        .density(points)
        .withColumnRenamed("value", "avg_purchase")
    )


def approx_purchase_density(
    spark: SparkSession, source: str, *, points: int = 200
) -> DataFrame:
    """Approximate the density to within 1% of its peak; cheaper for high-cardinality averages."""
    density = _avg_purchase_distribution(spark, source).approximate_density(points)
    return density.withColumnRenamed("value", "avg_purchase")


def _avg_purchase_distribution(spark: SparkSession, source: str) -> Distribution:
    return Distribution.of(avg_purchase_per_customer(spark, source), "avg_purchase")
