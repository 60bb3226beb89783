"""Behavioural customer clustering and cluster profiling."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.clustering import (
    count_distinct_points,
    fit_kmeans,
    run_lloyd_iterations,
    assign_clusters,
    with_silhouettes,
)
from tillhouse.plans.reports.sales import aggregate_orders
from tillhouse.plans.segments.features import (
    SCALED_FEATURES,
    FEATURE_COLUMNS,
    HAS_ALL_FEATURES,
    NUMERIC_FEATURES,
    build_scaled_features,
    build_customer_features,
)
from tillhouse.plans.segments.model import SegmentModel, cached_points
from tillhouse.session import materialize, run_concurrently, create_small_df
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_TRANSACTIONS, Table

# The number of segments used in business planning, and the k-means initialization seed.
NUM_CLUSTERS = 4
SEED = 1

CUSTOMER_SEGMENTS = Table(
    "gold",
    "customer_segments",
    FEATURE_COLUMNS | {"income_encoded": "int", "prediction": "int"},
)
SEGMENT_PROFILES = Table(
    "reports",
    "segment_profiles",
    {"prediction": "int", "customers": "bigint"}
    | {f"avg_{name}": "double" for name in NUMERIC_FEATURES},
)

# Business-defined segments in cluster id order. All other segments share the next id.
BUSINESS_SEGMENTS = ("Regular", "Premium", "New")

_SWEEP_SCHEMA = (
    "k int, prediction int, centre array<double>, customers bigint, cost double"
)


def segment_customers(transactions: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Fit a segmentation model and return each customer's features and assigned cluster."""
    customers = materialize(build_customer_features(transactions))
    return SegmentModel.fit(customers, clusters, seed).assign(customers)


def profile_clusters(segmented: DataFrame) -> DataFrame:
    """Return the size and unscaled feature means of each cluster."""
    means = (F.expr(f"avg({name}) AS avg_{name}") for name in NUMERIC_FEATURES)
    clustered = segmented.filter(HAS_ALL_FEATURES)
    return clustered.groupBy("prediction").agg(F.count("*").alias("customers"), *means)


def customer_segmentation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by spending, activity, rating, age and income, and write them to gold.

    Customers missing any of the seven features get a null prediction. Each cluster's feature means
    are written to the `segment_profiles` report.
    """
    segmented = segment_customers(
        Lake(spark, source).read(GOLD_TRANSACTIONS), clusters, seed
    )
    lake = Lake(spark, target)
    staged_segments = lake.stage(CUSTOMER_SEGMENTS, segmented)
    staged_profiles = lake.stage(
        SEGMENT_PROFILES, profile_clusters(staged_segments.read())
    )
    staged_segments.commit()
    staged_profiles.commit()
    return staged_segments.read()


def segment_profiles(
    spark: SparkSession, source: str, *, clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster customers and return each cluster's size and feature means."""
    transactions = Lake(spark, source).read(GOLD_TRANSACTIONS)
    return profile_clusters(segment_customers(transactions, clusters, seed))


def segment_separation(
    spark: SparkSession, source: str, *, clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Measure cluster separation as the mean silhouette score per cluster.

    A score near 1 indicates a well-separated cluster; near 0, an arbitrary split of the data.
    borderline_customers counts those closer on average to another cluster's members than their own.
    """
    customers = materialize(
        build_customer_features(Lake(spark, source).read(GOLD_TRANSACTIONS))
    )
    model = SegmentModel.fit(customers, clusters, seed)
    points = model.scaler.scale(model.assign(customers)).filter(HAS_ALL_FEATURES)
    scored = with_silhouettes(points, SCALED_FEATURES, "prediction")
    return scored.groupBy("prediction").agg(
        F.count("*").alias("customers"),
        F.avg("silhouette").alias("silhouette"),
        F.expr("count_if(silhouette < 0) AS borderline_customers"),
    )


def sales_by_learned_segment(
    spark: SparkSession, source: str, *, clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Aggregate customers, orders, units and total amount by cluster and product category.

    Unassigned customers are grouped under a null prediction, so totals reconcile with overall sales.
    """
    transactions = Lake(spark, source).read(GOLD_TRANSACTIONS)
    assignments = segment_customers(transactions, clusters, seed).selectExpr(
        "customer_id AS member_id", "prediction"
    )
    category_totals = aggregate_orders(transactions, "customer_id", "product_category")
    return (
        category_totals.join(assignments, F.equal_null("customer_id", "member_id"))
        .groupBy("prediction", "product_category")
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("total_units"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def segment_new_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = date(2025, 1, 1),
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
    refit: bool = False,
) -> DataFrame:
    """Fit clusters on established customers, then assign both them and those new since `cutoff`.

    The model is saved in `target`. Later runs with the same settings reuse it unless `refit` is
    set, so cluster ids stay stable.
    """
    features = build_customer_features(
        Lake(spark, source).read(GOLD_TRANSACTIONS), "order_date"
    )
    is_new = F.coalesce(F.col("order_date") >= cutoff, F.lit(False))
    customers = materialize(features.withColumn("is_new", is_new))

    lake = Lake(spark, target)
    settings = {"cutoff": cutoff.isoformat(), "clusters": clusters, "seed": seed}
    model = None if refit else SegmentModel.load(lake, settings)
    if model is None:
        model = SegmentModel.fit(customers.filter("NOT is_new"), clusters, seed)
        model.save(lake, settings)
    return (
        model.assign(customers)
        .filter(HAS_ALL_FEATURES)
        .select("customer_id", "is_new", "prediction")
    )


def segments_from_business_labels(spark: SparkSession, source: str) -> DataFrame:
    """Refine the business-defined segments into behavioural clusters with stable ids.

    k-means is initialized from the segment on each customer's first order, so it is deterministic.
    """
    points, count = build_scaled_features(
        Lake(spark, source).read(GOLD_TRANSACTIONS), "customer_segment"
    )
    cases = " ".join(
        f"WHEN '{name}' THEN {n}" for n, name in enumerate(BUSINESS_SEGMENTS)
    )
    initialized = points.withColumn(
        "start_cluster",
        F.expr(f"CASE customer_segment {cases} ELSE {len(BUSINESS_SEGMENTS)} END"),
    )
    with cached_points(initialized, count, "start_cluster") as cached_df:
        centroids, iterations = run_lloyd_iterations(
            cached_df, SCALED_FEATURES, "start_cluster"
        )
    return assign_clusters(
        initialized, SCALED_FEATURES, centroids, "prediction"
    ).select(
        "customer_id", "start_cluster", "prediction", F.lit(iterations).alias("rounds")
    )


def segment_count_sweep(
    spark: SparkSession,
    source: str,
    *,
    fewest: int = 2,
    most: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Return centroids, sizes and costs for each k from `fewest` to `most`, to help choose k.

    Values of k greater than the number of distinct points are skipped.
    """
    points, count = build_scaled_features(Lake(spark, source).read(GOLD_TRANSACTIONS))
    with cached_points(points, count) as cached_df:
        k_values = range(
            fewest, count_distinct_points(cached_df, SCALED_FEATURES, most) + 1
        )
        fits = run_concurrently(
            spark,
            [
                partial(fit_kmeans, cached_df, SCALED_FEATURES, k, seed)
                for k in k_values
            ],
        )
    rows = [
        (k, cluster_id, centroids[cluster_id], cluster.size, cluster.cost)
        for k, (centroids, clusters) in zip(k_values, fits)
        for cluster_id, cluster in sorted(clusters.items())
    ]
    return create_small_df(spark, rows, _SWEEP_SCHEMA)
