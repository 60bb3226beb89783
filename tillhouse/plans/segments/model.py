"""The customer segmentation model: income index, feature scaler and cluster centroids."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.clustering import Centroids, fit_kmeans, assign_clusters
from tillhouse.plans.segments.features import (
    SCALED_FEATURES,
    HAS_ALL_FEATURES,
    Scaler,
    encode_incomes,
    build_income_index,
)
from tillhouse.session import cached, get_shuffle_partitions
from tillhouse.sources.lake import Lake
from tillhouse.tables import Table

# The table stores the income index. The scaler and centroids are stored in the same load's report.
SEGMENT_MODEL = Table(
    "models", "segment_model", {"income": "string", "income_encoded": "int"}
)

_MIN_POINTS_PER_TASK = 20_000


@contextmanager
def cached_points(points: DataFrame, count: int, *more: str) -> Iterator[DataFrame]:
    """Cache the scaled features, plus any columns in `more`, for iterative passes.

    Rows are partitioned and sorted by customer id so that seeded initialization does not depend on
    the input file layout.
    """
    max_partitions = get_shuffle_partitions(points.sparkSession)
    num_partitions = min(
        max_partitions, math.ceil(max(count, 1) / _MIN_POINTS_PER_TASK)
    )
    partitioned = points.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    # The features have no nulls. fillna marks them non-nullable, so the generated distance code
    # can skip null checks.
    with cached(
        partitioned.select(*SCALED_FEATURES, *more).fillna(0, SCALED_FEATURES)
    ) as cached_df:
        cached_df.count()
        yield cached_df


@dataclass(frozen=True)
class SegmentModel:
    incomes: DataFrame
    scaler: Scaler
    centres: Centroids

    @classmethod
    def fit(cls, customers: DataFrame, num_clusters: int, seed: int) -> SegmentModel:
        """Fit the model on per-customer features. `customers` is scanned several times."""
        income_index = build_income_index(customers)
        encoded = encode_incomes(customers, income_index)
        scaler = Scaler.fit(encoded)
        if not scaler.points:
            return cls(income_index, scaler, {})
        with cached_points(
            scaler.scale(encoded).filter(HAS_ALL_FEATURES), scaler.points
        ) as points:
            centroids, _ = fit_kmeans(points, SCALED_FEATURES, num_clusters, seed)
        return cls(income_index, scaler, centroids)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add income_encoded and `prediction` (nearest cluster, or null if a feature is missing)."""
        scaled = self.scaler.scale(encode_incomes(customers, self.incomes))
        assigned = assign_clusters(
            scaled.fillna(0, SCALED_FEATURES), SCALED_FEATURES, self.centres, "nearest"
        )
        prediction = F.when(F.expr(HAS_ALL_FEATURES), F.col("nearest"))
        return assigned.withColumn("prediction", prediction).drop(
            "nearest", *SCALED_FEATURES
        )

    def save(self, lake: Lake, settings: dict[str, Any]) -> None:
        """Save the model together with its training settings."""
        centroids = [self.centres[cluster_id] for cluster_id in sorted(self.centres)]
        staged = lake.stage(SEGMENT_MODEL, self.incomes)
        staged.noting(
            settings=settings, scaler=asdict(self.scaler), centres=centroids
        ).commit()

    @classmethod
    def load(cls, lake: Lake, settings: dict[str, Any]) -> SegmentModel | None:
        """Load the saved model if it has centroids and matching settings; otherwise return None."""
        metadata = lake.report(SEGMENT_MODEL) if lake.has(SEGMENT_MODEL) else {}
        if metadata.get("settings") != settings or not metadata["centres"]:
            return None
        centroids = dict(enumerate(metadata["centres"]))
        return cls(lake.read(SEGMENT_MODEL), Scaler(**metadata["scaler"]), centroids)
