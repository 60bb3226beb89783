"""Euclidean k-means over numeric columns that hold no nulls.

Each iteration is one pass over the points, and brings back one row per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]

MAX_ITERATIONS = 20
# Centres have settled when one more iteration would move and gain no more than these shares.
_REASSIGNMENT_TOLERANCE = 0.02
_COST_TOLERANCE = 0.01


@dataclass(frozen=True)
class ClusterStats:
    """The points nearest to one centre: `cost` sums their squared distances to it."""

    size: int
    mean: list[float]
    cost: float
    newcomers: int


def assign_clusters(
    points: DataFrame, features: Sequence[str], centres: Centroids, name: str
) -> DataFrame:
    """Set `name` to the number of the nearest centre, ties to the lowest; null without centres."""
    if not centres:
        return points.withColumn(name, F.lit(None).cast("int"))
    placed = _with_nearest_centroid(points, features, centres)
    return placed.withColumn(name, F.col("_closest.number")).drop("_closest")


def describe_clusters(
    points: DataFrame,
    features: Sequence[str],
    centres: Centroids,
    before: str | None = None,
) -> dict[int, ClusterStats]:
    """Put every point with its nearest centre and sum up the non-empty clusters.

    The column `before` holds each point's earlier cluster; a point that leaves it is a newcomer.
    """
    placed = _with_nearest_centroid(points, features, centres)
    number = F.col("_closest.number")
    newcomers = F.count_if(number != F.col(before)) if before else F.lit(0)
    figures = F.count("*"), _mean_vector(features), F.sum("_closest.cost"), newcomers
    return {
        row[0]: ClusterStats(*row[1:])
        for row in placed.groupBy(number).agg(*figures).collect()
    }


def run_lloyd_iterations(
    points: DataFrame,
    features: Sequence[str],
    start: str,
    iterations: int = MAX_ITERATIONS,
) -> tuple[Centroids, int]:
    """Lloyd's algorithm from the clusters in `start`: the last centres and the iterations run.

    It stops after the first iteration that moves no point. A cluster that runs empty stays empty.
    """
    means = dict(points.groupBy(start).agg(_mean_vector(features)).collect())
    centres, placed, done = {}, points, 0
    while means and done < iterations:
        centres, done = means, done + 1
        clusters = describe_clusters(placed, features, centres, before=start)
        if not any(cluster.newcomers for cluster in clusters.values()):
            break
        means = _means(clusters)
        placed = assign_clusters(points, features, centres, start)
    return centres, done


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int,
    iterations: int = MAX_ITERATIONS,
) -> tuple[Centroids, dict[int, ClusterStats]]:
    """Settled centres numbered from 0, and their clusters, for points that must not be empty.

    There are fewer than `k` only if there are fewer distinct points.
    """
    vectors = points.select(array_to_vector(F.array(*features)).alias("features"))
    # The block solver, which MLlib may choose by itself, fails on fewer than k distinct points.
    model = KMeans(k=k, seed=seed, maxIter=iterations, solver="row").fit(vectors)
    centres = {
        number: centre.tolist() for number, centre in enumerate(model.clusterCenters())
    }
    return refine_until_converged(points, features, centres, k)


def refine_until_converged(
    points: DataFrame, features: Sequence[str], centres: Centroids, k: int
) -> tuple[Centroids, dict[int, ClusterStats]]:
    """Iterate on from `centres` until they hardly move and none of `k` clusters is empty.

    MLlib promises neither: it stops at its iteration limit, and leaves an empty cluster empty.
    Every iteration must lower the cost, so this ends; one that does not is an error.
    """
    clusters = describe_clusters(points, features, centres)
    if len(clusters) < k:
        k = count_distinct_points(points, features, k)

    while True:
        occupied = sorted(clusters)
        centres = {new: centres[old] for new, old in enumerate(occupied)}
        clusters = {new: clusters[old] for new, old in enumerate(occupied)}
        if len(clusters) < k:
            moved = centres | {
                len(centres): _find_farthest_point(points, features, centres)
            }
            after = describe_clusters(points, features, moved)
        else:
            if not _cost_reduction(centres, clusters):
                return centres, clusters
            moved = _means(clusters)
            placed = assign_clusters(points, features, centres, "_before")
            after = describe_clusters(placed, features, moved, before="_before")
            little_to_gain = _cost_converged(centres, clusters) and _cost_converged(
                moved, after
            )
            if little_to_gain and _assignments_converged(after):
                return centres, clusters
        if not _total_cost(after) < _total_cost(clusters):
            raise ArithmeticError(
                f"k-means with {k} clusters stopped gaining before it settled"
            )
        centres, clusters = moved, after


def count_distinct_points(
    points: DataFrame, features: Sequence[str], up_to: int
) -> int:
    return points.select(*features).distinct().limit(up_to).count()


def with_silhouettes(points: DataFrame, features: Sequence[str], own: str) -> DataFrame:
    """Add `silhouette`: how much closer a point lies to its cluster `own` than to the next one.

    It runs from -1 to 1. A point alone in its cluster scores 0; a single cluster gives null.
    A point's mean squared distance to a cluster's points is its squared distance to their mean plus
    their variance, so no two points are ever compared.
    """
    spread = F.expr(" + ".join(f"var_pop({name})" for name in features))
    clusters = (
        points.groupBy(own).agg(_mean_vector(features), F.count("*"), spread).collect()
    )
    if len(clusters) < 2:
        return points.withColumn("silhouette", F.lit(None).cast("double"))

    within, outside = [], []
    for number, _, size, variance in clusters:
        distance = F.expr(_squared_distance(features, number)) + variance
        within.append(
            F.when(F.col(own) == number, F.try_divide(distance * size, F.lit(size - 1)))
        )
        outside.append(F.when(F.col(own) != number, distance))
    beside = _with_centroids(
        points, features, {number: mean for number, mean, *_ in clusters}
    )
    measured = beside.withColumns(
        {"_near": F.coalesce(*within), "_far": F.least(*outside)}
    )
    score = F.expr("coalesce(try_divide(_far - _near, greatest(_near, _far)), 0)")
    return measured.select(*points.columns, score.alias("silhouette"))


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: Centroids
) -> list[float]:
    placed = _with_nearest_centroid(points, features, centres)
    return list(
        placed.orderBy(F.desc("_closest.cost"), *features).select(*features).first()
    )


def _assignments_converged(clusters: Mapping[int, ClusterStats]) -> bool:
    moved = sum(cluster.newcomers for cluster in clusters.values())
    return moved <= _REASSIGNMENT_TOLERANCE * sum(
        cluster.size for cluster in clusters.values()
    )


def _cost_converged(centres: Centroids, clusters: Mapping[int, ClusterStats]) -> bool:
    return _cost_reduction(centres, clusters) <= _COST_TOLERANCE * _total_cost(clusters)


def _cost_reduction(centres: Centroids, clusters: Mapping[int, ClusterStats]) -> float:
    """What moving the centres to their clusters' means would save, rounding noise aside."""
    return sum(
        cluster.size * math.dist(centres[number], cluster.mean) ** 2
        for number, cluster in clusters.items()
        if not all(map(math.isclose, centres[number], cluster.mean))
    )


def _total_cost(clusters: Mapping[int, ClusterStats]) -> float:
    return sum(cluster.cost for cluster in clusters.values())


def _means(clusters: Mapping[int, ClusterStats]) -> Centroids:
    return {number: cluster.mean for number, cluster in clusters.items()}


def _mean_vector(features: Sequence[str]) -> Column:
    means = ", ".join(f"avg({name})" for name in features)
    return F.expr(f"array({means})")


def _with_nearest_centroid(
    points: DataFrame, features: Sequence[str], centres: Centroids
) -> DataFrame:
    """Add `_closest`: the squared distance `cost` to the nearest centre, and its `number`."""
    scored = (
        f"({_squared_distance(features, n)} AS cost, {n} AS number)"
        for n in sorted(centres)
    )
    closest = F.expr(f"array_min(array({', '.join(scored)}))")
    return (
        _with_centroids(points, features, centres)
        .withColumn("_closest", closest)
        .drop("_centres")
    )


def _with_centroids(
    points: DataFrame, features: Sequence[str], centres: Centroids
) -> DataFrame:
    """Add all centres' coordinates to every point, as the struct `_centres`.

    Coming from a one-row generator they stay data, where constants would become part of the
    generated code. All iterations thus run the same code, which the JVM optimizes only once.
    """
    coordinates = ", ".join(
        f"{value}D AS {name}_{number}"
        for number in sorted(centres)
        for name, value in zip(features, centres[number])
    )
    return points.withColumn(
        "_centres", F.expr(f"explode(array(struct({coordinates})))")
    )


def _squared_distance(features: Sequence[str], number: int) -> str:
    offsets = (f"({name} - _centres.{name}_{number})" for name in features)
    return " + ".join(f"{offset} * {offset}" for offset in offsets)
