"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

The estimate is the mean and covariance of the most compact `support_fraction` of a group's points.
It is computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the points
nearest to the current estimate, refit on them, and stop when the determinant no longer decreases.
Initializing at the coordinate-wise median makes the fit deterministic. A floor on each variance
keeps the matrix nonsingular when most points have identical values (Boudt et al., 2020).

Each estimate is one row: `scope`, `centre`, `whitening` (the inverse of the covariance's Cholesky
factor, stored as a row-major lower triangle) and `log_det`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.rows import join_lookup
from tillhouse.sources.staging import ParquetStager

# Distance bins per factor of e. Points are ranked by bin to avoid sorting them individually.
_BINS_PER_LOG_UNIT = 32
# A group has converged once a step reduces its determinant by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    stddev_floors: Sequence[float],
    support_fraction: float,
    stage: ParquetStager,
) -> DataFrame:
    """Fit one MCD estimate per `scope`. The `point` column must be an array of finite doubles.

    `stddev_floors` gives the minimum standard deviation per dimension. Each step is an aggregation,
    so scope sizes can be arbitrarily skewed.
    """
    dims = range(len(stddev_floors))
    # Rounding bounds the number of distinct values the median aggregate holds in memory.
    grid_steps = [floor / 8 for floor in stddev_floors]
    medians = [
        F.median(F.round(F.col("point")[i] / grid_steps[i])) * grid_steps[i]
        for i in dims
    ]
    initial_whitening = [
        1 / stddev_floors[i] if i == j else 0.0
        for i, j in _lower_triangle_indices(len(stddev_floors))
    ]
    initial_estimates = points.groupBy("scope").agg(
        F.array(medians).alias("centre"),
        F.lit(initial_whitening).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
        F.lit(True).alias("moving"),
    )
    estimates, any_unconverged = stage.measuring(initial_estimates, F.max("moving"))
    while any_unconverged:
        moments = _compute_support_moments(
            points, estimates.filter("moving"), len(stddev_floors), support_fraction
        )
        updated = _estimate_covariance(moments, stddev_floors, support_fraction)
        updated = updated.withColumn(
            "moving", F.col("log_det") < F.col("before") - _CONVERGENCE_TOLERANCE
        )
        next_estimates = estimates.filter("NOT moving").unionByName(
            updated.drop("before")
        )
        estimates, any_unconverged = stage.measuring(next_estimates, F.max("moving"))
    return estimates.drop("moving")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from the estimate in the same row."""
    terms: list[list[str]] = [[] for _ in range(n_dims)]
    for flat_index, (i, j) in enumerate(_lower_triangle_indices(n_dims)):
        terms[i].append(f"whitening[{flat_index}] * (point[{j}] - centre[{j}])")
    return F.expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in terms))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    shape, x = degrees_of_freedom / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(500)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _lower_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _compute_support_moments(
    points: DataFrame, estimates: DataFrame, n_dims: int, support_fraction: float
) -> DataFrame:
    """Aggregate each scope's nearest points into count `n`, sums `s_i` and product sums `s_i_j`."""
    terms = {"n": "1L"}
    terms |= {f"s_{i}": f"point[{i}]" for i in range(n_dims)}
    terms |= {
        f"s_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _lower_triangle_indices(n_dims)
    }
    distance_bin = F.floor(
        _BINS_PER_LOG_UNIT * F.log1p(squared_distance(n_dims))
    ).alias("bin")
    bins = join_lookup(points, estimates, "scope").groupBy(
        "scope", "log_det", distance_bin
    )
    bins = bins.agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
    scope_window = Window.partitionBy("scope")
    n_closer = F.sum("n").over(scope_window.orderBy("bin")) - F.col("n")
    bins = bins.withColumn(
        "inside", n_closer < support_fraction * F.sum("n").over(scope_window)
    ).filter("inside")
    grouped = bins.groupBy("scope", F.col("log_det").alias("before"))
    return grouped.agg(*(F.sum(name).alias(name) for name in terms))


def _estimate_covariance(
    moments: DataFrame, stddev_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Build estimates from moments via the covariance's Cholesky factor `l` and its inverse `w`."""
    n_dims = len(stddev_floors)
    # Consistency correction: truncating a normal distribution underestimates its covariance.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )

    def build_residual_sql(i: int, j: int) -> str:
        covariance = f"{correction}D * (s_{i}_{j} / n - s_{i} / n * s_{j} / n)"
        regularization = f" + {stddev_floors[i] ** 2}D" if i == j else ""
        return (
            covariance
            + regularization
            + "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))
        )

    for j in range(n_dims):
        moments = moments.selectExpr(
            "*", f"sqrt({build_residual_sql(j, j)}) AS l_{j}_{j}"
        )
        off_diagonal_exprs = [
            f"({build_residual_sql(i, j)}) / l_{j}_{j} AS l_{i}_{j}"
            for i in range(j + 1, n_dims)
        ]
        inverse_exprs = [f"1 / l_{j}_{j} AS w_{j}_{j}"]
        for column in range(j):
            products = " + ".join(
                f"l_{j}_{k} * w_{k}_{column}" for k in range(column, j)
            )
            inverse_exprs.append(f"-({products}) / l_{j}_{j} AS w_{j}_{column}")
        moments = moments.selectExpr("*", *off_diagonal_exprs, *inverse_exprs)
    return moments.selectExpr(
        "scope",
        f"array({', '.join(f's_{i} / n' for i in range(n_dims))}) AS centre",
        f"array({', '.join(f'w_{i}_{j}' for i, j in _lower_triangle_indices(n_dims))}) AS whitening",
        f"2 * ({' + '.join(f'ln(l_{i}_{i})' for i in range(n_dims))}) AS log_det",
        "before",
    )
