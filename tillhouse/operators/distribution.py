"""Histograms and Gaussian kernel density estimates (KDE) for a numeric column."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_below
from tillhouse.session import materialize, create_small_df

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_EXACT_KERNEL_CUTOFF = 39
# Beyond this many bandwidths, 1e14 values combined contribute under 0.1% of one kernel's peak.
_APPROX_KERNEL_CUTOFF = 9
# Replacing values with their mean in bins of 1/64 bandwidth changes a kernel by under 0.3% within
# the cutoff.
_CELLS_PER_BANDWIDTH = 64
_MIN_DENSITY = 1e-100


@dataclass(frozen=True)
class Distribution:
    """A frequency table (`value`, `weight`) and statistics for a column's non-null values."""

    values: DataFrame
    count: int
    low: float | None
    high: float | None
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Distribution:
        non_null_df = df.select(F.col(column).cast("double").alias("value")).dropna()
        values_df = materialize(
            non_null_df.groupBy("value").agg(F.count("*").alias("weight"))
        )
        mean = values_df.selectExpr("sum(value * weight) / sum(weight)").scalar()
        stats_df = values_df.withColumn("offset", F.col("value") - mean).selectExpr(
            "coalesce(sum(weight), 0)",
            "min(value)",
            "max(value)",
            "sqrt(try_divide(sum(offset * offset * weight), sum(weight) - 1))",
        )
        return cls(values_df, *stats_df.first())

    @property
    def bandwidth(self) -> float:
        """The kernel bandwidth according to Scott's rule."""
        return self.deviation * self.count ** (-1 / 5)

    def histogram(self, bins: int) -> DataFrame:
        """Return an equal-width histogram with columns bin_no, bin_start, bin_end and weight.

        The last bin includes its upper edge, and empty bins are kept. A constant column produces
        a single bin.
        """
        if self.low == self.high:
            return self.values.selectExpr(
                "0 AS bin_no", "value AS bin_start", "value AS bin_end", "weight"
            )
        span = self.high - self.low
        bin_expr = F.least(
            F.floor((F.col("value") - self.low) / span * bins), F.lit(bins - 1)
        )
        binned_df = self.values.select(bin_expr.cast("int").alias("bin_no"), "weight")
        bin_no = F.col("bin_no")
        return _sum_weights_per_bin(binned_df, "bin_no", bins).select(
            bin_no,
            (self.low + bin_no * span / bins).alias("bin_start"),
            (self.low + (bin_no + 1) * span / bins).alias("bin_end"),
            "weight",
        )

    def density(self, num_points: int) -> DataFrame:
        """Return the KDE (point_no, value, density) on an evenly spaced grid from min to max."""
        if self.low == self.high:
            return self._no_curve()
        return self._curve(self.values, num_points, _EXACT_KERNEL_CUTOFF)

    def approximate_density(self, num_points: int) -> DataFrame:
        """Approximate `density` to within 1% of its peak by binning nearby values."""
        if self.low == self.high:
            return self._no_curve()
        bin_expr = F.floor(
            (F.col("value") - self.low) / (self.bandwidth / _CELLS_PER_BANDWIDTH)
        )
        binned_df = self.values.groupBy(bin_expr).agg(
            F.expr("sum(value * weight) / sum(weight) AS value"),
            F.sum("weight").alias("weight"),
        )
        return self._curve(binned_df, num_points, _APPROX_KERNEL_CUTOFF)

    def _curve(self, values_df: DataFrame, num_points: int, cutoff: int) -> DataFrame:
        span = self.high - self.low
        value = F.col("value")
        point_no = F.col("point_no")
        step = span / (num_points - 1)
        grid_value = self.low + point_no * span / (num_points - 1)

        radius = cutoff * self.bandwidth
        first_idx = F.greatest(F.floor((value - self.low - radius) / step), F.lit(0))
        last_idx = F.least(
            F.ceil((value - self.low + radius) / step), F.lit(num_points - 1)
        )
        grid_indices = F.explode(
            F.sequence(first_idx.cast("int"), last_idx.cast("int"))
        )
        kernel = F.exp(-0.5 * F.pow((grid_value - value) / self.bandwidth, 2))
        contributions_df = values_df.withColumn("point_no", grid_indices).select(
            point_no, (F.col("weight") * kernel).alias("weight")
        )

        density = F.col("weight") / (
            self.count * self.bandwidth * math.sqrt(2 * math.pi)
        )
        return _sum_weights_per_bin(contributions_df, "point_no", num_points).select(
            point_no,
            grid_value.alias("value"),
            zero_if_below(density, _MIN_DENSITY).alias("density"),
        )

    def _no_curve(self) -> DataFrame:
        spark = self.values.sparkSession
        return create_small_df(spark, [], "point_no int, value double, density double")


def _sum_weights_per_bin(df: DataFrame, bin_col: str, num_bins: int) -> DataFrame:
    """Sum `weight` for each bin from 0 to `num_bins` - 1, in order, filling empty bins with 0."""
    zeros_df = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        f"CAST(id AS int) AS {bin_col}", "0L AS weight"
    )
    return (
        df.unionByName(zeros_df)
        .groupBy(bin_col)
        .agg(F.sum("weight").alias("weight"))
        .orderBy(bin_col)
    )
