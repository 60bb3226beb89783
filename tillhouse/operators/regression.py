"""Least-squares linear regression on monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_month_index(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based, chronological `month_index` and a `month_count` for each group.

    Expects one row per group and `month`, so window size is bounded by the number of calendar
    months. Missing months leave no gap in the index.
    """
    group_window = Window.partitionBy(*by)
    month_window = group_window.orderBy("month")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return series.withColumns(
        {
            "month_index": F.row_number().over(month_window) - 1,
            "month_count": F.count("*").over(full_window).cast("int"),
        }
    )


def fit_trend(series: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit an unweighted linear regression of `value_col` on the month index for each group.

    Adds month_index, month_count, slope, intercept, fitted, residual and rmse to every row.
    A single month has a slope of zero, and groups with one or two months are fitted exactly.
    """
    group_window = Window.partitionBy(*by)
    with_coefficients = with_month_index(series, by).withColumns(
        {
            "slope": F.coalesce(
                F.regr_slope(value_col, "month_index").over(group_window), F.lit(0.0)
            ),
            "intercept": F.coalesce(
                F.regr_intercept(value_col, "month_index").over(group_window), value_col
            ),
        }
    )
    return (
        with_coefficients.withColumn(
            "fitted",
            F.expr(
                f"if(month_count <= 2, {value_col}, intercept + slope * month_index)"
            ),
        )
        .withColumn("residual", F.col(value_col) - F.col("fitted"))
        .withColumn("rmse", F.sqrt(F.avg(F.pow("residual", 2)).over(group_window)))
    )


def extrapolate_trend(trend: DataFrame, horizon: int) -> DataFrame:
    """Forecast each group's next `horizon` months from `fit_trend` output, in column `fitted`."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    last_month = trend.filter("month_index = month_count - 1")
    steps = last_month.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return steps.withColumns(
        {
            "month": F.add_months("month", "ahead"),
            "month_index": F.expr("month_index + ahead"),
            "fitted": F.expr("intercept + slope * (month_index + ahead)"),
        }
    )
