"""Forecast evaluation: out-of-sample backtesting and year-over-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_month
from tillhouse.operators.regression import with_month_index
from tillhouse.plans.forecast.trends import select_valid_sales, monthly_sales
from tillhouse.plans.reports.sales import aggregate_orders
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_ORDERS, GOLD_TRANSACTIONS


def sales_forecast_backtest(
    spark: SparkSession, source: str, *, history: int = 12
) -> DataFrame:
    """Backtest one-month-ahead forecasts over an expanding window of at least `history` months.

    `monthly_sales_forecast` reports in-sample error. Here every row carries the overall
    out-of-sample error, trend_rmse, and naive_rmse, the error of a baseline that predicts the
    previous month's sales.
    """
    if history < 2:
        raise ValueError("a line needs a history of at least two months")
    months = with_month_index(
        monthly_sales(select_valid_sales(Lake(spark, source).read(GOLD_TRANSACTIONS)))
    )
    # Unpartitioned windows are safe here: there is only one row per calendar month.
    month_window = Window.orderBy("month")
    full_window = Window.partitionBy()
    training_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    slope = F.regr_slope("sales", "month_index").over(training_window)
    intercept = F.regr_intercept("sales", "month_index").over(training_window)
    forecasts = {
        "trend": intercept + slope * F.col("month_index"),
        "naive": F.lag("sales").over(month_window),
    }
    test_months = months.withColumns(forecasts).filter(F.col("month_index") >= history)
    squared_errors = {
        name: F.pow(F.col("sales") - F.col(name), 2) for name in forecasts
    }
    return test_months.select(
        format_month("month").alias("order_ym"),
        F.col("sales").alias("order_total_amount"),
        *(F.col(name).alias(f"{name}_forecast") for name in forecasts),
        *(
            F.sqrt(F.avg(squared_errors[name]).over(full_window)).alias(f"{name}_rmse")
            for name in forecasts
        ),
    )


def yearly_sales_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return order count, units and revenue per calendar year, with year-over-year growth ratios.

    Shows whether a synthetic year's growth is preserved after cleaning. A ratio is null if the
    previous year has no orders or a total of zero.
    """
    dated_orders = (
        Lake(spark, source).read(GOLD_ORDERS).filter("order_date IS NOT NULL")
    )
    yearly_totals = aggregate_orders(
        dated_orders, F.year("order_date").alias("calendar_year")
    )
    # An unpartitioned window is safe here: there is only one row per calendar year.
    previous_year = Window.orderBy("calendar_year").rangeBetween(-1, -1)
    growth_cols = {
        "orders": "order_growth",
        "units": "unit_growth",
        "total_amount": "amount_growth",
    }
    return yearly_totals.select(
        "calendar_year",
        F.col("orders").alias("order_count"),
        F.col("units").alias("total_units"),
        "total_amount",
        *(
            F.try_divide(measure, F.max(measure).over(previous_year)).alias(name)
            for measure, name in growth_cols.items()
        ),
    )
