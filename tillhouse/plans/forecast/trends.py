"""Monthly least-squares trends based on order_date, ignoring the stored year and month columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, format_month
from tillhouse.functions.numbers import finite_or_null, zero_if_below
from tillhouse.operators.regression import (
    extrapolate_trend,
    fit_trend,
    with_month_index,
)
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_ORDERS, GOLD_PRODUCTS, GOLD_TRANSACTIONS

# Magnitudes below these thresholds are floating-point noise and are reported as 0.
_MONEY_EPSILON = 1e-4
_UNITS_EPSILON = 1e-9


def select_valid_sales(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `month`, `sales` and `extra_cols` from orders that have a date and a finite amount."""
    month = truncate_to_month("order_date")
    sales = finite_or_null("order_total_amount")
    return orders.select(
        month.alias("month"), sales.alias("sales"), *extra_cols
    ).filter("month IS NOT NULL AND sales IS NOT NULL")


def monthly_sales(sales: DataFrame, *by: str) -> DataFrame:
    return sales.groupBy(*by, "month").agg(F.sum("sales").alias("sales"))


def monthly_sales_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return actual and fitted monthly sales, with residuals and the trend's RMSE."""
    sales = select_valid_sales(Lake(spark, source).read(GOLD_TRANSACTIONS))
    return fit_trend(monthly_sales(sales), "sales").select(
        format_month("month").alias("order_ym"),
        "month_index",
        F.col("sales").alias("order_total_amount"),
        F.col("fitted").alias("predicted_sales"),
        F.col("residual").alias("difference"),
        F.expr("if(residual >= 0, 'up', 'down') AS direction"),
        "slope",
        "rmse",
    )


def sales_forecast_ahead(
    spark: SparkSession, source: str, *, horizon: int = 12
) -> DataFrame:
    """Extrapolate the linear sales trend `horizon` months past the last observed month."""
    sales = select_valid_sales(Lake(spark, source).read(GOLD_ORDERS))
    return extrapolate_trend(fit_trend(monthly_sales(sales), "sales"), horizon).select(
        format_month("month").alias("order_ym"),
        "month_index",
        F.col("fitted").alias("predicted_sales"),
    )


def seasonal_sales_forecast(
    spark: SparkSession, source: str, *, horizon: int = 12
) -> DataFrame:
    """Forecast sales as in `sales_forecast_ahead`, with additive monthly seasonality.

    The seasonal effect for each month of the year is its mean residual, or 0 if that month has no
    observations.
    """
    sales = select_valid_sales(Lake(spark, source).read(GOLD_ORDERS))
    effects = (
        f"avg(if(month(month) = {n}, residual, NULL)) OVER ()" for n in range(1, 13)
    )
    trend = fit_trend(monthly_sales(sales), "sales").selectExpr(
        "*", f"array({', '.join(effects)}) AS effects"
    )
    seasonal_effect = F.expr("coalesce(element_at(effects, month(month)), 0)")
    return extrapolate_trend(trend, horizon).select(
        format_month("month").alias("order_ym"),
        F.col("fitted").alias("trend_sales"),
        seasonal_effect.alias("seasonal_effect"),
        (F.col("fitted") + seasonal_effect).alias("predicted_sales"),
    )


def sales_trend_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear trend to each product category's monthly sales to show growth or decline."""
    lake = Lake(spark, source)
    categories = lake.read(GOLD_PRODUCTS).select("product_id", "product_category")
    # Pre-aggregate to one row per product and month so popular products do not skew the join.
    per_product = monthly_sales(
        select_valid_sales(lake.read(GOLD_ORDERS), "product_id"), "product_id"
    )
    sales = per_product.join(categories, "product_id")
    trends = fit_trend(
        monthly_sales(sales, "product_category"), "sales", by=["product_category"]
    )
    trend_cols = ("slope", "intercept", "rmse")
    return trends.filter("month_index = 0").select(
        "product_category",
        "month_count",
        *(
            zero_if_below(F.col(name), _MONEY_EPSILON).alias(name)
            for name in trend_cols
        ),
    )


def demand_trend_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear trend to each product's monthly units and forecast the next month.

    All products share one month index, and a month with no orders for a product counts as zero.
    Zeros do not affect the regression sums, so no product-by-month cross join is needed.
    """
    orders = Lake(spark, source).read(GOLD_ORDERS)
    demand = orders.select(
        "product_id",
        truncate_to_month("order_date").alias("month"),
        F.col("order_total_purchases").cast("bigint").alias("units"),
    ).filter("product_id IS NOT NULL AND month IS NOT NULL AND units IS NOT NULL")

    # The month index has at most one row per calendar month, so it is always safe to broadcast.
    indexed = demand.join(
        F.broadcast(with_month_index(demand.select("month").distinct())), "month"
    )
    # Doubling the centered month index makes it an integer, which keeps the sum exact.
    sums = indexed.groupBy("product_id").agg(
        F.sum("units").alias("total_units"),
        F.expr("sum((2 * month_index - (month_count - 1)) * units) AS moment"),
        F.expr("double(max(month_count)) AS n"),
    )
    slope = F.expr("coalesce(try_divide(6D * moment, n * (n * n - 1)), 0)")
    mean, n = F.expr("total_units / n"), F.col("n")
    trend_cols = {
        "slope": slope,
        "intercept": mean - slope * (n - 1) / 2,
        "next_month_units": mean + slope * (n + 1) / 2,
    }
    return sums.select(
        "product_id",
        "total_units",
        *(
            zero_if_below(expr, _UNITS_EPSILON).alias(name)
            for name, expr in trend_cols.items()
        ),
    )
