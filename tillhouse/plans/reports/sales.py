"""The nine sales reports and their top-N rankings.

By business definition, revenue and sales measures count units, with refunds negative. The monetary
value is reported alongside as total_amount. Labels are matched exactly, and null is its own group.

Reports grouped by a customer or product attribute pre-aggregate orders by join key before joining
the dimension. Both sides then have one row per key, regardless of skew in the orders, and the join
reuses the aggregation's partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.columns import union_all
from tillhouse.operators.ranking import rank_top_n
from tillhouse.sources.catalog import register_views, view_name
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_CUSTOMERS, GOLD_ORDERS, GOLD_PRODUCTS

# Report measures, as SQL expressions over the additive totals from `aggregate_orders`.
ORDERS = "orders"
UNITS = "units"
AVG_UNITS = "try_divide(units, orders_with_units)"

_ADDITIVE_MEASURES = ("orders", "orders_with_units", "units", "total_amount")
_DIMENSIONS = {"customer_id": GOLD_CUSTOMERS, "product_id": GOLD_PRODUCTS}


@dataclass(frozen=True)
class Report:
    """A report definition: `measure`, aliased as `title` and grouped by `label`.

    `label` is an orders column or, if `via` is set, a column of the dimension joined on that key.
    """

    label: str
    measure: str
    title: str
    via: str | None = None

    @property
    def order_column(self) -> str:
        """The grouping key used to pre-aggregate orders."""
        return self.via or self.label


REPORTS = {
    "category": Report("product_category", UNITS, "total_revenue", via="product_id"),
    "month": Report("order_month", UNITS, "total_sales"),
    "payment": Report("payment_method", ORDERS, "payment_count"),
    "city": Report("city", UNITS, "total_revenue", via="customer_id"),
    "type_orders": Report("product_type", ORDERS, "total_orders", via="product_id"),
    "segment": Report("customer_segment", UNITS, "revenue", via="customer_id"),
    "brand": Report("product_brand", UNITS, "total_sales", via="product_id"),
    "customer_avg": Report("customer_id", AVG_UNITS, "avg_purchase"),
    "type_avg": Report("product_type", AVG_UNITS, "avg_purchase", via="product_id"),
}


def aggregate_orders(orders: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate orders into additive totals per group. Spark prunes any unused aggregates."""
    return orders.groupBy(*group_by).agg(
        F.count("*").alias("orders"),
        F.count("order_total_purchases").alias("orders_with_units"),
        F.sum("order_total_purchases").alias("units"),
        F.sum(finite_or_null("order_total_amount")).alias("total_amount"),
    )


def roll_up(totals: DataFrame, *group_by: str) -> DataFrame:
    """Roll up the output of `aggregate_orders` to a coarser grain."""
    return totals.groupBy(*group_by).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_MEASURES)
    )


def revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return units sold and total amount per product category, sorted by units descending."""
    return _sorted_report(Lake(spark, source), REPORTS["category"])


def sales_by_month_name(spark: SparkSession, source: str) -> DataFrame:
    """Return units and total amount per stored month name across all years, by units descending."""
    return _sorted_report(Lake(spark, source), REPORTS["month"])


def payment_method_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return the order count per payment method, in descending order."""
    return _sorted_report(Lake(spark, source), REPORTS["payment"])


def revenue_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Return units sold and total amount per customer city name, sorted by units descending."""
    return _sorted_report(Lake(spark, source), REPORTS["city"])


def orders_by_product_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the order count per product type, in descending order."""
    return _sorted_report(Lake(spark, source), REPORTS["type_orders"])


def revenue_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return units sold and total amount per customer segment, sorted by units descending."""
    return _sorted_report(Lake(spark, source), REPORTS["segment"])


def sales_by_brand(spark: SparkSession, source: str) -> DataFrame:
    """Return units sold and total amount per brand, sorted by units descending."""
    return _sorted_report(Lake(spark, source), REPORTS["brand"])


def avg_purchase_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return the average units per order for each customer, unsorted."""
    return _compute_report(Lake(spark, source), REPORTS["customer_avg"])


def avg_purchase_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the average units per order for each product type, in descending order."""
    return _sorted_report(Lake(spark, source), REPORTS["type_avg"])


def top_cities(spark: SparkSession, source: str, *, places: int = 10) -> DataFrame:
    """Return the top cities by units sold."""
    return _top_n_report(Lake(spark, source), REPORTS["city"], places)


def top_product_types(
    spark: SparkSession, source: str, *, places: int = 10
) -> DataFrame:
    """Return the top product types by order count."""
    return _top_n_report(Lake(spark, source), REPORTS["type_orders"], places)


def top_brands(spark: SparkSession, source: str, *, places: int = 10) -> DataFrame:
    """Return the top brands by units sold."""
    return _top_n_report(Lake(spark, source), REPORTS["brand"], places)


def top_avg_customers(
    spark: SparkSession, source: str, *, places: int = 10
) -> DataFrame:
    """Return the top customers by average units per order."""
    return _top_n_report(Lake(spark, source), REPORTS["customer_avg"], places)


def sales_report_pack(spark: SparkSession, source: str) -> DataFrame:
    """Return all nine reports in long format, with columns report, label and measure.

    The reports share three column-pruned scans of orders and one join per dimension. The three
    tables remain registered as views for ad hoc SQL queries.
    """
    register_views(Lake(spark, source), [GOLD_ORDERS, *_DIMENSIONS.values()])
    orders = spark.table(view_name(GOLD_ORDERS))

    fact_reports = {
        name: r for name, r in REPORTS.items() if r.order_column not in _DIMENSIONS
    }
    parts = [
        _explode_by_report(
            aggregate_orders(orders, *(r.label for r in fact_reports.values())),
            fact_reports,
        )
    ]
    for key, table in _DIMENSIONS.items():
        dim_reports = {name: r for name, r in REPORTS.items() if r.order_column == key}
        dimension = spark.table(view_name(table)).withColumn("matched", F.lit(True))
        parts.append(
            _explode_by_report(
                aggregate_orders(orders, key).join(dimension, key, "left"), dim_reports
            )
        )

    measure_cases = " ".join(
        f"WHEN '{name}' THEN double({r.measure})" for name, r in REPORTS.items()
    )
    return roll_up(union_all(parts), "report", "label").selectExpr(
        "report", "label", f"CASE report {measure_cases} END AS measure"
    )


def _explode_by_report(totals: DataFrame, reports: dict[str, Report]) -> DataFrame:
    """Explode each row of `totals` into one row per applicable report, with that report's label."""
    report_structs = ", ".join(
        f"('{name}' AS report, string({report.label}) AS label,"
        f" {'matched IS NOT NULL' if report.via else 'true'} AS counts)"
        for name, report in reports.items()
    )
    return totals.selectExpr(
        f"inline(array({report_structs}))", *_ADDITIVE_MEASURES
    ).filter("counts")


def _compute_report(lake: Lake, report: Report) -> DataFrame:
    totals = aggregate_orders(lake.read(GOLD_ORDERS), report.order_column)
    if report.via:
        labels = lake.read(_DIMENSIONS[report.via]).select(report.via, report.label)
        totals = roll_up(totals.join(labels, report.via), report.label)
    amount_columns = ["total_amount"] if report.measure == UNITS else []
    return totals.selectExpr(
        report.label, f"{report.measure} AS {report.title}", *amount_columns
    )


def _sorted_report(lake: Lake, report: Report) -> DataFrame:
    sort_keys = [F.desc_nulls_last(report.title), F.asc_nulls_last(report.label)]
    return _compute_report(lake, report).orderBy(*sort_keys)


def _top_n_report(lake: Lake, report: Report, n: int) -> DataFrame:
    return rank_top_n(_compute_report(lake, report), report.label, report.title, n)
