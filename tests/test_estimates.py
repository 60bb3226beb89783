"""Tests that approximate statistics stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import column, read_table, records
from tillhouse.operators.distribution import Distribution
from tillhouse.plans.quality.estimates import (
    approx_date_quartiles,
    approx_distinct_keys,
)
from tillhouse.plans.reports.charts import approx_purchase_density, avg_purchase_density
from tillhouse.session import create_small_df
from tillhouse.tables import GOLD_ORDERS, SILVER_TRANSACTIONS


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_date_quartiles_are_within_one_percent_rank_error(spark, folder):
    dates_by_year = defaultdict(list)
    for order in read_table(folder, GOLD_ORDERS):
        if None not in (order["order_year"], order["order_date"]):
            dates_by_year[order["order_year"]].append(order["order_date"])
    actual = records(approx_date_quartiles(spark, folder))
    assert sorted(row["order_year"] for row in actual) == sorted(dates_by_year)
    for row in actual:
        dates = dates_by_year[row["order_year"]]
        assert row["date_count"] == len(dates)
        assert (row["min_date"], row["max_date"]) == (min(dates), max(dates))
        for quantile, name in [
            (0.25, "q1_date"),
            (0.5, "median_date"),
            (0.75, "q3_date"),
        ]:
            assert row[name] in dates
            assert (
                sum(day < row[name] for day in dates)
                <= (quantile + 0.01) * len(dates) + 1
            )
            assert (
                sum(day <= row[name] for day in dates)
                >= (quantile - 0.01) * len(dates) - 1
            )


def test_distinct_key_counts_are_within_five_percent(spark, folder):
    rows_by_month = defaultdict(list, all=read_table(folder, SILVER_TRANSACTIONS))
    for row in rows_by_month["all"]:
        rows_by_month[
            f"{row['txn_date']:%Y-%m}" if row["txn_date"] else "unknown"
        ].append(row)
    actual = records(approx_distinct_keys(spark, folder))
    assert sorted(month["order_ym"] for month in actual) == sorted(rows_by_month)
    for month in actual:
        rows = rows_by_month[month["order_ym"]]
        assert month["row_count"] == len(rows)
        for key in ("transaction_id", "customer_id", "product_id"):
            exact = len({row[key] for row in rows} - {None})
            assert month[f"{key}s"] == pytest.approx(exact, rel=0.05, abs=2)


def test_purchase_density_error_is_within_one_percent_of_peak(spark, folder):
    exact = column(avg_purchase_density(spark, folder), "density")
    estimate = column(approx_purchase_density(spark, folder), "density")
    assert estimate == pytest.approx(exact, abs=0.01 * max(exact, default=0))


def test_density_is_accurate_when_outliers_make_grid_coarse(spark):
    values = np.append(np.random.default_rng(1).normal(3, 0.4, 20_000), [-1000, 1000])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    offsets = (np.linspace(-1000, 1000, 200)[:, None] - values) / bandwidth
    exact = np.exp(-(offsets**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))

    distribution = Distribution.of(
        create_small_df(spark, values[:, None].tolist(), "units double"), "units"
    )
    assert column(distribution.density(200), "density") == pytest.approx(
        exact, rel=1e-9, abs=1e-99
    )
    estimate = column(distribution.approximate_density(200), "density")
    assert estimate == pytest.approx(exact, abs=0.01 * exact.max())
