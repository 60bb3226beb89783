"""Tests for the full pipeline run, including resuming after a failure."""

import math
import os
from collections import defaultdict
from unittest import mock

import pytest

from tests import by_hand
from tests.support import (
    SimulatedJobFailure,
    list_files,
    assert_same_rows,
    read_exported_records,
    read_table,
    records,
    stopping_at,
    write_table,
)
from tillhouse.plans import lake_run
from tillhouse.plans.lake_run import LAYER_COUNTS, Run, lake_full_run
from tillhouse.plans.reports.sales import REPORTS
from tillhouse.plans.segments.clusters import CUSTOMER_SEGMENTS
from tillhouse.session import settings
from tillhouse.sources.lake import FORMATS, WORKING_FORMAT, Lake
from tillhouse.sources.manifest import find_tables
from tillhouse.tables import (
    BRONZE_TRANSACTIONS,
    GOLD_CUSTOMERS,
    GOLD_ORDERS,
    GOLD_TABLES,
    RAW_TRANSACTIONS,
    SILVER_TRANSACTIONS,
    INTEGER_COLUMNS,
    Table,
)


@pytest.fixture(scope="module")
def resumed(spark, odd, tmp_path_factory):
    """Return a lake built by resuming a run that failed while publishing the gold tables."""
    root = str(tmp_path_factory.mktemp("resumed"))
    with stopping_at(GOLD_CUSTOMERS), pytest.raises(SimulatedJobFailure):
        lake_full_run(spark, odd, root)
    lake_full_run(spark, odd, root)
    return Lake(spark, root)


def reaches_gold(row):
    bounds = {"int": 2**31, "bigint": 2**63}
    return (
        None not in row.values()
        and row["customer_segment"] in ("Regular", "Premium", "New")
        and all(
            math.isfinite(row[name])
            and -bounds[sql_type] <= math.trunc(row[name]) < bounds[sql_type]
            for name, sql_type in INTEGER_COLUMNS.items()
        )
    )


def is_derived_from(order, row):
    unchanged_values = (
        math.trunc(row["customer_id"]),
        row["total_purchases"],
        row["amount"],
    )
    if (
        order["customer_id"],
        order["order_total_purchases"],
        order["price"],
    ) != unchanged_values:
        return False
    date_and_year = (order["order_date"], order["order_year"])
    total = order["order_total_amount"]
    low, high = sorted([row["total_amount"] * 1.15, row["total_amount"] * 1.25])
    is_synthetic = (
        date_and_year == (by_hand.move_to_2025(row["txn_date"]), 2025)
        and low <= total <= high
    )
    is_original = (
        date_and_year == (row["txn_date"], math.trunc(row["txn_year"]))
        and total == row["total_amount"]
    )
    return is_original or (is_synthetic and row["txn_year"] == 2024)


def test_each_valid_transaction_becomes_one_order(odd, resumed):
    valid_rows_by_id = defaultdict(list)
    for row in filter(
        reaches_gold, map(by_hand.dated, read_table(odd, RAW_TRANSACTIONS))
    ):
        valid_rows_by_id[math.trunc(row["transaction_id"])].append(row)
    orders = records(resumed.read(GOLD_ORDERS))
    assert orders and sorted(order["order_id"] for order in orders) == sorted(
        valid_rows_by_id
    )
    for order in orders:
        assert any(
            is_derived_from(order, row) for row in valid_rows_by_id[order["order_id"]]
        )


@pytest.mark.parametrize("file_format", FORMATS)
def test_resumed_run_matches_uninterrupted_run_in_any_format(
    spark, odd, resumed, file_format
):
    with settings(spark, {WORKING_FORMAT: file_format}):
        uninterrupted_df = lake_full_run(spark, odd)
    resumed_df = resumed.read(GOLD_ORDERS).select(uninterrupted_df.columns)
    assert_same_rows(records(resumed_df), records(uninterrupted_df))


def test_completed_layers_are_not_rebuilt(resumed):
    assert not resumed.unused_folders(BRONZE_TRANSACTIONS)
    assert not resumed.unused_folders(SILVER_TRANSACTIONS)


def test_raw_file_with_same_size_and_new_mtime_triggers_rebuild(
    spark, source, monkeypatch
):
    monkeypatch.setattr(lake_run, "bronze_build", mock_bronze_build := mock.Mock())
    monkeypatch.setattr(
        lake_run, "silver_build", mock.Mock(side_effect=SimulatedJobFailure)
    )
    write_table(source, RAW_TRANSACTIONS, [{}])
    (file,) = list_files(source)
    for modified_at, expected_calls in [(100, 1), (100, 1), (200, 2)]:
        os.utime(file, (modified_at, modified_at))
        with pytest.raises(SimulatedJobFailure):
            lake_full_run(spark, source, source)
        assert mock_bronze_build.call_count == expected_calls


def test_all_layers_exports_and_reports_are_written(resumed):
    for layer in ("bronze", "silver", "gold"):
        assert (
            sum(table.name.startswith(layer) for table in find_tables(resumed, [layer]))
            == 4
        )
    for table in GOLD_TABLES:
        assert (
            len(read_exported_records(resumed.root, table))
            == resumed.report(table)["rows"]
        )
    assert (
        resumed.report(CUSTOMER_SEGMENTS)["rows"]
        == resumed.report(GOLD_CUSTOMERS)["rows"]
    )
    assert resumed.report(Table("reports", "monthly_sales_forecast", {}))["rows"]
    reports_df = resumed.read_as_stored(Table("reports", "sales_report_pack", {}))
    assert {row["report"] for row in records(reports_df)} == set(REPORTS)


def test_layer_row_counts_reconcile_from_raw_to_gold(odd, resumed):
    layer_counts = {row["layer"]: row for row in records(resumed.read(LAYER_COUNTS))}
    row_count = len(read_table(odd, RAW_TRANSACTIONS))
    for layer in ("bronze", "silver", "gold"):
        assert layer_counts[layer]["rows_read"] == row_count
        row_count += (
            layer_counts[layer]["rows_added"] - layer_counts[layer]["rows_dropped"]
        )
        assert layer_counts[layer]["rows_written"] == row_count
    assert resumed.read(GOLD_ORDERS).count() == row_count


def test_only_latest_run_is_resumed_and_only_if_settings_match(spark, target):
    lake, action = Lake(spark, target), mock.Mock()
    for seed, expected_calls in [(1, 1), (1, 1), (2, 2), (1, 3)]:
        Run(lake, {"seed": seed}).step("bronze", action)
        assert action.call_count == expected_calls


def test_completed_run_is_not_resumed(spark, target):
    lake, action = Lake(spark, target), mock.Mock()
    for _ in range(2):
        run = Run(lake, {})
        run.step("bronze", action)
        run.finish()
    assert action.call_count == 2
