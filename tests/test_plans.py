"""Tests for the physical plan properties that let jobs scale to very large tables."""

import inspect
import re

import pytest

from tests.support import LARGE_DATA_CONF, get_query_plan
from tillhouse.jobs import discover_jobs, read_reference_sql
from tillhouse.operators.merging import build_key_range_filter, unseen
from tillhouse.plans.reports.listings import join_products_to_orders
from tillhouse.session import settings
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_CUSTOMERS

JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if read_reference_sql(job) and "target" not in inspect.signature(job).parameters
]


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd, name):
    plan = get_query_plan(JOBS[name](spark, odd))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )


def test_filters_are_pushed_down_to_scan(spark, odd):
    assert "EqualTo(country,USA)" in get_query_plan(JOBS["usa_customers"](spark, odd))
    assert "LessThanOrEqual(row_index," in get_query_plan(
        JOBS["table_preview"](spark, odd)
    )


def test_reports_prune_unused_columns(spark, odd):
    assert get_scanned_columns(
        get_query_plan(JOBS["payment_method_usage"](spark, odd))
    ) == [{"payment_method"}]
    assert get_scanned_columns(get_query_plan(JOBS["top_cities"](spark, odd))) == [
        {"customer_id", "order_total_purchases"},
        {"customer_id", "city"},
    ]


def test_report_aggregates_before_join_and_shuffles_aggregates_once(spark, odd):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(JOBS["top_cities"](spark, odd))
    assert "Broadcast" not in plan
    assert plan.count("hashpartitioning(customer_id") == 2
    assert plan.index("partial_sum(order_total_purchases") < plan.index(
        "hashpartitioning("
    )


@pytest.mark.parametrize("name", ["keep_earliest_transaction", "customer_features"])
def test_skewed_keys_are_partially_aggregated_before_single_shuffle(spark, odd, name):
    plan = get_query_plan(JOBS[name](spark, odd))
    assert plan.count("hashpartitioning(") == 1 and "Window" not in plan
    assert plan.index("partial_min") < plan.index("hashpartitioning(")


@pytest.mark.parametrize("name", ["bronze_duplicate_counts", "transaction_key_audit"])
def test_duplicate_counts_scan_once_without_shuffling_text_columns(spark, odd, name):
    plan = get_query_plan(JOBS[name](spark, odd))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(get_scanned_columns(plan)) == 1
    assert shuffle_inputs and not any(
        "address" in columns for columns in shuffle_inputs
    )


def test_category_trends_aggregate_orders_before_first_shuffle(spark, odd):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(JOBS["sales_trend_by_category"](spark, odd))
    positions = [
        plan.index(node)
        for node in ("gold_orders", "partial_sum(sales", "hashpartitioning(")
    ]
    assert positions == sorted(positions)


def test_listing_prefilters_orders_by_id_before_shuffle(spark, odd):
    lake = Lake(spark, odd)
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(join_products_to_orders(lake, lake.read(GOLD_CUSTOMERS)))
    after_scan = plan[plan.index("gold_orders") :]
    before_shuffle = after_scan[: after_scan.index("hashpartitioning(order_id")]
    assert re.search("Join condition: .*_bits", before_shuffle)


@pytest.mark.parametrize("earlier", [10_000, 100_000])
def test_batch_scans_only_its_key_ranges_regardless_of_table_size(
    spark, target, earlier
):
    spark.range(10**9 - earlier, 10**9).write.parquet(target)
    existing_df = spark.read.parquet(target)
    batch_df = spark.range(10**9 - 50, 10**9 + 50).union(spark.range(7, 8))
    assert existing_df.where(build_key_range_filter(batch_df, "id")).count() == 50
    new_df = unseen(batch_df, existing_df, ["id"])
    assert (
        new_df.count() == 51
        and f"GreaterThanOrEqual(id,{10**9 - 50})" in get_query_plan(new_df)
    )
