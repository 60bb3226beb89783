"""End-to-end tests from input files to gold. All records, including malformed ones, are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.odd_tables import make_landing_rows, make_record_line
from tests.support import (
    SimulatedJobFailure,
    list_files,
    assert_same_rows,
    column,
    records,
    stopping_at,
    write_table,
)
from tillhouse.plans.bronze.build import bronze_build
from tillhouse.plans.gold.daily import gold_daily_load
from tillhouse.plans.gold.maintenance import gold_orders_upsert
from tillhouse.plans.lake_run import lake_run_from_files
from tillhouse.plans.landing.ingest import land_csv_files, raw_csv_ingest
from tillhouse.plans.silver.build import silver_build
from tillhouse.session import settings
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    BRONZE_ORDERS,
    BRONZE_TRANSACTIONS,
    GOLD_CUSTOMERS,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    LANDING_LINES,
    QUARANTINE,
    RAW_RECORDS,
    SILVER_ORDERS,
)

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "20000"}


def write_inbox_file(inbox, name, lines):
    file = inbox / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join(line["line_text"] for line in make_landing_rows(lines)))
    return str(inbox)


def test_upsert_keeps_latest_record_across_file_splits(spark, tmp_path, target):
    statuses = ("Pending", "Delivered")
    lines = [
        make_record_line(transaction_id=n, order_status=s)
        for s in statuses
        for n in range(300)
    ]
    write_table(target, GOLD_ORDERS, [])
    with settings(spark, SMALL_PARTITIONS_CONF):
        land_csv_files(
            spark, write_inbox_file(tmp_path / "inbox", "export.csv", lines), target
        )
        raw_csv_ingest(spark, target, target)
        bronze_build(spark, target, target, fresh_order_ids=True)
        silver_build(spark, target, target)
        orders_df = gold_orders_upsert(spark, target, target)
    assert Counter(column(orders_df.filter("order_id < 300"), "order_status")) == {
        "Delivered": 300
    }


def test_bronze_is_deterministic_for_same_lines_and_seed(spark, source, target):
    lines = make_landing_rows(
        [
            make_record_line(transaction_id=n % 7, products=f"P{n % 3}")
            for n in range(40)
        ]
    )
    write_table(source, LANDING_LINES, lines)
    raw_csv_ingest(spark, source, source)
    for batch in (lines[:20:-1], lines[20::-1]):
        write_table(target, LANDING_LINES, batch, files=2)
        raw_csv_ingest(spark, target, target)
    Lake(spark, target).compact(RAW_RECORDS)
    single_load_df, batched_df = (
        bronze_build(spark, root, fresh_order_ids=True) for root in (source, target)
    )
    assert_same_rows(records(single_load_df), records(batched_df))


def test_daily_load_merges_new_lines_once_and_recovers_from_failure(
    spark, tmp_path, target
):
    lake = Lake(spark, target)
    inbox = tmp_path / "inbox"
    write_table(
        target, GOLD_ORDERS, [{"order_id": 1}, {"order_id": 2, "product_id": 70_000}]
    )
    write_table(target, GOLD_CUSTOMERS, [{"customer_id": n} for n in range(7, 27)])
    write_table(target, GOLD_PRODUCTS, [{"product_id": 10_005}, {"product_id": 10_002}])
    late_record = make_record_line(
        order_status="Returned", txn_date="1/2/2020", city="Oakham"
    )
    write_inbox_file(
        inbox,
        "9/export.csv",
        [late_record, make_record_line(transaction_id=4, email="NA"), "cut,off"],
    )
    write_inbox_file(
        inbox,
        "10/export.csv",
        [make_record_line(transaction_id=3, products="Urn"), make_record_line()],
    )
    with stopping_at(GOLD_ORDERS), pytest.raises(SimulatedJobFailure):
        gold_daily_load(spark, str(inbox), target)
    assert lake.read(GOLD_ORDERS).count() == 2

    def run_daily_load():
        orders_df = gold_daily_load(spark, str(inbox), target)
        return sorted(
            orders_df["order_id", "order_status", "product_id", "ship_date"].collect()
        )

    default_ship_date = date(2024, 3, 9)
    other_orders = [
        (2, "Delivered", 70_000, default_ship_date),
        (3, "Delivered", 70_001, default_ship_date),
    ]
    assert run_daily_load() == [
        (1, "Returned", 10_002, date(2020, 1, 6)),
        *other_orders,
    ]
    assert sorted(column(lake.read(GOLD_PRODUCTS), "product_id")) == [
        10_002,
        10_005,
        70_001,
    ]
    assert Counter(column(lake.read(GOLD_CUSTOMERS), "city")) == {
        "Oakham": 1,
        "Elmtown": 19,
    }
    assert lake.read(QUARANTINE).drop("line_text").collect() == [
        ("9/export.csv", 4, "shape")
    ]

    files_before = list_files(target)
    run_daily_load()
    assert list_files(target) == files_before
    write_inbox_file(
        inbox, "11/export.csv", [make_record_line(order_status="Refunded")]
    )
    assert run_daily_load() == [
        (1, "Refunded", 10_002, default_ship_date),
        *other_orders,
    ]
    assert lake.report(GOLD_ORDERS)["rows"] == 1


def test_daily_load_requires_existing_star_schema(spark, source, target):
    with pytest.raises(FileNotFoundError, match="gold_orders"):
        gold_daily_load(spark, source, target)


def test_run_from_files_keeps_synthetic_year_and_one_id_per_product(
    spark, tmp_path, target
):
    lines = [
        make_record_line(
            transaction_id=n + 0.5,
            customer_id=n,
            products=f"P{n % 4}",
            txn_date="2/29/2024",
        )
        for n in range(30)
    ]
    large_id_line = make_record_line(
        transaction_id=2**53 - 1, txn_year=2023, products="P0"
    )
    write_table(
        target,
        LANDING_LINES,
        make_landing_rows([*lines[:10], large_id_line], "earlier.csv"),
    )
    inbox = write_inbox_file(tmp_path / "inbox", "export.csv", lines[10:])
    lake = Lake(spark, target)
    with stopping_at(GOLD_ORDERS), pytest.raises(SimulatedJobFailure):
        lake_run_from_files(spark, inbox, target)
    orders = lake_run_from_files(spark, inbox, target).collect()
    assert not lake.unused_folders(BRONZE_TRANSACTIONS)

    synthetic_orders = [order for order in orders if order.order_year == 2025]
    assert (
        len(synthetic_orders) == 42
        and len({order.order_id for order in orders}) == len(orders) == 31 + 42
    )
    for synthetic_order in synthetic_orders:
        assert synthetic_order.order_date == date(2025, 2, 28)
        assert synthetic_order.product_name == f"P{synthetic_order.customer_id % 4}"
        assert 1.15 <= synthetic_order.order_total_amount / 21 <= 1.25
    products = {(order.product_name, order.product_id) for order in orders}
    assert products == {(f"P{n}", 10_000 + n) for n in range(4)}
    for table in (BRONZE_ORDERS, SILVER_ORDERS):
        stored_keys = (
            lake.read(table)
            .selectExpr("bigint(transaction_id)", "product_id")
            .collect()
        )
        assert sorted(stored_keys) == sorted(
            (order.order_id, order.product_id) for order in orders
        )

    files_before = list_files(target)
    gold_daily_load(spark, inbox, target)
    assert list_files(target) == files_before
