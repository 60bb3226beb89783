"""Tests for the randomized bronze jobs: synthetic year, delivery dates and product IDs."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests import by_hand
from tests.odd_tables import DATE_TEXTS
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    column,
    read_csv_records,
    read_table,
    records,
    write_table,
)
from tillhouse.plans.bronze.build import bronze_build
from tillhouse.plans.bronze.delivery import ship_and_delivery_dates
from tillhouse.plans.bronze.product_ids import (
    IDENTIFIED_TRANSACTIONS,
    product_ids_per_product,
)
from tillhouse.plans.bronze.synthetic import (
    AUGMENTED_TRANSACTIONS,
    AUGMENTED_YEARS,
    SyntheticYear,
    augment_year,
    augment_year_fresh_keys,
)
from tillhouse.session import settings
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    BRONZE_SPLITS,
    GOLD_ORDERS,
    PRODUCT_DESCRIPTION_COLUMNS,
    RAW_TRANSACTIONS,
)

# Customer segment -> (days to ship, possible transit days).
SHIPPING_TERMS = {"Regular": (4, {2, 3}), "Premium": (3, {1, 2}), "New": (4, {3, 4})}


def assert_uplifts(factors, source_count):
    assert all(1.15 - 1e-12 <= factor <= 1.25 + 1e-12 for factor in factors)
    assert fmean(factors) == pytest.approx(1.2, abs=0.2 / math.sqrt(source_count))
    assert len(set(factors)) == len(factors)


def check_and_collect_transit_days(rows):
    """Validate each row against its shipping terms and return transit days by segment."""
    transit_days = defaultdict(list)
    for row in rows:
        if row["customer_segment"] in SHIPPING_TERMS and row["txn_date"]:
            assert (row["ship_date"] - row["txn_date"]).days == SHIPPING_TERMS[
                row["customer_segment"]
            ][0]
            transit_days[row["customer_segment"]].append(
                (row["delivery_date"] - row["ship_date"]).days
            )
        else:
            assert row["ship_date"] is None and row["delivery_date"] is None
    assert {segment: set(days) for segment, days in transit_days.items()} == {
        segment: allowed_days for segment, (_, allowed_days) in SHIPPING_TERMS.items()
    }
    return transit_days


def test_synthetic_rows_match_source_except_year_date_and_total(spark, source, target):
    rows = [
        {
            "transaction_id": i,
            "txn_date": DATE_TEXTS[i % len(DATE_TEXTS)],
            "txn_year": (2024, 2024, 2024, 2023, 2024.5, None, math.nan)[i % 7],
            "total_amount": i + 1.0 if i % 11 else math.nan,
            "city": ("Elmtown", "NA", "")[i % 3],
        }
        for i in range(1050)
    ]
    write_table(source, RAW_TRANSACTIONS, rows, files=3)
    raw_by_id = {
        r["transaction_id"]: by_hand.dated(r)
        for r in read_table(source, RAW_TRANSACTIONS)
    }

    actual = records(augment_year(spark, source, target))
    original_rows = [row for row in actual if not row["is_synthetic"]]
    assert_same_rows(
        original_rows, [row | {"is_synthetic": False} for row in raw_by_id.values()]
    )

    synthetic_rows = [row for row in actual if row["is_synthetic"]]
    factors = []
    for synthetic_row in synthetic_rows:
        source_row = raw_by_id[synthetic_row["transaction_id"]]
        updates = {
            "txn_year": 2025,
            "txn_date": by_hand.move_to_2025(source_row["txn_date"]),
        }
        if source_row["total_amount"] is not None:
            factors.append(synthetic_row["total_amount"] / source_row["total_amount"])
            updates["total_amount"] = synthetic_row["total_amount"]
        assert source_row[
            "txn_year"
        ] == 2024 and synthetic_row == source_row | updates | {"is_synthetic": True}
    assert len(synthetic_rows) == 450 * 7 // 5
    assert_uplifts(factors, 450)

    lake = Lake(spark, target)
    years_df = lake.read(AUGMENTED_YEARS).selectExpr(
        "txn_year", "(row_count, year(max_date))"
    )
    assert dict(years_df.collect())[2025] == (630, 2025)
    assert len(read_csv_records(lake, AUGMENTED_TRANSACTIONS)) == len(actual)


def test_years_growth_and_uplift_are_configurable(spark, source):
    write_table(
        source, RAW_TRANSACTIONS, [{"txn_year": 2023, "txn_date": "2/28/2023"}] * 45
    )
    year_config = SyntheticYear(
        2023, 2028, growth=2.2, lowest_uplift=2, highest_uplift=2
    )
    synthetic_df = augment_year(spark, source, year=year_config).filter("is_synthetic")
    actual = synthetic_df.selectExpr(
        "txn_year", "string(txn_date)", "total_amount"
    ).collect()
    assert actual == [(2028, "2028-02-28", 42)] * 99


def test_synthetic_year_size_avoids_floating_point_error():
    assert all(
        SyntheticYear().size(row_count) == row_count * 7 // 5
        for row_count in range(2000)
    )
    with pytest.raises(ValueError, match="growth"):
        SyntheticYear(growth=-1)


def test_fresh_keys_start_after_max_id_and_rows_are_sampled_independently(
    spark, sample
):
    orders = {order["order_id"]: order for order in read_table(sample, GOLD_ORDERS)}
    source_count = sum(order["order_year"] == 2024 for order in orders.values())
    synthetic_rows = records(augment_year_fresh_keys(spark, sample))
    new_ids = range(max(orders) + 1, max(orders) + 1 + source_count * 7 // 5)
    assert sorted(row.pop("order_id") for row in synthetic_rows) == list(new_ids)

    sampled_ids = {row["source_order_id"] for row in synthetic_rows}
    factors = []
    for row in synthetic_rows:
        source_row = orders[row.pop("source_order_id")]
        total = row.pop("order_total_amount")
        expected = source_row | {
            "order_year": 2025,
            "order_date": by_hand.move_to_2025(source_row["order_date"]),
        }
        assert source_row["order_year"] == 2024
        assert_same_rows([row], [{name: expected[name] for name in row}])
        if source_row["order_total_amount"] and math.isfinite(
            source_row["order_total_amount"]
        ):
            factors.append(total / source_row["order_total_amount"])
    assert_uplifts(factors, source_count)
    assert 1 - len(sampled_ids) / source_count == pytest.approx(
        math.exp(-1.4), abs=2 / math.sqrt(source_count)
    )


def test_fresh_keys_are_independent_of_file_layout(spark, odd, source):
    write_table(source, GOLD_ORDERS, read_table(odd, GOLD_ORDERS)[::-1], files=5)
    expected = records(augment_year_fresh_keys(spark, odd))
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(records(augment_year_fresh_keys(spark, source)), expected)


def test_duplicate_rows_get_independent_uniform_transit_days(spark, source):
    segments = [*SHIPPING_TERMS, "Trade", "regular", "New ", None]
    rows = [
        {"customer_segment": s, "txn_date": d}
        for s in segments
        for d in ("2/26/2024", "soon")
    ]
    write_table(source, RAW_TRANSACTIONS, rows * 400, files=2)
    actual = records(ship_and_delivery_dates(spark, source))
    assert len(actual) == len(rows) * 400
    for days in check_and_collect_transit_days(actual).values():
        assert fmean(days) - min(days) == pytest.approx(0.5, abs=3 / math.sqrt(400))


def test_random_values_are_consistent_across_bronze_tables(spark, odd, target):
    raw_rows = read_table(odd, RAW_TRANSACTIONS)
    bronze_rows = records(bronze_build(spark, odd, target))
    assert (
        len(bronze_rows)
        == len(raw_rows) + sum(row["txn_year"] == 2024 for row in raw_rows) * 7 // 5
    )
    bronze_counts = Counter(
        tuple(row[name] for name in RAW_TRANSACTIONS.columns) for row in bronze_rows
    )
    assert (
        Counter(tuple(by_hand.dated(row).values()) for row in raw_rows) <= bronze_counts
    )

    check_and_collect_transit_days(bronze_rows)
    ids = [row["product_id"] for row in bronze_rows]
    assert 10_000 <= min(ids) and max(ids) <= 99_999 and len(set(ids)) > 0.95 * len(ids)
    for split in BRONZE_SPLITS:
        distinct_rows = {
            tuple(row[name] for name in split.columns) for row in bronze_rows
        }
        expected = [dict(zip(split.columns, values)) for values in distinct_rows]
        assert_same_rows(records(Lake(spark, target).read(split)), expected)


def test_rerun_overwrites_bronze_and_is_deterministic_per_seed(spark, source, target):
    write_table(
        source,
        RAW_TRANSACTIONS,
        [{"transaction_id": n % 9} for n in range(40)],
        files=4,
    )
    first_run = records(bronze_build(spark, source, target))
    reseeded_ids = column(bronze_build(spark, source, target, seed=2), "product_id")
    assert len(reseeded_ids) == len(first_run) and set(reseeded_ids) != {
        row["product_id"] for row in first_run
    }
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert_same_rows(records(bronze_build(spark, source, target)), first_run)


def test_bronze_build_requires_products_column(spark, odd, source, target):
    raw_df = Lake(spark, odd).read(RAW_TRANSACTIONS)
    raw_df.drop("products").write.parquet(
        Lake(spark, source).plain_path(RAW_TRANSACTIONS)
    )
    with pytest.raises(ValueError, match="products"):
        bronze_build(spark, source, target)


def test_assigns_one_id_per_product_regardless_of_file_layout(
    spark, odd, source, target
):
    def get_product_key(row):
        return tuple(row[name] for name in PRODUCT_DESCRIPTION_COLUMNS)

    raw_rows = read_table(odd, RAW_TRANSACTIONS)
    write_table(source, RAW_TRANSACTIONS, raw_rows[::-1], files=2)
    products = records(product_ids_per_product(spark, odd))
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            records(product_ids_per_product(spark, source, target)), products
        )

    counts = Counter(get_product_key(by_hand.dated(row)) for row in raw_rows)
    assert {
        get_product_key(product): product["row_count"] for product in products
    } == counts
    ids_by_key = {
        get_product_key(product): product["product_id"] for product in products
    }
    assert sorted(ids_by_key.values()) == list(range(10_000, 10_000 + len(products)))
    stored_rows = records(Lake(spark, target).read(IDENTIFIED_TRANSACTIONS))
    assert len(stored_rows) == len(raw_rows)
    assert all(
        row["product_id"] == ids_by_key[get_product_key(row)] for row in stored_rows
    )


def test_random_values_for_external_raw_table_are_independent_of_file_layout(
    spark, source, target
):
    rows = [{"transaction_id": i % 9} for i in range(60)]
    write_table(source, RAW_TRANSACTIONS, rows)
    write_table(target, RAW_TRANSACTIONS, rows[::-1], files=7)
    assert_same_rows(
        records(bronze_build(spark, source)), records(bronze_build(spark, target))
    )
