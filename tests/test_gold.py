"""Tests for building, updating and publishing the gold tables."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    SimulatedJobFailure,
    list_files,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    read_exported_records,
    read_table,
    records,
    stopping_at,
    unique_name,
    write_table,
)
from tillhouse.jobs import read_reference_sql
from tillhouse.plans.gold import star
from tillhouse.plans.gold.maintenance import (
    gold_customers_upsert,
    gold_orders_upsert,
    gold_products_add_new,
    gold_rename_in_place,
)
from tillhouse.plans.gold.publishing import catalog_publish, gold_csv_export
from tillhouse.plans.gold.star import gold_order_facts, gold_star_build, get_primary_key
from tillhouse.session import settings
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    GOLD_CUSTOMERS,
    GOLD_RENAMES,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    GOLD_TABLES,
    GOLD_TRANSACTIONS,
    SILVER_TRANSACTIONS,
    STAR_RENAMES,
    Table,
)

WIDE_TABLE = Table("gold", "wide_transactions", SILVER_TRANSACTIONS.columns)


def rename_row_columns(row, renames):
    return {
        renames.get(name, name): value
        for name, value in row.items()
        if name != "row_index"
    }


def test_star_schema_keeps_silver_rows_intact_and_tables_consistent(spark, odd, target):
    silver_rows = [
        rename_row_columns(row, GOLD_RENAMES)
        for row in read_table(odd, SILVER_TRANSACTIONS)
    ]
    wide_rows = records(gold_star_build(spark, odd, target))
    order_ids = {row["order_id"] for row in silver_rows} - {None}
    assert sorted(row["order_id"] for row in wide_rows) == sorted(order_ids)
    assert {repr(row) for row in wide_rows} <= {repr(row) for row in silver_rows}

    lake = Lake(spark, target)
    orders_by_id = {
        row["order_id"]: rename_row_columns(row, STAR_RENAMES) for row in wide_rows
    }
    for table in (GOLD_ORDERS, GOLD_CUSTOMERS, GOLD_PRODUCTS):
        rows, key = records(spark.table(f"{table.name}_view")), get_primary_key(table)
        assert (
            len(rows)
            == len({row[key] for row in rows})
            == len({row[key] for row in wide_rows})
        )
        assert_same_rows(
            rows,
            [{name: orders_by_id[r["order_id"]][name] for name in r} for r in rows],
        )
        null_counts = {
            name: sum(row[name] is None for row in rows) for name in table.columns
        }
        assert lake.report(table) == {"rows": len(rows), "nulls": null_counts}


def test_deduplication_is_independent_of_silver_storage_layout(spark, odd, source):
    reversed_rows = read_table(odd, SILVER_TRANSACTIONS)[::-1]
    rows = [row | {"row_index": index} for index, row in enumerate(reversed_rows)]
    write_table(source, SILVER_TRANSACTIONS, rows, files=5)
    with settings(spark, LARGE_DATA_CONF):
        original_result, reordered_result = (
            records(
                star.clean_transactions(Lake(spark, root).read(SILVER_TRANSACTIONS))
            )
            for root in (odd, source)
        )
    assert_same_rows(original_result, reordered_result)


@pytest.mark.parametrize("job", [gold_star_build, gold_order_facts])
def test_job_fails_without_writing_if_target_exists(spark, odd, target, job):
    write_table(target, GOLD_ORDERS, [{}])
    files_before = list_files(target)
    with pytest.raises(FileExistsError, match="gold_orders"):
        job(spark, odd, target)
    assert list_files(target) == files_before


def test_no_table_is_published_if_any_has_duplicate_keys(
    spark, odd, target, monkeypatch
):
    monkeypatch.setattr(star, "dimension", star.star_columns)
    with pytest.raises(ValueError, match="repeated values of customer_id"):
        gold_star_build(spark, odd, target)
    assert not any(map(Lake(spark, target).has, GOLD_TABLES))


@pytest.mark.parametrize(
    "job, table",
    [
        (gold_orders_upsert, GOLD_ORDERS),
        (gold_customers_upsert, GOLD_CUSTOMERS),
        (gold_products_add_new, GOLD_PRODUCTS),
    ],
)
def test_merge_into_existing_table_is_atomic_and_idempotent(
    spark, odd, target, job, table
):
    write_table(target, table, read_table(odd, table), files=20)
    with stopping_at(table), pytest.raises(SimulatedJobFailure):
        job(spark, odd, target)
    assert_same_rows(records(Lake(spark, target).read(table)), read_table(odd, table))

    for _ in range(2):
        assert_matches_sql(job(spark, odd, target), odd, read_reference_sql(job))


def test_rename_is_atomic_and_idempotent(spark, odd, target):
    write_table(target, WIDE_TABLE, read_table(odd, SILVER_TRANSACTIONS))
    with stopping_at(WIDE_TABLE), pytest.raises(SimulatedJobFailure):
        gold_rename_in_place(spark, target, target)
    lake = Lake(spark, target)
    assert_same_rows(
        records(lake.read_as_stored(WIDE_TABLE)), read_table(odd, SILVER_TRANSACTIONS)
    )

    gold_rename_in_place(spark, target, target)
    assert_matches_sql(
        lake.read_as_stored(WIDE_TABLE), odd, read_reference_sql(gold_rename_in_place)
    )
    files_before = list_files(target)
    rerun_df = gold_rename_in_place(spark, target, target)
    assert rerun_df.columns == ["row_index", *GOLD_TRANSACTIONS.columns]
    assert list_files(target) == files_before


def test_rename_fails_if_neither_old_nor_new_column_exists(spark, odd, target):
    df = (
        Lake(spark, odd)
        .read(SILVER_TRANSACTIONS)
        .withColumnRenamed("full_name", "name")
    )
    df.write.parquet(Lake(spark, target).plain_path(WIDE_TABLE))
    with pytest.raises(ValueError, match="either full_name or customer_name"):
        gold_rename_in_place(spark, target, target)


def test_csv_exports_round_trip_through_independent_reader(spark, odd, target):
    def normalize_row(row, table):
        double_columns = [
            name for name, sql_type in table.columns.items() if sql_type == "double"
        ]
        string_row = {
            name: "" if value is None else str(value) for name, value in row.items()
        }
        return string_row | {
            name: float(string_row[name]).hex()
            for name in double_columns
            if string_row[name]
        }

    for _ in range(2):
        gold_csv_export(spark, odd, target)
    for table in GOLD_TABLES:
        actual = [
            normalize_row(row, table) for row in read_exported_records(target, table)
        ]
        assert_same_rows(
            actual, [normalize_row(row, table) for row in read_table(odd, table)]
        )


def test_republish_exposes_new_loads_and_preserves_unrelated_tables(spark, source):
    database = unique_name()
    session = spark.newSession()
    for table in GOLD_TABLES:
        write_table(source, table, [{}])
    catalog_publish(session, source, source, database=database).collect()
    session.range(3).write.saveAsTable("budget")

    lake = Lake(session, source)
    lake.append(GOLD_ORDERS, lake.read(GOLD_ORDERS).replace(1, 2, "order_id"))
    published_df = catalog_publish(session, source, source, database=database)
    row_counts = dict(published_df.select("table_name", "row_count").collect())
    assert row_counts == {table.name: 1 for table in GOLD_TABLES} | {"gold_orders": 2}
    assert session.sql("SELECT max(order_id) FROM gold_orders").first()[0] == 2
    assert spark.table(f"{database}.budget").count() == 3


def test_publish_never_drops_managed_table(spark, odd):
    database = unique_name()
    session = spark.newSession()
    session.sql(f"CREATE DATABASE {database}")
    session.range(3).write.saveAsTable(f"{database}.gold_transactions")
    with pytest.raises(FileExistsError, match="not an external table"):
        catalog_publish(session, odd, database=database)
    assert session.table(f"{database}.gold_transactions").count() == 3


def test_rerun_completes_initial_build_after_publish_failure(spark, odd, target):
    with stopping_at(GOLD_CUSTOMERS), pytest.raises(SimulatedJobFailure):
        gold_star_build(spark, odd, target)
    gold_star_build(spark, odd, target)
    assert all(map(Lake(spark, target).has, GOLD_TABLES))
    with pytest.raises(FileExistsError):
        gold_star_build(spark, odd, target)


def test_upserting_recent_orders_preserves_most_data_files(spark, source, target):
    rows = [
        {"row_index": n, "transaction_id": n, "customer_id": n % 500}
        for n in range(2_000)
    ]
    write_table(target, SILVER_TRANSACTIONS, rows)
    recent_rows = [row | {"ratings": 1, "amount": 1} for row in rows[-50:]]
    write_table(source, SILVER_TRANSACTIONS, recent_rows)
    lake = Lake(spark, target)
    tables = (GOLD_ORDERS, GOLD_CUSTOMERS)
    with settings(spark, LARGE_DATA_CONF):
        gold_star_build(spark, target, target)
    order_files, customer_files = (set(data_files(lake, table)) for table in tables)

    assert gold_orders_upsert(spark, source, target).filter("price = 1").count() == 50
    assert (
        gold_customers_upsert(spark, source, target).filter("ratings = 1").count() == 50
    )
    assert (
        len(order_files) == 8
        and len(order_files - set(data_files(lake, GOLD_ORDERS))) == 1
    )
    assert customer_files < set(data_files(lake, GOLD_CUSTOMERS))
    assert [lake.read(table).count() for table in tables] == [2_000, 500]
