"""Tests for the four silver tables, their reports, and externally produced silver files."""

from datetime import date

import pytest

from tests.odd_tables import make_record_line
from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_table,
    records,
    make_row,
    write_table,
)
from tillhouse.plans.bronze.build import bronze_build
from tillhouse.plans.gold.star import gold_star_build
from tillhouse.plans.silver.build import silver_build
from tillhouse.plans.silver.external import (
    import_silver_csv,
    load_silver_csv,
    load_silver_split,
    silver_splits_load,
)
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.lake import Lake
from tillhouse.tables import (
    BRONZE_ORDERS,
    BRONZE_TRANSACTIONS,
    GOLD_TRANSACTIONS,
    RAW_COLUMNS,
    RAW_TRANSACTIONS,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    SILVER_TRANSACTIONS,
)


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    """Build silver twice from five bronze rows, two identical and two with a missing value."""
    root = str(tmp_path_factory.mktemp("silver"))
    rows = [
        {"transaction_id": 1},
        {"transaction_id": 1},
        {"transaction_id": 2, "email": "N/A"},
        {"transaction_id": 3, "ship_date": None},
        {"transaction_id": 4.9, "age": 30.5},
    ]
    write_table(root, BRONZE_TRANSACTIONS, rows, files=2)
    silver_build(spark, root, root)
    silver_build(spark, root, root, as_of_year=2030)
    return Lake(spark, root)


@pytest.mark.parametrize(
    "table, ids, gaps",
    [
        (SILVER_TRANSACTIONS, "114", {"email": 1, "ship_date": 1}),
        (SILVER_CUSTOMERS, "134", {"email": 1}),
        (SILVER_ORDERS, "124", {"ship_date": 1}),
        (SILVER_PRODUCTS, "1234", {}),
    ],
)
def test_each_table_drops_and_reports_missing_values_only_in_its_columns(
    silver, table, ids, gaps
):
    assert sorted(
        row["transaction_id"] for row in read_csv_records(silver, table)
    ) == list(ids)
    report = silver.report(table)
    assert (report["rows_read"], report["rows_repeated"]) == (5, 1)
    assert (report["rows"], report["rows_dropped"]) == (len(ids), 5 - len(ids))
    assert {
        name: count for name, count in report["missing_before"].items() if count
    } == gaps
    assert not any(report["nulls"].values())


def test_birth_year_is_derived_from_untruncated_age(silver):
    birth_year_by_age = {
        row["age"]: row["birth_year"]
        for row in read_csv_records(silver, SILVER_CUSTOMERS)
    }
    assert birth_year_by_age == {"40": "1990", "30": "1999"}


def test_transaction_row_index_is_unique(silver):
    assert (
        len({row["row_index"] for row in read_csv_records(silver, SILVER_TRANSACTIONS)})
        == 3
    )


def test_csv_with_unnamed_index_and_spaces_in_header_loads_unchanged(
    spark, odd, source
):
    column_mapping = {
        "row_index": "",
        "ship_date": "Ship Date",
        "product_id": "Product ID",
        "age": "AGE",
    }
    write_csv(
        Lake(spark, odd).read(SILVER_TRANSACTIONS).withColumnsRenamed(column_mapping),
        source,
    )
    expected = [
        {
            name: None if value == "" else value
            for name, value in row.items()
            if name != "row_index"
        }
        for row in read_table(odd, SILVER_TRANSACTIONS)
    ]
    assert_same_rows(records(load_silver_csv(spark, source)), expected)


def test_gold_builds_from_silver_csv_with_source_column_names(spark, tmp_path, target):
    header = (
        ",".join(RAW_COLUMNS)
        .replace("txn_", "")
        .replace("full_", "")
        .replace("_name", "")
    )
    csv_path = tmp_path / "silver.csv"
    csv_path.write_text(
        f",{header.title()},Ship Date,Delivery Date,Product ID\n"
        f"0,{make_record_line()},2024-03-09,2024-03-11,10000\n"
    )
    import_silver_csv(spark, str(csv_path), target)
    assert records(gold_star_build(spark, target, target)) == [
        make_row(GOLD_TRANSACTIONS)
    ]


@pytest.mark.parametrize(
    "title, expected", [("", [2, 1, 4, 3]), ("Other", [1, 2, 3, 4])]
)
def test_imported_rows_are_ordered_by_file_then_source_index(
    spark, tmp_path, title, expected
):
    header = ",".join([title, *list(SILVER_TRANSACTIONS.columns)[1:]])
    for name, ids in {"a.csv": (1, 2), "b.csv": (3, 4)}.items():
        lines = (f"{n % 2},{make_record_line(transaction_id=n)},,,10000" for n in ids)
        (tmp_path / name).write_text("\n".join([header, *lines]))
    imported_df = import_silver_csv(spark, str(tmp_path)).select(
        "row_index", "transaction_id"
    )
    assert sorted(imported_df.collect()) == list(enumerate(expected))


def test_split_file_schema_inference_picks_narrowest_valid_types(spark, tmp_path):
    csv_text = (
        ",Small,Big ID,Price,Day,No Day,Time,Blank\n"
        '0,007,1,2,2024-02-29,"two\nlines",9:05:00,\n'
        "1,,2147483648,1.5E3,,2023-02-29,10:00:00,\n"
    )
    for name in ("customer", "order", "product"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(
            csv_text if name != "product" else ",Id\n"
        )
    preview_df = load_silver_split(spark, str(tmp_path), table="order")
    assert preview_df.first() == (
        7,
        1,
        2.0,
        date(2024, 2, 29),
        "two\nlines",
        "9:05:00",
        None,
    )

    columns = "small big_id price day no_day time blank".split()
    non_null_counts = [1, 2, 2, 1, 2, 2, 0]
    types = {
        "customer": ["string"] * 7,
        "order": "int bigint double date".split() + ["string"] * 3,
    }
    expected = [
        (t, columns[n], n + 1, types[t][n], 2, non_null_counts[n])
        for t in types
        for n in range(7)
    ]
    actual = silver_splits_load(spark, str(tmp_path)).collect()
    assert actual == [*expected, ("product", "id", 1, "string", 0, 0)]


def test_counts_reported_by_bronze_match_counts_recomputed_by_silver(spark, source):
    write_table(source, RAW_TRANSACTIONS, [{"txn_year": 2023}] * 1_500)
    bronze_build(spark, source, source)
    lake, reports = Lake(spark, source), []
    for _ in range(2):
        silver_build(spark, source, source)
        reports.append(
            [lake.report(table) for table in (SILVER_TRANSACTIONS, SILVER_ORDERS)]
        )
        lake.replace_all(
            {t: lake.read(t) for t in (BRONZE_TRANSACTIONS, BRONZE_ORDERS)}
        )
    assert reports[0] == reports[1] and reports[0][0]["rows_repeated"] > 0
