"""Test helpers for building input tables and comparing results."""

import csv
import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import tables
from tillhouse.sources.lake import StagedLoad

INPUT_TABLES = (
    tables.LANDING_LINES,
    tables.RAW_TRANSACTIONS,
    tables.BRONZE_TRANSACTIONS,
    tables.SILVER_TRANSACTIONS,
    *tables.GOLD_TABLES,
)

# Simulate large tables: disable automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}

# A complete transaction. All values, including the personal details, are synthetic.
TRANSACTION = {
    "transaction_id": 1,
    "customer_id": 7,
    "full_name": "Tamsin Orvel",
    "email": "tamsin@mail.example",
    "phone": "005550100",
    "address": "1 Test Row",
    "city": "Elmtown",
    "state_name": "Northshire",
    "zipcode": 12345,
    "country": "USA",
    "age": 40,
    "gender": "Female",
    "income": "Medium",
    "customer_segment": "Regular",
    "feedback": "Good",
    "ratings": 4,
    "txn_date": date(2024, 3, 5),
    "txn_year": 2024,
    "txn_month": "March",
    "txn_time": "9:05:00",
    "total_purchases": 2,
    "amount": 10.5,
    "total_amount": 21.0,
    "shipping_method": "Standard",
    "payment_method": "Cash",
    "order_status": "Delivered",
    "products": "Kettle One",
    "product_category": "Kitchen",
    "product_brand": "Testware",
    "product_type": "Kettle",
    "ship_date": date(2024, 3, 9),
    "delivery_date": date(2024, 3, 11),
    "product_id": 10000,
    "row_index": 0,
}
_DEFAULT_VALUES = TRANSACTION | {
    new: TRANSACTION[old] for old, new in tables.GOLD_RENAMES.items()
}
_DEFAULT_VALUES |= {
    new: _DEFAULT_VALUES[old] for old, new in tables.STAR_RENAMES.items()
}


def make_row(table, **overrides):
    """Return a row of default values for the table, with the given column overrides."""
    unknown_columns = set(overrides) - set(table.columns)
    assert not unknown_columns, unknown_columns
    defaults = {
        name: (
            str(_DEFAULT_VALUES[name])
            if sql_type == "string"
            else _DEFAULT_VALUES[name]
        )
        for name, sql_type in table.columns.items()
        if name not in overrides
    }
    return defaults | overrides


def write_table(data_dir, table, rows, files=1):
    """Append Parquet files to `<data_dir>/<table>.parquet`, using defaults for omitted columns."""
    path = Path(data_dir) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()
    )
    complete_rows = [make_row(table, **row) for row in rows]
    existing_file_count = len(list(path.iterdir()))
    for part in range(files):
        arrow_table = pa.Table.from_pylist(complete_rows[part::files], schema)
        pq.write_table(arrow_table, path / f"part-{existing_file_count + part}.parquet")


def read_table(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return df.select(name).toArrow().column(0).to_pylist()


def get_query_plan(df):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def data_files(lake, table):
    """Return the sorted paths of the table's current data files."""
    paths = [Path(urlsplit(path).path) for path in lake.paths(table)]
    listings = (path.glob("part-*") if path.is_dir() else [path] for path in paths)
    return sorted(file for listing in listings for file in listing)


def read_csv_records(lake, table):
    """Read a CSV table with Python's csv module. Every file must start with the header."""
    return _read_csv_rows(data_files(lake, table), table)


def read_exported_records(root, table):
    """Read a CSV export using only its directory, as an external consumer would."""
    return _read_csv_rows(Path(root, "export", table.name).rglob("*.csv"), table)


def _read_csv_rows(files, table):
    rows = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as stream:
            reader = csv.DictReader(stream, strict=True)
            assert reader.fieldnames == list(table.columns)
            rows += reader
    return rows


def list_files(directory):
    return sorted(path for path in Path(directory).rglob("*") if path.is_file())


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table, after_commit=False):
    """Simulate a job failure just before or just after a load of the table is committed."""
    original_commit = StagedLoad.commit

    def commit_or_fail(staged_load, *args, **kwargs):
        should_fail = (staged_load.table.layer, staged_load.table.name) == (
            table.layer,
            table.name,
        )
        if after_commit or not should_fail:
            original_commit(staged_load, *args, **kwargs)
        if should_fail:
            raise SimulatedJobFailure(f"stopped at {table.name}")

    with mock.patch.object(StagedLoad, "commit", commit_or_fail):
        yield


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that lists of dicts match within float tolerance, ignoring order unless `ordered`."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert left.keys() == right.keys()
        mismatches = {
            n: (left[n], right[n]) for n in left if not _values_match(left[n], right[n])
        }
        assert not mismatches, f"{mismatches} in {left}"


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    ordered = any(line.startswith("ORDER BY") for line in sql.splitlines())
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), ordered)


def unique_name():
    return f"test_{uuid.uuid4().hex}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return actual == expected


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.11g}" for value in values if isinstance(value, float)
    ]
