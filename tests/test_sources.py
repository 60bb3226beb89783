"""Tests for CSV I/O, line numbering, cloud credentials and the lake manifest.

All files, including the deliberately malformed ones, are synthetic test data.
"""

import pytest

from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    read_csv_records,
    data_files,
    read_table,
    records,
)
from tillhouse.plans.quality.profiles import schema_report, table_preview
from tillhouse.plans.quality.storage import (
    cloud_storage_access,
    layer_files,
    layer_manifest,
)
from tillhouse.session import settings, create_small_df
from tillhouse.sources.cloud import (
    ClientCredentials,
    configure_storage_auth,
    container_root,
)
from tillhouse.sources.csv_files import (
    read_csv,
    read_csv_by_header,
    read_csv_inferred,
    read_csv_text,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.text_lines import read_numbered_lines
from tillhouse.tables import SILVER_TRANSACTIONS, Table

TEXT_TABLE = Table("silver", "texts", {"first": "string", "last": "string"}, "csv")

# Dummy credentials and storage account, used only in tests.
CREDENTIALS = ClientCredentials("test-tenant", "test-client", "made-up-for-the-tests")
ROOT = container_root("testaccount", "sales", "/lake/")


def write_text(directory, file_name, text):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(text.encode())
    return str(directory)


def test_edge_case_strings_round_trip_through_csv_for_spark_and_other_readers(
    spark, target
):
    lake = Lake(spark, target)
    stored_df = lake.create(
        TEXT_TABLE, create_small_df(spark, zip(TEXTS, TEXTS), TEXT_TABLE.schema)
    )
    assert_same_rows(
        records(stored_df), [{"first": t or None, "last": t or None} for t in TEXTS]
    )
    expected_csv_rows = [{"first": text or "", "last": text or ""} for text in TEXTS]
    assert_same_rows(read_csv_records(lake, TEXT_TABLE), expected_csv_rows)


def test_csv_without_schema_is_read_as_strings_or_inferred_types(spark, tmp_path):
    csv_dir = write_text(tmp_path, "a.csv", 'Phone,Price,Name\n007,1.5,"A ""B"",\nC"\n')
    assert read_csv_text(spark, csv_dir).collect() == [("007", "1.5", 'A "B",\nC')]
    assert read_csv_inferred(spark, csv_dir).collect() == [(7, 1.5, 'A "B",\nC')]


@pytest.mark.parametrize(
    "text", ["units,name\nthree,a\n", "name,units\n1,2\n", "units,name\n1\n"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    df = read_csv(
        spark, write_text(tmp_path, "a.csv", text), {"units": "int", "name": "string"}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


def test_header_matching_ignores_case_and_column_order(spark, tmp_path):
    csv_dir = write_text(tmp_path, "a.csv", ",TIME,Extra,Product ID\n0,9:05:00,x,12\n")
    df = read_csv_by_header(spark, csv_dir, {"product_id": "bigint", "time": "string"})
    assert records(df) == [{"product_id": 12, "time": "9:05:00"}]


@pytest.mark.parametrize(
    "header, problem", [("Age", "lacks"), ("Product ID,product_id", "twice")]
)
def test_missing_or_duplicate_header_column_raises(spark, tmp_path, header, problem):
    csv_dir = write_text(tmp_path, "a.csv", f"{header}\n")
    with pytest.raises(ValueError, match=problem):
        read_csv_by_header(spark, csv_dir, {"product_id": "bigint"})


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "big export+1.csv": [f"line {i}" * (i % 4) for i in range(2000)],
        "small.csv": ["only"],
    }
    for name, lines in files.items():
        write_text(tmp_path, name, "\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = records(read_numbered_lines(spark, str(tmp_path)))
    expected = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(actual, expected)


def test_credentials_are_redacted_and_scoped_to_account_and_session(spark):
    session = spark.newSession()
    assert ROOT == "abfss://sales@testaccount.dfs.core.windows.net/lake"
    assert configure_storage_auth(session, ROOT, CREDENTIALS)

    secret_conf_key = (
        "fs.azure.account.oauth2.client.secret.testaccount.dfs.core.windows.net"
    )
    assert session.conf.get(secret_conf_key) == CREDENTIALS.client_secret
    assert spark.conf.get(secret_conf_key, None) is None
    assert (
        CREDENTIALS.client_secret not in f"{CREDENTIALS} {session.sql('SET').collect()}"
    )


def test_credentials_load_from_environment_only_for_cloud_roots(spark, monkeypatch):
    monkeypatch.setenv("AZURE_TENANT_ID", CREDENTIALS.tenant_id)
    monkeypatch.setenv("AZURE_CLIENT_ID", CREDENTIALS.client_id)
    monkeypatch.delenv("AZURE_CLIENT_SECRET", raising=False)
    assert not configure_storage_auth(spark.newSession(), ROOT)

    monkeypatch.setenv("AZURE_CLIENT_SECRET", CREDENTIALS.client_secret)
    assert ClientCredentials.from_environment() == CREDENTIALS
    assert configure_storage_auth(
        spark.newSession(), ROOT
    ) and not configure_storage_auth(spark, "/some/folder")


def test_storage_access_check_counts_all_rows_without_leaking_secret(spark, odd):
    files = records(cloud_storage_access(spark, odd, CREDENTIALS))
    assert sum(file["row_count"] for file in files) == len(
        read_table(odd, SILVER_TRANSACTIONS)
    )
    assert len(files) == 3 and CREDENTIALS.client_secret not in str(files)


def test_manifest_lists_current_files_and_counts_records_not_lines(spark, target):
    lake = Lake(spark, target)
    df = create_small_df(spark, zip(TEXTS, TEXTS), TEXT_TABLE.schema)
    lake.create(TEXT_TABLE, df.limit(1))
    lake.replace(TEXT_TABLE, df)
    lake.create(Table("gold", "nothing", TEXT_TABLE.columns), df.limit(0))
    df.write.parquet(f"{target}/gold/foreign")

    manifest = {
        row["table_name"]: row for row in records(layer_manifest(spark, target))
    }
    file_sizes = {
        f"file:{file}": file.stat().st_size for file in data_files(lake, TEXT_TABLE)
    }
    assert manifest.pop("texts") == {
        "layer": "silver",
        "table_name": "texts",
        "file_format": "csv",
        "row_count": len(TEXTS),
        "file_count": len(file_sizes),
        "total_bytes": sum(file_sizes.values()),
    }
    other_row_counts = {name: row["row_count"] for name, row in manifest.items()}
    assert other_row_counts == {"nothing": 0, "foreign": len(TEXTS)}
    files_df = layer_files(spark, target, layers=["silver"]).filter(
        "modified_at IS NOT NULL"
    )
    assert dict(files_df.select("path", "size_bytes").collect()) == file_sizes


def test_manifest_includes_partitioned_tables_and_skips_uncommitted_tables(
    spark, target
):
    df = spark.range(10).selectExpr("id", "id % 2 AS year", "id % 3 AS month")
    df.write.partitionBy("year", "month").parquet(f"{target}/gold/orders")
    df.write.partitionBy("year").csv(f"{target}/silver/lines", header=True)
    Lake(spark, target).stage(Table("gold", "unfinished", {"id": "bigint"}), df)
    manifest_df = layer_manifest(spark, target).select(
        "table_name", "file_format", "row_count"
    )
    assert sorted(manifest_df.collect()) == [
        ("lines", "csv", 10),
        ("orders", "parquet", 10),
    ]


def test_preview_and_schema_report_support_any_stored_table(spark, target):
    df = create_small_df(
        spark, [("b", None), ("c", "x"), ("a", "y")], TEXT_TABLE.schema
    )
    Lake(spark, target).create(TEXT_TABLE, df)
    preview_df = table_preview(spark, target, table="texts", rows=2)
    assert preview_df.collect() == [("a", "y"), ("b", None)]
    assert schema_report(spark, target, tables=["texts"]).collect() == [
        ("texts", "first", 1, "string", 3, 3),
        ("texts", "last", 2, "string", 3, 2),
    ]
    with pytest.raises(FileNotFoundError, match="no table other"):
        table_preview(spark, target, table="other")
