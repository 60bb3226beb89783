"""Tests for ingesting CSV exports. All lines, including malformed ones, are synthetic."""

import pytest

from tests.odd_tables import make_landing_rows, make_record_line
from tests.support import (
    SimulatedJobFailure,
    list_files,
    column,
    read_table,
    stopping_at,
    write_table,
)
from tillhouse.plans.landing.ingest import land_csv_files, raw_csv_ingest
from tillhouse.session import settings
from tillhouse.sources.lake import Lake
from tillhouse.tables import LANDING_LINES, QUARANTINE, RAW_RECORDS


def collect_line_keys(df):
    return [tuple(row) for row in df.select("file_name", "line_no").collect()]


def test_every_data_line_is_accepted_or_quarantined_exactly_once(spark, odd, target):
    raw_csv_ingest(spark, odd, target)
    accepted_keys = collect_line_keys(raw_csv_ingest(spark, odd, target))
    assert len(Lake(spark, target).paths(RAW_RECORDS)) == 1
    quarantined_keys = collect_line_keys(Lake(spark, target).read(QUARANTINE))
    expected = [
        (line["file_name"], line["line_no"])
        for line in read_table(odd, LANDING_LINES)
        if line["line_no"] != 1 and line["line_text"]
    ]
    assert (
        accepted_keys
        and quarantined_keys
        and sorted(accepted_keys + quarantined_keys) == sorted(expected)
    )


def test_ingest_recovers_from_failure_between_raw_and_quarantine_commits(
    spark, source, target
):
    write_table(
        source,
        LANDING_LINES,
        make_landing_rows([make_record_line(), "cut,off", make_record_line(age="old")]),
    )
    with stopping_at(QUARANTINE), pytest.raises(SimulatedJobFailure):
        raw_csv_ingest(spark, source, target)

    assert column(raw_csv_ingest(spark, source, target), "line_no") == [2]
    quarantined_df = Lake(spark, target).read(QUARANTINE).select("line_no", "reason")
    assert sorted(quarantined_df.collect()) == [(3, "shape"), (4, "number")]


def test_daily_files_load_incrementally_into_raw_table(spark, tmp_path, target):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for day in (1, 2):
        lines = [
            line["line_text"]
            for line in make_landing_rows([make_record_line(transaction_id=day)])
        ]
        (inbox / f"day_{day}.csv").write_text("\n".join(lines))
        land_csv_files(spark, str(inbox), target)
        raw_csv_ingest(spark, target, target)

    raw_df = (
        Lake(spark, target)
        .read(RAW_RECORDS)
        .select("file_name", "transaction_id", "phone")
    )
    assert sorted(raw_df.collect()) == [
        ("day_1.csv", 1, "005550100"),
        ("day_2.csv", 2, "005550100"),
    ]


def test_landing_accepts_duplicate_basenames_and_fails_on_modified_file(
    spark, tmp_path, target
):
    inbox = tmp_path / "in box+1%"
    files = {
        "mon/a b.csv": "\ufeffh\r\nx\ry\n\nz\u2028z",
        "tue/a b.csv": "h\n",
        "tue/c.csv": "",
    }
    for name, text in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(text.encode())
    expected = [
        ("mon/a b.csv", *line) for line in enumerate(["h", "x", "y", "", "z\u2028z"], 1)
    ]
    for split_bytes in ("5", "1000000"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            landed_df = land_csv_files(spark, str(inbox), target)
        assert sorted(landed_df.collect()) == [*expected, ("tue/a b.csv", 1, "h")]

    (inbox / "tue/a b.csv").write_text("other\nmore\n")
    files_before = list_files(target)
    with pytest.raises(ValueError, match="line 1 of tue/a b.csv"):
        land_csv_files(spark, str(inbox), target)
    assert list_files(target) == files_before
    assert (
        column(land_csv_files(spark, str(inbox / "tue/a b.csv")), "file_name")
        == ["a b.csv"] * 2
    )
