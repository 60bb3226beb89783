"""Tests that table writes are atomic: readers never see partial data, even if a writer fails."""

import shutil
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    list_files,
    column,
    data_files,
    stopping_at,
)
from tillhouse.session import settings, get_shared_dir, create_small_df
from tillhouse.sources import lake as lake_module
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.lake import WORKING_FORMAT, Lake
from tillhouse.sources.staging import staging
from tillhouse.tables import Table

NOTES_TABLE = Table("gold", "notes", {"key": "bigint", "note": "string"})


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake+100%"))


def notes(spark, keys, note):
    return create_small_df(
        spark, [(key, note) for key in keys], NOTES_TABLE.schema
    ).coalesce(1)


def content(lake):
    rows = lake.read(NOTES_TABLE).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_replace_accepts_dataframe_read_from_same_table(spark, lake):
    original_df = lake.create(NOTES_TABLE, notes(spark, [1, 2], "old"))
    lake.replace(NOTES_TABLE, original_df.withColumn("note", F.upper("note")))
    assert content(lake) == {1: "OLD", 2: "OLD"}
    assert column(original_df, "note") == ["old", "old"]


def test_failed_write_preserves_table_and_leaves_orphan_folder(spark, lake):
    lake.create(NOTES_TABLE, notes(spark, [1], "old"))
    with stopping_at(NOTES_TABLE), pytest.raises(SimulatedJobFailure):
        lake.replace(NOTES_TABLE, notes(spark, [1], "lost"))
    assert content(lake) == {1: "old"} and len(lake.unused_folders(NOTES_TABLE)) == 1

    lake.replace(NOTES_TABLE, notes(spark, [1], "new"))
    assert content(lake) == {1: "new"} and len(lake.unused_folders(NOTES_TABLE)) == 2


def test_replace_all_commits_nothing_if_any_write_fails(spark, lake):
    lake.create(NOTES_TABLE, notes(spark, [1], "old"))
    other_table = Table("gold", "other", {"key": "string"})
    df = notes(spark, [1], "new")
    with pytest.raises(ValueError, match="other types"):
        lake.replace_all({NOTES_TABLE: df, other_table: df})
    assert content(lake) == {1: "old"} and not lake.has(other_table)


def test_create_fails_without_writing_if_table_exists(spark, lake):
    lake.create(NOTES_TABLE, notes(spark, [1], "old"))
    files_before = list_files(lake.root)
    with pytest.raises(FileExistsError):
        lake.create(NOTES_TABLE, notes(spark, [2], "new"))
    assert list_files(lake.root) == files_before


def test_commit_fails_after_concurrent_write(spark, lake):
    stale_write = lake.stage(NOTES_TABLE, notes(spark, [1], "slow"))
    lake.replace(NOTES_TABLE, notes(spark, [1], "fast"))
    with pytest.raises(RuntimeError, match="in the meantime"):
        stale_write.commit()
    assert content(lake) == {1: "fast"}


def test_task_retries_do_not_lose_duplicate_or_miscount_rows(spark, lake):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    keys_df = spark.range(100, numPartitions=2).toDF("key")
    df = keys_df.withColumn("note", F.expr("if(key < 30, NULL, '')"))
    lake.create(NOTES_TABLE, df.mapInArrow(fail_once, NOTES_TABLE.schema))
    assert sorted(content(lake)) == list(range(100))
    assert lake.report(NOTES_TABLE) == {"rows": 100, "nulls": {"key": 0, "note": 30}}


def test_append_with_batch_id_is_idempotent_even_after_compaction(spark, lake):
    for batch_id in (0, 1, 1):
        lake.append(NOTES_TABLE, notes(spark, [batch_id], "once"), batch_id)
    lake.compact(NOTES_TABLE)
    lake.append(NOTES_TABLE, notes(spark, [1], "again"), 1)
    assert content(lake) == {0: "once", 1: "once"} and len(lake.paths(NOTES_TABLE)) == 1


def test_plain_parquet_table_is_read_until_replaced(spark, lake):
    notes(spark, [1], "plain").write.parquet(lake.plain_path(NOTES_TABLE))
    lake.append_new(NOTES_TABLE, notes(spark, [1, 2], "added"), ["key"])
    assert content(lake) == {1: "plain", 2: "added"}
    lake.replace(NOTES_TABLE, notes(spark, [3], "new"))
    assert content(lake) == {3: "new"}


def test_merge_rewrites_only_files_with_changed_keys(spark, lake, tmp_path):
    notes(spark, [1, 2], "plain").write.parquet(lake.plain_path(NOTES_TABLE))
    lake.append(NOTES_TABLE, notes(spark, [3, 4], "second"))
    untouched_files = set(data_files(lake, NOTES_TABLE))
    lake.append(NOTES_TABLE, notes(spark, [5, None], "third"))
    files_before = set(data_files(lake, NOTES_TABLE))

    lake.merge(NOTES_TABLE, notes(spark, [None, 6], "merged"), "key")
    lake.merge(NOTES_TABLE, notes(spark, [7], "last"), "key")
    expected = {1: "plain", 2: "plain", 3: "second", 4: "second", 5: "third"}
    expected |= {None: "merged", 6: "merged", 7: "last"}
    assert content(lake) == expected
    assert files_before & set(data_files(lake, NOTES_TABLE)) == untouched_files
    (unused_folder,) = lake.unused_folders(NOTES_TABLE)
    assert "/00000002-" in unused_folder

    copied_lake = Lake(spark, shutil.copytree(lake.root, tmp_path / "elsewhere"))
    assert content(copied_lake) == expected
    assert all("elsewhere" in path for path in copied_lake.paths(NOTES_TABLE))


def test_working_format_applies_to_full_loads_and_reads_use_stored_format(spark, lake):
    table = Table("silver", "notes", NOTES_TABLE.columns, "csv")
    lake.create(table, notes(spark, [1], "first"))
    with settings(spark, {WORKING_FORMAT: "parquet"}):
        lake.append(table, notes(spark, [2], "second"))
        assert {file.suffix for file in data_files(lake, table)} == {".csv"}
        with pytest.raises(ValueError, match="as Parquet"):
            lake.merge(table, notes(spark, [2], "merged"), "key")
        lake.compact(table)
    assert {file.suffix for file in data_files(lake, table)} == {".parquet"}
    assert sorted(lake.read(table).collect()) == [(1, "first"), (2, "second")]

    with settings(spark, {WORKING_FORMAT: "excel"}), pytest.raises(
        ValueError, match="one of"
    ):
        lake.replace(table, notes(spark, [3], "third"))


def test_read_reports_missing_table_or_columns(spark, lake):
    with pytest.raises(FileNotFoundError, match="notes"):
        lake.read(NOTES_TABLE)
    assert lake.read_or_empty(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())

    spark.range(1).toDF("key").write.parquet(lake.plain_path(NOTES_TABLE))
    with pytest.raises(ValueError, match=r"lacks the columns \['note'\]"):
        lake.read_checked(NOTES_TABLE)


def test_amend_writes_only_deltas_until_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(lake_module, "MOST_LOADS", 2)
    notes(spark, range(100), "old").write.parquet(lake.plain_path(NOTES_TABLE))
    expected = dict.fromkeys(range(100), "old")
    for i in range(5):
        changes = dict.fromkeys([None, 7, 90 + 3 * i], f"change {i}")
        lake.amend(NOTES_TABLE, notes(spark, changes, f"change {i}"))
        expected |= changes
        assert content(lake) == expected and lake.report(NOTES_TABLE)["rows"] < 10
        assert (
            lake.paths(NOTES_TABLE)[0] == lake.plain_path(NOTES_TABLE)
            and len(lake.paths(NOTES_TABLE)) <= 3
        )

    lake.amend(NOTES_TABLE, notes(spark, range(30), "many"))
    assert content(lake) == expected | dict.fromkeys(range(30), "many")
    assert len(lake.paths(NOTES_TABLE)) == 1


def test_merge_overwrites_previously_amended_rows(spark, lake):
    lake.create(NOTES_TABLE, notes(spark, range(20), "old"))
    lake.amend(NOTES_TABLE, notes(spark, [1, 2], "amended"))
    lake.merge(NOTES_TABLE, notes(spark, [2], "merged"), "key")
    assert content(lake) == dict.fromkeys(range(20), "old") | {
        1: "amended",
        2: "merged",
    }


def test_listing_calls_and_path_count_stay_bounded_across_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "MOST_LOADS", 4)
    glob_call_counts = []
    for batch_id in range(24):
        with mock.patch.object(
            HadoopFileSystem, "glob", autospec=True, side_effect=HadoopFileSystem.glob
        ) as mock_glob:
            lake.append(NOTES_TABLE, notes(spark, [batch_id], "once"), batch_id)
        assert all(
            "*" not in call.args[1].rpartition("/")[0]
            for call in mock_glob.call_args_list
        )
        assert len(lake.paths(NOTES_TABLE)) <= 4
        glob_call_counts.append(mock_glob.call_count)
    assert max(glob_call_counts[12:]) <= max(glob_call_counts[:12])
    assert content(Lake(spark, lake.root)) == dict.fromkeys(range(24), "once")


def test_staging_cleans_up_only_its_own_tables(spark):
    fs = HadoopFileSystem(spark, get_shared_dir(spark))
    with staging(spark) as outer:
        outer_df = outer(spark.range(3))
        with pytest.raises(SimulatedJobFailure), staging(spark) as inner:
            inner_df, total = inner.measuring(outer_df, F.sum("id"))
            raise SimulatedJobFailure
        assert total == outer_df.count() == 3 and not any(
            map(fs.exists, inner_df.inputFiles())
        )
