"""Tests for the shared checkpoint directory, caching and concurrent actions."""

from pathlib import Path
from threading import Barrier
from unittest import mock
from urllib.parse import urlsplit

import pytest

from tests.support import list_files, column
from tillhouse.operators.joins import join_dimensions
from tillhouse.session import cached, materialize, get_shared_dir, run_concurrently


def cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session(None))


def test_materialized_df_is_independent_of_source_and_cache(spark, tmp_path):
    shared_dir = Path(urlsplit(get_shared_dir(spark)).path)
    input_file = tmp_path / "input.txt"
    input_file.write_text("kept\n")
    files_before = list_files(shared_dir)
    df = materialize(spark.read.text(str(input_file)))
    input_file.write_text("lost\n")
    spark.catalog.clearCache()
    assert column(df, "value") == ["kept"]
    assert set(list_files(shared_dir)) - set(files_before)


def test_cached_df_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = Barrier(3, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait] * 3)) == [0, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_join_dimensions_requires_shared_dir_before_measuring_sizes():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        join_dimensions(mock.Mock(sparkSession=cluster_session(None)), key=mock.Mock())
