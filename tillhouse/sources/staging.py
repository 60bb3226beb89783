"""Stage a job's intermediate results as temporary tables in the shared directory."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.session import get_shared_dir
from tillhouse.sources.files import HadoopFileSystem


class ParquetStager:
    """Callable that writes a DataFrame to Parquet and reads it back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also enables column
    pruning downstream and gives the optimizer accurate size statistics.
    """

    def __init__(self, staging_dir: str):
        self._folder = staging_dir
        self._numbers = itertools.count()

    def __call__(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        # Most staged columns are IDs and hashes, which do not benefit from dictionary encoding.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
        """Stage `rows` and compute an aggregate metric during the write."""
        observation = Observation()
        staged_df = self(rows.observe(observation, metric.alias("measure")))
        return staged_df, observation.get["measure"]


@contextmanager
def staging(spark: SparkSession) -> Iterator[ParquetStager]:
    """Yield a stager whose files are deleted on exit; `materialize` any results needed later."""
    shared_dir = get_shared_dir(spark)
    with HadoopFileSystem(spark, shared_dir).temporary_folder(
        shared_dir
    ) as staging_dir:
        yield ParquetStager(staging_dir)
