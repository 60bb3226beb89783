"""Discover the tables and data files in a lake."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.csv_files import read_csv_text
from tillhouse.sources.lake import FORMATS, Lake
from tillhouse.sources.loads import LOAD_DIR_GLOB
from tillhouse.tables import Table

# Matches a table-relative data file path with no hidden parts and an optional compression suffix.
_DATA_FILE_PATTERN = re.compile(
    rf"(/[^._/][^/]*)+\.(?P<format>{'|'.join(FORMATS)})(\.\w+)?"
)


@dataclass(frozen=True)
class DiscoveredTable:
    """A table found in the lake, with its current data paths."""

    layer: str
    name: str
    file_format: str
    paths: list[str]

    def labels(self) -> list[Column]:
        return [
            F.lit(self.layer).alias("layer"),
            F.lit(self.name).alias("table_name"),
            F.lit(self.file_format).alias("file_format"),
        ]

    def data_files(self, spark: SparkSession) -> DataFrame:
        return list_files(spark, self.paths)

    def records(self, spark: SparkSession) -> DataFrame:
        if self.file_format == "csv":
            return read_csv_text(spark, self.paths)
        return spark.read.parquet(*self.paths, recursiveFileLookup=True)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list each data file's path, size_bytes and modified_at without reading it."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length AS size_bytes", "modificationTime AS modified_at"
    )


def find_tables(lake: Lake, layers: Iterable[str]) -> Iterator[DiscoveredTable]:
    """Yield tables in `layers` with committed loads or externally written files at any depth."""
    for layer in layers:
        for table_dir in lake.files.glob(f"{lake.root}/{layer}/[!._]*"):
            table = Table(layer, table_dir.rpartition("/")[2], {})
            if latest_version := lake.loads(table).newest():
                yield DiscoveredTable(
                    layer, table.name, latest_version.file_format, lake.paths(table)
                )
            elif not lake.files.count(f"{table_dir}/{LOAD_DIR_GLOB}"):
                relative_paths = (
                    path.removeprefix(table_dir) for path in lake.files.walk(table_dir)
                )
                matches = map(_DATA_FILE_PATTERN.fullmatch, relative_paths)
                if first_match := next(filter(None, matches), None):
                    yield DiscoveredTable(
                        layer, table.name, first_match["format"], [table_dir]
                    )
