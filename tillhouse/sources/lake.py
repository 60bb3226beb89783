"""Read and write the tables under a lake's root directory.

Each table is stored in `<root>/<layer>/<table>` as a series of loads (see `loads`). A plain
`<root>/<table>.parquet` file or directory is used until a load replaces it, so any directory of
Parquet tables is also a valid lake. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merging import (
    changed_rows,
    latest_per_key,
    unchanged_rows,
    unseen,
    upsert,
)
from tillhouse.operators.profiling import NullCountObserver
from tillhouse.session import new_scratch_path, run_concurrently, create_small_df
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.loads import LOAD_DIR_GLOB, TableLoads, TableVersion
from tillhouse.tables import Table

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")
# Session config key that overrides the declared format of bronze and silver tables.
WORKING_FORMAT = "spark.tillhouse.workingFormat"
# Above this many append loads or change loads, the most recent ones are compacted into one.
MOST_LOADS = 16

_WORKING_LAYERS = ("bronze", "silver")
# Layers whose load reports include per-column null counts as well as the row count.
_CLEANED_LAYERS = ("silver", "gold")
# Compact a table once its pending changes exceed this fraction of its rows.
_MAX_PENDING_RATIO = 0.25


@dataclass(frozen=True)
class StagedLoad:
    """A written but uncommitted load, and the `version` that committing it will publish."""

    lake: Lake
    table: Table
    path: str
    version: TableVersion

    @property
    def report(self) -> dict[str, Any]:
        return self.version.report

    def read(self) -> DataFrame:
        return self.lake.read_paths(self.table, [self.path], self.version)

    def noting(self, **metrics: Any) -> StagedLoad:
        """Return a copy whose report includes `metrics` alongside the row and null counts."""
        return self.making(report=self.report | metrics)

    def making(self, **version_fields: Any) -> StagedLoad:
        return replace(self, version=replace(self.version, **version_fields))

    def commit(self) -> None:
        load_dir = f"{self.lake.root}/{self.path}"
        self.lake.loads(self.table).commit(load_dir, self.version)
        log.info("wrote %s: %s", load_dir, json.dumps(self.report))


class Lake:
    """The tables under one root, which defaults to a new path in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._loads: dict[str, TableLoads] = {}

    def table_folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def plain_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def table_named(self, name: str) -> Table:
        """Look up a table by name across all layers and return it with its stored schema."""
        commit_dirs = self.files.glob(f"{self.root}/*/{name}/_commits")
        layer = commit_dirs[0].split("/")[-3] if commit_dirs else "plain"
        return Table(
            layer, name, dict(self.read_as_stored(Table(layer, name, {})).dtypes)
        )

    def loads(self, table: Table) -> TableLoads:
        table_dir = self.table_folder(table)
        return self._loads.setdefault(table_dir, TableLoads(self.files, table_dir))

    def version(self, table: Table) -> TableVersion:
        if latest_version := self.loads(table).newest():
            return latest_version
        plain_path = self.plain_path(table)
        return TableVersion(
            base=(
                [posixpath.basename(plain_path)]
                if self.files.exists(plain_path)
                else []
            )
        )

    def paths(self, table: Table) -> list[str]:
        """Return the table's current data paths, or an empty list if it does not exist."""
        return [f"{self.root}/{path}" for path in self.version(table).paths]

    def has(self, table: Table) -> bool:
        return bool(self.paths(table))

    def has_batch(self, table: Table, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed; a restarted stream may replay it."""
        return batch_id <= self.version(table).last_batch

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        version = self._existing_version(table)
        df = self.read_paths(table, [*version.base, *version.added], version)
        if not version.changes:
            return df
        return upsert(
            df, self._latest_changes(table, version.changes, version), df.columns[0]
        )

    def read_paths(
        self, table: Table, paths: Iterable[str], version: TableVersion
    ) -> DataFrame:
        """Read the given files and directories of a table version."""
        paths = [f"{self.root}/{path}" for path in paths]
        if version.file_format == "csv":
            return read_csv(self.spark, paths, version.columns).selectExpr(
                *table.columns
            )
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table with the schema it was last written with."""
        return self.read(replace(table, columns=self.stored_columns(table)))

    def stored_columns(self, table: Table) -> dict[str, str]:
        version_columns = self._existing_version(table).columns
        return version_columns or dict(
            self.spark.read.parquet(self.plain_path(table)).dtypes
        )

    def read_checked(self, table: Table) -> DataFrame:
        """Like `read`, but fail on missing columns instead of reading them as null."""
        stored_names = {name.lower() for name in self.stored_columns(table)}
        if missing_columns := [
            name for name in table.columns if name not in stored_names
        ]:
            raise ValueError(f"{table.name} lacks the columns {missing_columns}")
        return self.read(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else create_small_df(self.spark, [], table.schema)
        )

    def report(self, table: Table) -> dict[str, Any]:
        """Return the report of the table's latest load."""
        if not (latest_version := self.loads(table).newest()):
            raise FileNotFoundError(f"{self.root} has no load of {table.name}")
        return latest_version.report

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and orphaned loads, safe to expire once no job reads or writes them."""
        referenced_names = {
            part for path in self.paths(table) for part in path.split("/")[-2:]
        }
        load_dirs = self.files.glob(f"{self.table_folder(table)}/{LOAD_DIR_GLOB}")
        return [
            load_dir
            for load_dir in load_dirs
            if posixpath.basename(load_dir) not in referenced_names
        ]

    def stage(self, table: Table, rows: DataFrame) -> StagedLoad:
        """Stage the declared columns of `rows` as an overwrite, counting rows during the write."""
        current = self.version(table)
        empty_version = TableVersion(
            current.number, self._new_format(table), last_batch=current.last_batch
        )
        staged = self._write(table, rows, empty_version)
        return staged.making(base=[staged.path], base_rows=staged.report["rows"])

    def stage_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[StagedLoad]:
        """Stage several tables concurrently; none is published until the caller commits it."""
        write_tasks = [
            partial(self.stage, table, df) for table, df in table_dfs.items()
        ]
        return run_concurrently(self.spark, write_tasks)

    def require_absent(self, *tables: Table) -> None:
        if existing_tables := [table.name for table in tables if self.has(table)]:
            raise FileExistsError(f"{self.root} already has {existing_tables}")

    def create(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create a table and read it back, failing if it already exists."""
        self.require_absent(table)
        return self.replace(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. `rows` may be derived from the table itself."""
        staged = self.stage(table, rows)
        staged.commit()
        return staged.read()

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite related tables, committing only after every write has succeeded."""
        for staged in self.stage_all(table_dfs):
            staged.commit()

    def append(
        self, table: Table, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Append rows. Passing `batch_id` makes the append idempotent across stream restarts."""
        current = self.version(table)
        if batch_id is not None:
            if batch_id <= current.last_batch:
                return
            current = replace(current, last_batch=batch_id)
        if not current.paths:
            current = replace(current, file_format=self._new_format(table))
        staged = self._write(table, rows, current)
        # An empty load would only slow readers down and make the table look changed.
        if staged.report["rows"] or not current.paths:
            self._commit_among(staged, "added")

    def append_new(self, table: Table, rows: DataFrame, key: Iterable[str]) -> None:
        """Append only rows with new keys; existing rows are neither updated nor rewritten.

        `rows` is evaluated three times, so it should be cached or cheap to compute.
        """
        self.append(
            table,
            unseen(rows, self.read(table), list(key)) if self.has(table) else rows,
        )

    def merge(self, table: Table, changes_df: DataFrame, key: str) -> DataFrame:
        """Upsert `changes_df` (one row per key) into a Parquet table and read the table back.

        Uses copy-on-write: only files containing a changed key are rewritten. This suits a
        range-partitioned table with changes in a few key ranges; use `amend` for scattered changes.
        """
        if self.version(table).changes:
            self.compact(table)
        current = self._parquet_version(table)
        if not current.paths:
            return self.replace(table, changes_df.repartitionByRange(key))
        staged = self._write(table, changes_df.repartitionByRange(key), current)
        staged_df = staged.read()
        matched_df = changed_rows(
            self.read(table).select(key, "_metadata.file_path"), staged_df, key
        )
        file_rows = matched_df.select("file_path").distinct().collect()
        touched_files = self._within_root(row.file_path for row in file_rows)
        if touched_files:
            unchanged_df = unchanged_rows(
                self.read_paths(table, touched_files, current), staged_df, key
            )
            unchanged_df.repartitionByRange(key).write.parquet(
                f"{self.root}/{staged.path}", "append"
            )

        stale_paths = (
            touched_files | set(map(posixpath.dirname, touched_files))
        ).intersection(current.paths)
        retained_paths = [path for path in current.paths if path not in stale_paths]
        if stale_paths:
            candidate_files = self.read_paths(table, stale_paths, current).inputFiles()
            retained_paths += sorted(self._within_root(candidate_files) - touched_files)
        staged = staged.making(
            base=[*retained_paths, staged.path], base_rows=None, added={}
        )
        staged.noting(files_rewritten=len(touched_files)).commit()
        return self.read(table)

    def amend(self, table: Table, changes_df: DataFrame) -> None:
        """Upsert `changes_df`, which must be unique on the first column, using merge-on-read.

        Changes are stored separately and applied by `read`. The table is compacted once they exceed
        a quarter of its rows, so the amortized write cost is a few rows per change for any key.
        """
        current = self._parquet_version(table)
        if not current.paths:
            self.replace(table, changes_df)
            return
        if current.base and current.base_rows is None:
            current = replace(
                current, base_rows=self.read_paths(table, current.base, current).count()
            )
        staged = self._write(table, changes_df, current)
        if staged.report["rows"]:
            self._commit_among(staged, "changes")
        pending_count = sum(current.changes.values()) + staged.report["rows"]
        if pending_count > _MAX_PENDING_RATIO * (
            (current.base_rows or 0) + sum(current.added.values())
        ):
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Compact a table's loads into a single directory."""
        if len(self.paths(table)) > 1:
            stored_table = replace(table, columns=self.stored_columns(table))
            self.replace(stored_table, self.read(stored_table))

    def _write(self, table: Table, rows: DataFrame, before: TableVersion) -> StagedLoad:
        """Write a load in the format of `before`; the caller adds its path to the new version."""
        rows = rows.selectExpr(*table.columns)
        if mismatched_types := {
            name: dtype for name, dtype in rows.dtypes if dtype != table.columns[name]
        }:
            raise ValueError(
                f"{table.name} declares other types than {mismatched_types}"
            )
        if (
            before.file_format == "csv"
            and before.paths
            and list(before.columns) != rows.columns
        ):
            raise ValueError(
                f"the files of {table.name} have the columns {list(before.columns)}"
            )

        load_dir = self.loads(table).new_folder(before.number + 1)
        observer = NullCountObserver(
            rows, table.columns if table.layer in _CLEANED_LAYERS else ()
        )
        if before.file_format == "csv":
            write_csv(observer.rows, load_dir)
        else:
            observer.rows.write.parquet(load_dir)
        metrics = observer.result()
        return StagedLoad(
            self, table, load_dir.removeprefix(f"{self.root}/"), before
        ).making(
            number=before.number + 1,
            columns=dict(table.columns),
            report={"rows": metrics.rows, "nulls": metrics.nulls},
        )

    def _commit_among(self, staged: StagedLoad, kind: str) -> None:
        """Commit a load to `added` or `changes`, then compact if there are too many loads.

        Compaction starts with the two latest loads and includes each preceding load while it is no
        larger than their running total, so large loads are rarely rewritten.
        """
        loads = getattr(staged.version, kind) | {staged.path: staged.report["rows"]}
        staged = staged.making(**{kind: loads})
        staged.commit()
        if len(loads) <= MOST_LOADS:
            return
        table = staged.table
        version = staged.version
        row_counts = list(loads.values())
        num_loads = 2
        while num_loads < len(row_counts) and row_counts[-num_loads - 1] <= sum(
            row_counts[-num_loads:]
        ):
            num_loads += 1
        read_loads = self._latest_changes if kind == "changes" else self.read_paths
        compacted = self._write(
            table, read_loads(table, list(loads)[-num_loads:], version), version
        )
        remaining_loads = dict(list(loads.items())[:-num_loads]) | {
            compacted.path: compacted.report["rows"]
        }
        compacted.making(**{kind: remaining_loads}).commit()

    def _latest_changes(
        self, table: Table, paths: Sequence[str], version: TableVersion
    ) -> DataFrame:
        batches = [self.read_paths(table, [path], version) for path in paths]
        return latest_per_key(batches, next(iter(table.columns)))

    def _existing_version(self, table: Table) -> TableVersion:
        version = self.version(table)
        if not version.paths:
            raise FileNotFoundError(f"{self.root} has no table {table.name}")
        return version

    def _parquet_version(self, table: Table) -> TableVersion:
        version = self.version(table)
        if (
            version.file_format if version.paths else self._new_format(table)
        ) != "parquet":
            raise ValueError(f"{table.name} must be stored as Parquet to take a merge")
        return version

    def _new_format(self, table: Table) -> str:
        """Return the file format for a new or overwritten table; later loads inherit it."""
        if table.layer not in _WORKING_LAYERS:
            return table.file_format
        file_format = self.spark.conf.get(WORKING_FORMAT, table.file_format)
        if file_format not in FORMATS:
            raise ValueError(
                f"{WORKING_FORMAT} must be one of {FORMATS}, not {file_format}"
            )
        return file_format

    def _within_root(self, uris: Iterable[str]) -> set[str]:
        """Convert Spark file URIs to root-relative paths, which stay valid if the lake is moved."""
        root = (
            urlsplit(self.files.qualified(self.root), allow_fragments=False).path or "/"
        )
        return {posixpath.relpath(unquote(urlsplit(uri).path), root) for uri in uris}
