"""Storage layout and commit protocol for atomic table writes.

Spark's overwrite mode deletes a directory before writing it, so a job that fails, or that reads
the table it overwrites, loses data. Instead, each write goes to its own directory, called a *load*,
along with metadata describing the resulting table version. A load is committed by creating an empty
marker file that identifies it::

    <table>/00000002-41d0b2c5/part-....parquet
    <table>/00000002-41d0b2c5/_version.json
    <table>/_commits/00000002/41d0b2c5

Loads are numbered consecutively, so the latest is found by probing, without listing a directory
that grows with the table's history. Nothing is renamed or deleted, which also suits object stores.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any

from tillhouse.sources.files import HadoopFileSystem

# Matches a table's load directories, whether or not they are committed.
LOAD_DIR_GLOB = "[0-9]???????-????????"

_VERSION_FILE = "_version.json"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot after load `number`. Paths are root-relative, so the lake can be moved.

    The table is the union of `base` and `added`, with `changes` upserted using the first column as
    the key. `added` and `changes` map each load's path to its row count, oldest first.
    """

    number: int = 0
    file_format: str = "parquet"
    columns: dict[str, str] = field(default_factory=dict)
    base: list[str] = field(default_factory=list)
    # Row count of `base`, if known.
    base_rows: int | None = None
    added: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    # Highest micro-batch ID committed to the table.
    last_batch: int = -1
    report: dict[str, Any] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [*self.base, *self.added, *self.changes]


class TableLoads:
    """Tracks and commits the loads in one table's directory."""

    def __init__(self, files: HadoopFileSystem, table_dir: str):
        self._files, self._folder = files, table_dir
        self._seen = 0

    def newest(self) -> TableVersion | None:
        if not (load_number := self._newest_number()):
            return None
        suffix = posixpath.basename(self._markers(load_number)[0])
        version_json = self._files.read_text(
            f"{self._folder}/{load_number:08d}-{suffix}/{_VERSION_FILE}"
        )
        return TableVersion(**json.loads(version_json))

    def new_folder(self, load_number: int) -> str:
        """Return a new load path. The random suffix avoids collisions with abandoned attempts."""
        return f"{self._folder}/{load_number:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, load_dir: str, version: TableVersion) -> None:
        """Commit a load. The marker is written last, so readers never see a partial commit."""
        if self._markers(version.number):
            raise RuntimeError(f"another job wrote {self._folder} in the meantime")
        self._files.create(f"{load_dir}/{_VERSION_FILE}", json.dumps(asdict(version)))
        self._files.create(
            f"{self._commit_folder(version.number)}/{load_dir.rpartition('-')[2]}"
        )

    def _newest_number(self) -> int:
        """Find the latest committed load number by exponential search from the last known one."""
        latest, step = self._seen, 1
        while self._markers(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step if self._markers(latest + step) else 0
        self._seen = latest
        return latest

    def _commit_folder(self, load_number: int) -> str:
        return f"{self._folder}/_commits/{load_number:08d}"

    def _markers(self, load_number: int) -> list[str]:
        return self._files.glob(f"{self._commit_folder(load_number)}/[!.]*")
