"""Run Python functions on executors over Arrow batch slices of bounded byte size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.session import get_shared_dir
from tillhouse.sources.files import HadoopFileSystem

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 512 * 1024
# Size limit of the Arrow batches Spark sends to Python, which also caps the slice size.
BATCH_BYTES = 6 * 1024**2

_ARCHIVE = "tillhouse.zip"
_ship_lock = threading.Lock()


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows and return its output columns as a DataFrame.

    A slice holds about `slice_bytes` of the string or binary `column`, and at least one row.
    As a side effect, this sets the session's Arrow batch size limit to `BATCH_BYTES`.
    """
    with _ship_lock:
        _ship_library(df.sparkSession)
    # With Spark's 64 MB default, each task would hold several times that much off-heap.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slice_bounds(batch[column], slice_bytes):
                outputs = zip(func(batch[start:stop]), arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [pa.array(values, dtype) for values, dtype in outputs], arrow_schema
                )

    return df.mapInArrow(process_batches, spark_schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `column` with the columns `func` computes from it, keeping all other columns."""
    passthrough_fields = [field for field in df.schema if field.name != column]

    def process_slice(batch: pa.RecordBatch) -> Sequence:
        return [
            *(batch[field.name] for field in passthrough_fields),
            *func(batch[column]),
        ]

    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    return map_slices(df, column, process_slice, output_schema, slice_bytes)


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices for slices of about `slice_bytes`, including row overhead."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    return zip(starts.tolist(), [*starts[1:].tolist(), len(texts)])


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    byte_strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in byte_strings]


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, so it does not need to be installed on them."""
    sc = spark.sparkContext
    if any(name.endswith(f"/{_ARCHIVE}") for name in sc.listFiles):
        return
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_dir(spark)}/{_ARCHIVE}"
    HadoopFileSystem(spark, path).create(path, buffer.getvalue())
    sc.addPyFile(path)
