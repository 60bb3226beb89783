"""Storage access checks and file inventories for a lake."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.profiling import count_row_occurrences
from tillhouse.sources.cloud import ClientCredentials, configure_storage_auth
from tillhouse.sources.lake import Lake
from tillhouse.sources.manifest import DiscoveredTable, find_tables
from tillhouse.tables import SILVER_TRANSACTIONS, Table

LAYERS = ("silver", "gold")

_TABLE_COLUMNS = {"layer": "string", "table_name": "string", "file_format": "string"}
_FILE_COLUMNS = {"path": "string", "size_bytes": "bigint", "modified_at": "timestamp"}
LAYER_FILES = Table("reports", "layer_files", _TABLE_COLUMNS | _FILE_COLUMNS)


def cloud_storage_access(
    spark: SparkSession, source: str, credentials: ClientCredentials | None = None
) -> DataFrame:
    """Authenticate to the storage at `source` and verify access by reading its silver table.

    For an `abfss://` root, the session uses the given OAuth credentials or those in the environment.
    Returns one row per non-empty file read by the executors. The output never includes credentials.
    """
    uses_oauth = configure_storage_auth(spark, source, credentials)
    lake = Lake(spark, source)
    files = lake.read(SILVER_TRANSACTIONS).select(
        "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
    )
    return count_row_occurrences(files).select(
        F.lit(urlsplit(lake.files.qualified(lake.root)).scheme).alias("scheme"),
        F.lit("oauth" if uses_oauth else "cluster").alias("identity"),
        F.lit(SILVER_TRANSACTIONS.name).alias("table_name"),
        "file_name",
        F.col("file_size").alias("size_bytes"),
        F.col("copies").alias("row_count"),
    )


def layer_files(
    spark: SparkSession, source: str, *, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """List the current data files of each table in `layers`, with size and modification time."""
    tables = _list_tables(Lake(spark, source), layers)
    return union_all(
        table.data_files(spark).select(*table.labels(), "*") for table in tables
    )


def layer_manifest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Return the format, row count, file count and total size of each table in `layers`.

    Also writes the file-level listing to the `layer_files` report.
    """
    files = Lake(spark, target).replace(
        LAYER_FILES, layer_files(spark, source, layers=layers)
    )
    file_stats = files.groupBy(*_TABLE_COLUMNS).agg(
        F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    row_counts = union_all(
        table.records(spark).select(*table.labels(), F.count("*").alias("row_count"))
        for table in _list_tables(Lake(spark, source), layers)
    )
    return row_counts.join(file_stats, list(_TABLE_COLUMNS))


def _list_tables(lake: Lake, layers: Sequence[str]) -> list[DiscoveredTable]:
    tables = list(find_tables(lake, layers))
    if not tables:
        raise FileNotFoundError(
            f"{lake.root} has no table in the layers {list(layers)}"
        )
    return tables
