"""Start file-based streaming queries and resume them from checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.session import settings, get_shuffle_partitions
from tillhouse.sources.lake import Lake
from tillhouse.tables import Table

# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"
_INPUT_BYTES_PER_STATE_PARTITION = 256 * 1024**2
# Per-customer or per-product state outgrows the heap, so use RocksDB unless the session config
# overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Batch size, trigger and state partitioning settings for a file stream.

    A backlog is processed in micro-batches of about `batch_bytes` to limit reprocessing after a
    failure. With a trigger `interval`, such as "1 minute", the stream keeps polling for new files.
    `state_partitions` cannot change after the first run, so set it explicitly for a stream that
    starts small but will grow.
    """

    batch_bytes: int = 256 * 1024**3
    interval: str = ""
    state_partitions: int = 0


def read_table_stream(
    source_lake: Lake, table: Table, config: StreamConfig
) -> DataFrame:
    """Read the table's Parquet files as a stream, using its declared schema."""
    if not source_lake.files.exists(source_lake.plain_path(table)):
        raise FileNotFoundError(
            f"files must arrive in {source_lake.plain_path(table)}, which is absent"
        )
    reader = source_lake.spark.readStream.options(
        maxBytesPerTrigger=config.batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.schema(table.schema).parquet(
        f"{source_lake.root}/{{{table.name}.parquet}}"
    )


def estimate_state_partitions(source_lake: Lake, table: Table) -> int:
    """Estimate the state partition count: one per core, or more for a large backlog.

    The result is capped at the shuffle partition count. Excess partitions are costly because each
    commits a state store in every micro-batch and they are never coalesced.
    """
    _, backlog_bytes = source_lake.files.footprint(source_lake.plain_path(table))
    num_cores = source_lake.spark.sparkContext.defaultParallelism
    return min(
        max(num_cores, backlog_bytes // _INPUT_BYTES_PER_STATE_PARTITION),
        get_shuffle_partitions(source_lake.spark),
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    config: StreamConfig,
    output_mode: str = "append",
    state_partitions: int = 0,
) -> None:
    """Run the stream, passing each micro-batch to `write_batch`, which must be idempotent.

    Stateful streams must pass `state_partitions`; `config.state_partitions` overrides it if set.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{lake.root}/streams/{name}")
        .trigger(**trigger)
    )
    state_conf = {}
    if state_partitions:
        state_conf = {
            key: lake.spark.conf.get(key, default)
            for key, default in _STATE_STORE_CONF.items()
        }
        state_conf["spark.sql.shuffle.partitions"] = str(
            config.state_partitions or state_partitions
        )
    # A query copies the session config when it starts, so the overrides are only needed until then.
    with settings(lake.spark, state_conf):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
