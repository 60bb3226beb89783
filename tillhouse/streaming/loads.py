"""Streaming jobs that append rows to the lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import (
    first_per_key,
    nullify_missing,
    nulls_last_sort_keys,
)
from tillhouse.operators.merging import unseen
from tillhouse.plans.gold.star import star_columns, with_gold_names
from tillhouse.plans.landing.records import (
    parse_accepted_records,
    validate_lines,
    file_tallies,
    select_rejected_lines,
)
from tillhouse.plans.silver.build import complete_rows
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import StreamConfig, read_table_stream, run_stream
from tillhouse.tables import (
    BRONZE_TRANSACTIONS,
    GOLD_ORDERS,
    LANDING_LINES,
    QUARANTINE,
    RAW_RECORDS,
    Table,
)

_COUNT_COLUMNS = {
    "accepted_lines": "bigint",
    "rejected_lines": "bigint",
    "skipped_lines": "bigint",
}
# One row per file and batch; a file can span batches.
FILE_TALLIES = Table("raw", "file_tallies", {"file_name": "string"} | _COUNT_COLUMNS)


def stream_raw_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    config: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Stream landing lines into the raw table, sending rejected lines to quarantine.

    Returns the cumulative accepted, rejected and skipped line counts for each file.
    """
    lake = Lake(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_lines(batch_df)) as validated_df:
            run_concurrently(
                spark,
                [
                    partial(
                        lake.append,
                        RAW_RECORDS,
                        parse_accepted_records(validated_df),
                        batch_id,
                    ),
                    partial(
                        lake.append,
                        QUARANTINE,
                        select_rejected_lines(validated_df),
                        batch_id,
                    ),
                    partial(
                        lake.append, FILE_TALLIES, file_tallies(validated_df), batch_id
                    ),
                ],
            )

    run_stream(
        read_table_stream(Lake(spark, source), LANDING_LINES, config),
        write_batch,
        lake,
        "raw_ingest",
        config,
    )
    line_counts_df = lake.read_or_empty(FILE_TALLIES)
    return line_counts_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def stream_bronze_to_gold(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    config: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Stream complete bronze rows into the gold orders table, deduplicating by order ID.

    Duplicates can arrive at any time, so IDs must be retained indefinitely. Deduplicating against
    the orders table itself also covers orders written by batch jobs and makes replays idempotent.
    Spark's streaming deduplication would send every row of a hot key to one task.
    Each micro-batch reads only the stored IDs within its own key ranges.
    """
    lake = Lake(spark, target)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            first_per_key(batch_df, "order_id", nulls_last_sort_keys("order_date"))
        ) as deduped_df:
            if lake.has(GOLD_ORDERS):
                deduped_df = unseen(deduped_df, lake.read(GOLD_ORDERS), ["order_id"])
            lake.append(GOLD_ORDERS, deduped_df.repartitionByRange("order_id"))

    bronze_df = read_table_stream(Lake(spark, source), BRONZE_TRANSACTIONS, config)
    wide_df = with_gold_names(complete_rows(nullify_missing(bronze_df)))
    run_stream(
        star_columns(wide_df, GOLD_ORDERS), write_batch, lake, GOLD_ORDERS.name, config
    )
    return lake.read_or_empty(GOLD_ORDERS)
