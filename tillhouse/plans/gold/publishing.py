"""Publish the gold tables as CSV exports and SQL catalog tables."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import publish_table, use_database
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_TABLES, GOLD_TRANSACTIONS


def gold_csv_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the four gold tables as standard CSV, replacing previous exports.

    `export/<table>` contains only the current files, so any tool can read the directory. All four
    tables are staged first and then moved into place. Previous exports are archived under
    `earlier_exports`. Returns the wide table read back from CSV, with empty strings as null.
    """
    source_lake = Lake(spark, source)
    lake = Lake(spark, target)
    files = lake.files
    archive_dir = f"{lake.root}/earlier_exports/{uuid.uuid4().hex}"
    with files.temporary_folder(lake.root) as staging_dir:
        tables = {table.name: source_lake.read(table) for table in GOLD_TABLES}
        writes = [
            partial(write_csv, df, f"{staging_dir}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)
        for name in tables:
            export_dir = f"{lake.root}/export/{name}"
            if files.exists(export_dir):
                files.move(export_dir, f"{archive_dir}/{name}")
            files.move(f"{staging_dir}/{name}", export_dir)
    wide_table = GOLD_TRANSACTIONS
    return read_csv(spark, f"{lake.root}/export/{wide_table.name}", wide_table.columns)


def catalog_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    database: str = "tillhouse",
) -> DataFrame:
    """Register the four gold tables in `database` and query their row and column counts.

    Catalog entries point to the existing files. Only tables that span multiple loads are copied,
    each into a single directory under `target`. Rerun this job after the tables change.
    """
    source_lake = Lake(spark, source)
    lake = Lake(spark, target)
    use_database(
        spark, database, lake.files.qualified(f"{lake.root}/catalog/{database}")
    )
    table_counts = []
    for table in GOLD_TABLES:
        paths = source_lake.paths(table)
        if len(paths) != 1:
            lake.replace(table, source_lake.read(table))
            paths = lake.paths(table)
        qualified_name = f"{database}.{table.name}"
        publish_table(
            spark, qualified_name, table, source_lake.files.qualified(paths[0])
        )

        published = spark.table(qualified_name)
        table_counts.append(
            published.select(
                F.lit(table.name).alias("table_name"),
                F.lit(len(published.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )
        )
    return union_all(table_counts)
