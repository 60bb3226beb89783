"""Register tables in Spark SQL as temporary views or external catalog tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.lake import Lake
from tillhouse.tables import Table


def view_name(table: Table) -> str:
    """Return the temporary view name, suffixed to avoid shadowing the catalog table."""
    return f"{table.name}_view"


def register_views(lake: Lake, tables: Iterable[Table]) -> None:
    """Register the current snapshot of each table as a temporary view."""
    for table in tables:
        lake.read(table).createOrReplaceTempView(view_name(table))


def use_database(spark: SparkSession, database: str, location: str) -> None:
    """Set the current database, creating it at `location` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {_quote_sql_literal(location)}",
        {"name": database},
    )
    spark.catalog.setCurrentDatabase(database)


def publish_table(spark: SparkSession, name: str, table: Table, path: str) -> None:
    """Register Parquet files as the external table `name`, without copying them.

    If only the location changes, the table is updated atomically and remains available.
    """
    schema = StructType.fromDDL(table.schema)
    sql_args = {"name": name}
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is not an external table; dropping it could delete data"
            )
        if spark.table(name).schema == schema:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_sql_literal(path)}",
                sql_args,
            )
            return
        spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
    spark.catalog.createTable(name, path, "parquet", schema)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
