"""Read and write RFC 4180 CSV files, with options that let strings round-trip unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.tables import Columns, to_ddl_schema

Paths = str | list[str]

# Multiline CSV is not splittable (one task reads each file), so cap the rows per file.
ROWS_PER_FILE = 500_000

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "recursiveFileLookup": True,
    # The default is NUL, which would strip NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
}
# Validate every file's header and fail on values that do not match their declared type.
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 files with headers to a new directory; nulls and empty strings are both blank."""
    rows.write.options(**_WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, paths: Paths, columns: Columns) -> DataFrame:
    """Read CSV files that contain exactly the declared columns, in order."""
    return (
        spark.read.schema(to_ddl_schema(columns))
        .options(**_READ_OPTIONS, **_STRICT_OPTIONS)
        .csv(paths)
    )


def read_csv_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all columns as strings, taking column names from the header."""
    return spark.read.options(**_READ_OPTIONS).csv(paths)


def read_csv_inferred(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV files with schema inference, which requires an extra scan."""
    return spark.read.options(**_READ_OPTIONS, inferSchema=True).csv(paths)


def read_csv_by_header(
    spark: SparkSession,
    paths: Paths,
    columns: Columns,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the declared columns by header name from externally produced CSV files.

    Matching ignores case and order and treats spaces as underscores; `aliases` maps alternative
    names to columns. Extra columns, such as an unnamed row index, are dropped. All files must have
    the same header.
    """
    header = read_header(spark, paths)
    names = map(column_name, header)
    source_columns = {
        (aliases or {}).get(name, name): _quote_identifier(title)
        for name, title in zip(names, header)
    }
    if len(source_columns) < len(header):
        raise ValueError(f"the CSV header names a column twice: {header}")
    if missing_columns := [name for name in columns if name not in source_columns]:
        raise ValueError(f"the CSV header lacks the columns {missing_columns}")

    file_schema = {
        title: columns.get(name, "string") for name, title in source_columns.items()
    }
    return read_csv(spark, paths, file_schema).selectExpr(
        *(f"{source_columns[name]} AS {name}" for name in columns)
    )


def read_header(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the header names, with an empty string for each unnamed column."""
    header_row = (
        spark.read.options(**_READ_OPTIONS | {"header": False}).csv(paths).first()
    )
    return [title or "" for title in header_row or ()]


def column_name(title: str) -> str:
    return title.lower().replace(" ", "_")


def _quote_identifier(title: str) -> str:
    return "`" + title.replace("`", "``") + "`"
