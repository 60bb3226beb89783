"""Read text files with line numbers."""

from __future__ import annotations

import posixpath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimensions
from tillhouse.session import materialize
from tillhouse.sources.files import HadoopFileSystem

# Matches the scheme and host of a URI.
_URI_PREFIX_PATTERN = "^[^:/]+:(//[^/]*)?"


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into rows of file_name, line_no (1-based) and line_text.

    Directories are read recursively, with file_name relative to `path`. Lines end with LF, CRLF or
    CR, and a leading byte order mark is dropped. Names starting with . or _ are skipped.

    Large files are read in parallel blocks. Each block's line numbers are offset by the line count
    of the preceding blocks, so no task has to read a whole file.
    """
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "(_metadata.file_path AS uri, _metadata.file_block_start AS start) AS block",
            "monotonically_increasing_id() AS slot",
            "value AS line_text",
        )
    )
    blocks_df = lines_df.groupBy("block").agg(
        F.max("slot").alias("last"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("block.uri").orderBy("block.start")
    )
    line_offset = (last_line_no - F.col("last")).alias("shift")

    root = urlsplit(
        HadoopFileSystem(spark, path).qualified(path), allow_fragments=False
    ).path
    file_path = F.url_decode(
        F.regexp_replace(
            F.regexp_replace("block.uri", _URI_PREFIX_PATTERN, ""), r"\+", "%2B"
        )
    )
    relative_path = F.substr(file_path, F.lit(len(root.rstrip("/")) + 2))
    file_name = (
        F.when(file_path == root, posixpath.basename(root))
        .otherwise(relative_path)
        .alias("file_name")
    )
    offsets_df = materialize(blocks_df.select("block", file_name, line_offset))
    return join_dimensions(lines_df, block=offsets_df).selectExpr(
        "file_name", "slot + shift AS line_no", "line_text"
    )
