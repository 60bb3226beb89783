"""Column validation, column renaming and DataFrame unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    existing_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in existing_cols
    ]:
        raise ValueError(f"the table lacks the columns {missing_cols}")


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising on missing ones that Spark would silently ignore.

    Each column must exist under its old or new name, but not both, so the rename is idempotent.
    """
    existing_cols = {name.lower() for name in df.columns}
    for old, new in column_mapping.items():
        if len({old.lower(), new.lower()} & existing_cols) != 1:
            raise ValueError(f"the table must have either {old} or {new}")
    return df.withColumnsRenamed(dict(column_mapping))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
