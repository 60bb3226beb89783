"""SQL expressions for compact fingerprints used to count or match wide rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

FINGERPRINT_COLUMNS = ("hash_1", "hash_2")

_MAX_COLUMNS = 63


def null_bitmask(columns: Sequence[str]) -> str:
    """Return SQL for a `bigint` bitmask whose n-th bit is set if the n-th column is null."""
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(f"a null pattern covers at most {_MAX_COLUMNS} columns")
    return " | ".join(
        f"shiftleft(bigint(isnull({col})), {bit})" for bit, col in enumerate(columns)
    )


def null_bitmask_for(null_columns: Iterable[str], columns: Sequence[str]) -> str:
    """Return the bitmask literal for a row in which exactly `null_columns` are null."""
    return f"{sum(1 << columns.index(col) for col in null_columns)}L"


def decode_null_bitmask(bitmask: str, columns: Sequence[str]) -> str:
    """Return SQL for the array of column names flagged in a null bitmask, in column order."""
    quoted_names = ", ".join(f"'{col}'" for col in columns)
    return f"filter(array({quoted_names}), (name, bit) -> getbit({bitmask}, bit) = 1)"


def fingerprint(columns: Iterable[str], bitmask: str) -> list[str]:
    """Return SQL for two 64-bit hashes that match for rows with equal values in `columns`.

    `xxhash64` skips nulls, so the columns' null `bitmask` is hashed too. Among a trillion
    distinct rows, the probability that any two collide on both hashes is about 1e-15.
    """
    values = ", ".join([bitmask, *columns])
    return [
        f"xxhash64({salt}, {values}) AS {col}"
        for salt, col in enumerate(FINGERPRINT_COLUMNS)
    ]
