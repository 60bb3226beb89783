"""Missing-value rules for data upstream of the gold layer.

These rules apply to every column of wide tables, so they are built as SQL strings. This lets a
projection be built in one call and keeps it within the JVM's method size limit for compilation.
"""

from __future__ import annotations

# Null markers used by source systems. Other spellings, such as "na", are regular values.
MISSING_TEXTS = ("", "NA", "N/A", "NaN", "null")


def is_missing_text(text: str) -> str:
    return f"find_in_set({text}, '{','.join(MISSING_TEXTS)}') > 0"


def unless_missing(value: str, sql_type: str) -> str:
    """Return SQL that replaces NaN and null markers with null."""
    if sql_type == "string":
        return f"if({is_missing_text(value)}, NULL, {value})"
    return f"nanvl({value}, NULL)" if sql_type == "double" else value


def is_missing(value: str, sql_type: str) -> str:
    return f"isnull({unless_missing(value, sql_type)})"
