"""SQL expressions for strictly validating and splitting a CSV line.

Spark's `from_csv` silently repairs unclosed and stray quotes, so a load that must reject malformed
records needs its own way to detect them.
"""

from __future__ import annotations

from collections.abc import Iterable

# RFC 4180 quoting. A field can match in only one way, which keeps matching linear.
_QUOTED_CONTENT = r'[^"]*(?:""[^"]*)*+'
ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*)'
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_CONTENT}|[^,]*)"?+,'


def matches_field_patterns(line: str, patterns: Iterable[str]) -> str:
    """Return a SQL predicate checking that a line has exactly one matching field per pattern."""
    return rf"{line} RLIKE r'\A{','.join(patterns)}\z'"


def split_fields(line: str) -> str:
    """Return SQL that splits a correctly quoted line into an array of unquoted fields."""
    fields_expr = f"regexp_extract_all({line} || ',', r'{_FIELD_CONTENT}')"
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN NOT contains({line}, '""') THEN {fields_expr}
                    ELSE transform({fields_expr}, quoted -> replace(quoted, '""', '"')) END"""
