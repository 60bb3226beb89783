"""Type inference for string columns, based on a full scan of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Candidate types, narrowest first. A value must both match the pattern and cast successfully.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A(NaN|[-+]?(Infinity|[Ii]nf|([0-9]++\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?))\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of int, bigint, double or date that fits all its values.

    Runs a single aggregation. All-null columns remain strings, as do time-of-day columns, which
    Spark's schema inference would convert to timestamps on the current date.
    """
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    types = df.selectExpr(*map(_narrowest_type_expr, quoted_names)).first()
    return df.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in zip(quoted_names, types)
        )
    )


def _narrowest_type_expr(name: str) -> str:
    cases = (
        f"WHEN every({name} RLIKE r'{pattern}' AND try_cast({name} AS {sql_type}) IS NOT NULL)"
        f" FILTER (WHERE {name} IS NOT NULL) THEN '{sql_type}'"
        for sql_type, pattern in _TYPE_PATTERNS.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'string' END"
