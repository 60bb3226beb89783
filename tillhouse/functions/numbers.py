"""Safe numeric casts that return null on overflow instead of raising or wrapping around."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# Plain decimals with few enough digits that they cannot overflow the type.
SHORT_NUMBER = {
    "int": r"-?[0-9]{1,9}(?:\.[0-9]+)?",
    "double": r"-?[0-9]{1,308}(?:\.[0-9]+)?",
}

# The nearest doubles below and above each integer type's range that overflow when truncated.
_EXCLUSIVE_INTEGER_BOUNDS = {
    "int": (-(2.0**31) - 1, 2.0**31),
    "bigint": (math.nextafter(-(2.0**63), -math.inf), 2.0**63),
}


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null so they cannot propagate into a sum."""
    return F.expr(f"if(abs({col_name}) < double('infinity'), {col_name}, NULL)")


def truncate_to_integer(col_name: str, integer_type: str) -> Column:
    """Truncate a double column toward zero to `int` or `bigint`, returning null on overflow."""
    lower_bound, upper_bound = _EXCLUSIVE_INTEGER_BOUNDS[integer_type]
    in_range = f"{col_name} > {lower_bound}D AND {col_name} < {upper_bound}D"
    return F.expr(f"if({in_range}, CAST({col_name} AS {integer_type}), NULL)")


def number_in(text: str, sql_type: str) -> str:
    """Return SQL that parses a plain decimal string as `double` or `int`.

    Integers are truncated toward zero, and 'NaN' becomes null.
    """
    if sql_type == "int":
        return f"try_cast(substring_index({text}, '.', 1) AS int)"
    return f"nanvl(try_cast({text} AS double), NULL)"


def is_plain_number(text: str, sql_type: str) -> str:
    """Return a SQL predicate checking that a string is a plain decimal within the type's range.

    A cast alone would accept many other formats.
    """
    in_range = f"abs(double({number_in(text, sql_type)})) < double('infinity')"
    return f"({text} RLIKE r'{PLAIN_NUMBER}' AND {in_range}) IS TRUE"


def zero_if_below(value: Column, tolerance: float) -> Column:
    """Zero out values with magnitude below `tolerance` to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
