"""Column expressions for parsing source date formats and shifting dates between years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accepted format (M/d/yyyy, yyyy-MM-dd, MM-dd-yy) to its year-month-day replacement.
_FORMATS = {
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z": "$3-$1-$2",
    r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z": "$1-$2-$3",
    r"\A([0-9]{2})-([0-9]{2})-([0-9]{2})\z": "20$3-$1-$2",
}


def parse_date(col_name: str) -> Column:
    """Parse the entire string as a date. Invalid dates become null rather than rolling over."""
    date_str = F.col(col_name)
    candidates = [
        F.when(
            date_str.rlike(pattern), F.regexp_replace(date_str, pattern, replacement)
        )
        for pattern, replacement in _FORMATS.items()
    ]
    return F.coalesce(*candidates).try_cast("date")


def move_to_year(col_name: str, year: int) -> Column:
    """Shift a date to the same month and day in `year`, using Feb 28 for Feb 29 if needed."""
    return F.add_months(col_name, (year - F.year(col_name)) * 12)


def truncate_to_month(col_name: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(col_name, "month")


def format_month(month: Column | str) -> Column:
    return F.date_format(month, "yyyy-MM")
