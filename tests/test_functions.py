"""Tests for column expressions against pure Python reference implementations."""

import csv
import math
import re
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.odd_tables import DATE_TEXTS
from tests.support import column
from tillhouse.functions.csv_text import ANY_FIELD, matches_field_patterns, split_fields
from tillhouse.functions.dates import move_to_year, parse_date
from tillhouse.functions.draws import (
    DRAW_KEY,
    poisson_quantile,
    uniform,
    uniform_integer,
)
from tillhouse.functions.fingerprints import decode_null_bitmask, null_bitmask
from tillhouse.functions.numbers import finite_or_null, truncate_to_integer
from tillhouse.session import create_small_df


def evaluate(spark, expression, values, sql_type):
    """Load the values into a column named `value` and return the expression's result for each."""
    df = create_small_df(spark, [[value] for value in values], f"value {sql_type}")
    return column(df.withColumn("result", expression), "result")


def test_parse_date_supports_three_formats_without_rollover(spark):
    date_formats = (
        "{m}/{d}/{y}",
        "{m:02}/{d:02}/{y}",
        "{y}-{m:02}-{d:02}",
        "{m:02}-{d:02}-{yy:02}",
    )
    date_strings = DATE_TEXTS + [
        date_format.format(y=year, yy=year % 100, m=month, d=day)
        for date_format in date_formats
        for year, month, day in product(
            (1900, 2023, 2024), range(14), (0, 1, 28, 29, 30, 31, 32)
        )
    ]
    expected = [by_hand.parsed_date(text) for text in date_strings]
    assert evaluate(spark, parse_date("value"), date_strings, "string") == expected


@pytest.mark.parametrize("year, leap_day", [(2025, 28), (2028, 29), (2020, 29)])
def test_move_to_year_preserves_month_and_day(spark, year, leap_day):
    dates = [date(2024, 2, 29), date(2023, 2, 28), date(2021, 12, 31), None]
    expected = [date(year, 2, leap_day), date(year, 2, 28), date(year, 12, 31), None]
    assert evaluate(spark, move_to_year("value", year), dates, "date") == expected


def test_all_short_lines_are_rejected_or_split_per_csv_standard(spark):
    def parse_two_fields(line):
        unquoted = re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*"(?=,|$)', "", line)
        is_well_formed = '"' not in unquoted and unquoted.count(",") == 1
        return next(csv.reader([line], strict=True)) if is_well_formed else None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    fields = F.when(
        F.expr(matches_field_patterns("value", [ANY_FIELD] * 2)),
        F.expr(split_fields("value")),
    )
    assert evaluate(spark, fields, lines, "string") == [
        parse_two_fields(line) for line in lines
    ]


@pytest.mark.parametrize("integer_type, bits", [("int", 31), ("bigint", 63)])
def test_truncation_rounds_toward_zero_and_returns_null_on_overflow(
    spark, integer_type, bits
):
    limit = 2.0**bits
    valid_values = [12.9, -12.9, -0.5, math.nextafter(limit, 0), -limit]
    invalid_values = [
        limit,
        math.nextafter(-limit - 1, -math.inf),
        math.nan,
        math.inf,
        None,
    ]
    actual = evaluate(
        spark,
        truncate_to_integer("value", integer_type),
        valid_values + invalid_values,
        "double",
    )
    assert actual == [math.trunc(value) for value in valid_values] + [None] * len(
        invalid_values
    )


def test_non_finite_values_become_null(spark):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null("value"), values, "double") == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_null_bitmask_decodes_to_null_column_names(spark):
    column_names = ["a", "b", "c"]
    df = create_small_df(spark, [(1, 2, 3), (None, 2, None)], "a int, b int, c int")
    decoded_df = df.selectExpr(
        f"{decode_null_bitmask(null_bitmask(column_names), column_names)} AS named"
    )
    assert column(decoded_df, "named") == [[], ["a", "c"]]
    with pytest.raises(ValueError, match="at most"):
        null_bitmask([f"column_{i}" for i in range(64)])


def test_random_samples_are_uniform_and_independent_across_salts_and_seeds(spark):
    keys_df = spark.range(50_000).toDF(DRAW_KEY)
    samples_df = keys_df.select(uniform(1, "a"), uniform(1, "b"), uniform(2, "a")).toDF(
        "x", "y", "z"
    )
    values = samples_df.toArrow().to_pandas().to_numpy()
    for series in values.T:
        assert np.histogram(series, bins=10, range=(0, 1))[0] == pytest.approx(
            5000, abs=300
        )
    assert np.corrcoef(values.T) == pytest.approx(np.eye(3), abs=0.02)


def test_uniform_integer_bounds_are_inclusive(spark):
    samples_df = (
        spark.range(300)
        .toDF(DRAW_KEY)
        .withColumn("draw", uniform_integer(1, "a", 2, 4))
    )
    assert set(column(samples_df, "draw")) == {2, 3, 4}


@pytest.mark.parametrize("mean", [0.01, 1.4, 61.0])
def test_poisson_quantile_frequencies_match_pmf(spark, mean):
    probabilities_df = spark.range(100_000).selectExpr("(id + 0.5D) / 100000 AS chance")
    frequencies = Counter(
        column(
            probabilities_df.withColumn("count", poisson_quantile("chance", mean)),
            "count",
        )
    )
    for count in range(150):
        expected = 100_000 * math.exp(-mean) * mean**count / math.factorial(count)
        assert frequencies[count] == pytest.approx(expected, abs=1)
