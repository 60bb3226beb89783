"""Column expressions shared by several operators."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host and path after the first "://" in a URL.
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace.

    Most lines have no whitespace other than spaces, and splitting on a literal is twice as fast.
    """
    needs_regex = reduce(operator.or_, (text.contains(char) for char in "\n\r\t\v\f"))
    return F.array_remove(
        F.when(needs_regex, F.split(text, r"\s")).otherwise(F.split(text, " ")), ""
    )


def url_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased; empty if the URL is null or has no `://`."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment; empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))
