"""Helpers for building small test corpora. All texts are synthetic."""

import re
import string
from random import Random

from pyspark.sql import functions as F

from tillhouse.session import create_small_df

# Texts with few or no words.
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r ", "one", "\x00", "a\xa0b\u2028c", "😀 É"]

# SQL expression for deliberately invalid UTF-8, with a Latin-1 byte and a truncated emoji.
INVALID_UTF8_SQL = "concat('caf', string(X'E920F09F'), '! a@mail.example MIT license')"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """size digest node root line line_no words rank bin copies score text_hash row host path
    spans count first scope point decision a.b""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def generate_words(seed, count, vocabulary=100_000):
    rng = Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words, seed, n_edits):
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng, edited = Random(seed), list(words)
    for edit in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = [f"e{seed}x{edit}"] * rng.randrange(2)
    return edited


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with three partitions and extra columns to expose name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_small_df(spark, rows, schema).repartition(3).select("*", *extra_columns)
    )


def create_documents_df(spark, texts):
    return table(spark, list(enumerate(texts)))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
