"""Helpers for joining decisions back to documents, avoiding a shuffle of the text where possible.

Documents are identified by `ROW_KEY`, a composite key of id and text hash. This distinguishes rows
with null or duplicate ids. Rows that match on both fields get the same decision.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    get_broadcast_threshold,
    join_dimensions,
    measure_size_bytes,
    choose_shuffle_join_hint,
    prefilter_by_keys,
)
from tillhouse.session import materialize

ROW_KEY = ("doc_id", "text_hash")

# Higher than Spark's default, because the alternative is usually shuffling full document text.
_BROADCAST_THRESHOLD_BYTES = 32 * 1024**2


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is at most 32 MB, or a shuffle join hint otherwise.

    Adaptive query execution (AQE) handles skew in shuffle joins. Measuring the size scans `df`, so
    it should be staged first. Never broadcasts if the session has broadcast joins disabled.
    """
    return df.hint(_choose_join_strategy(df))


def join_lookup(
    df: DataFrame, table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant inner or left join with a staged `table` that is unique on `join_key`.

    The table is broadcast under the same conditions as in `with_join_hint`. Otherwise, hot keys in
    `df` are salted, because AQE does not split them when a later step groups by the same key.
    """
    if _choose_join_strategy(table) == "broadcast":
        return df.join(F.broadcast(table), join_key, how)
    return join_dimensions(df, how, **{join_key: table})


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join `decisions` on `ROW_KEY` as a single, uniquely named struct column.

    Returns the joined DataFrame and the name of that column.
    """
    decision_col = f"decision_{uuid.uuid4().hex}"
    decision_structs = with_join_hint(decisions).select(
        F.struct("*").alias(decision_col)
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(decision_col)["doc_id"])
    same_text = F.xxhash64("text") == F.col(decision_col)["text_hash"]
    return documents.join(decision_structs, same_id & same_text, how), decision_col


def with_text(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `text` to `keys` by joining on `ROW_KEY`, returning one row per matching document."""
    strategy = _choose_join_strategy(keys)
    texts = documents.select("doc_id", text_hash(), "text")
    if strategy != "broadcast":
        texts = prefilter_by_keys(texts, keys, "text_hash")
    join_condition = F.expr(
        "wanted.doc_id <=> texts.doc_id AND wanted.text_hash = texts.text_hash"
    )
    joined = texts.alias("texts").join(
        keys.hint(strategy).alias("wanted"), join_condition
    )
    return joined.select("wanted.*", "text")


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected` on `ROW_KEY`, preserving all document columns."""
    return join_decisions(
        documents, materialize(rejected.select(*ROW_KEY)), "left_anti"
    )[0]


def _choose_join_strategy(df: DataFrame) -> str:
    spark = df.sparkSession
    size_bytes = measure_size_bytes(df)
    can_broadcast = (
        size_bytes <= _BROADCAST_THRESHOLD_BYTES and get_broadcast_threshold(spark) >= 0
    )
    return "broadcast" if can_broadcast else choose_shuffle_join_hint(spark, size_bytes)
