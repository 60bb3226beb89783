"""Detect and redact PII spans using gradient-boosted trees and calibrated thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import evaluate_once
from tillhouse.llm.pii.boosting import (
    Tree,
    fit_platt,
    fit_trees,
    margin_column,
    predict_margins,
    sigmoid,
)
from tillhouse.llm.pii.candidates import PII_KINDS, checks_out, find_candidates
from tillhouse.llm.pii.features import CONTEXT_CHARS, feature_vector
from tillhouse.llm.rows import ROW_KEY, join_decisions, with_join_hint, text_hash
from tillhouse.llm.workers import as_strings, map_column
from tillhouse.session import materialize
from tillhouse.sources.staging import staging

_CANDIDATES_SCHEMA = """candidates array<struct<start: int, end: int, kind: string, certain: boolean,
    cluster: int, value: string, before: string, after: string, checks_out: boolean>>"""


@dataclass(frozen=True)
class SpanModel:
    trees: Sequence[Tree]
    # Platt scaling parameters that map the raw tree margin to calibrated log-odds.
    slope: float
    intercept: float
    # Minimum probability required to redact a candidate, per PII kind.
    thresholds: Mapping[str, float]


def fit_span_model(
    labelled_df: DataFrame, max_candidates: int = 20_000, target_precision: float = 0.97
) -> SpanModel:
    """Train a span classifier on `text` and ground-truth `spans` (array of `start`, `end`, `kind`).

    Collects a hash-based sample of up to `max_candidates` candidates. The trees are trained on two
    thirds of the texts. The holdout set is used to calibrate their output and to set each kind's
    threshold to the lowest probability (at least 0.5) that meets `target_precision`. If a kind
    never meets it, only its certain spans are redacted.
    """
    texts = labelled_df.select("spans", text_hash(), "text")
    candidates = map_column(
        texts, "text", _extract_candidates_batch, _CANDIDATES_SCHEMA
    )
    candidates = candidates.select("spans", "text_hash", F.inline("candidates")).filter(
        "NOT certain"
    )
    match_condition = "span.start = start AND span.end = end AND span.kind = kind"
    is_pii = F.expr(f"exists(spans, span -> {match_condition}) IS TRUE")
    examples = candidates.select(
        F.xxhash64("text_hash", "start", "end", "kind").alias("draw"),
        (F.pmod("text_hash", 3) == 0).alias("held_out"),
        is_pii.alias("label"),
        "kind",
        feature_vector().alias("features"),
    )
    sample = examples.orderBy("draw").limit(max_candidates).toArrow()
    is_holdout, labels, kinds = (
        sample[name].to_numpy() for name in ("held_out", "label", "kind")
    )
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "the labelled texts have too few candidates to fit and to calibrate on"
        )

    features = np.stack(sample["features"].to_numpy())
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins = predict_margins(trees, features[is_holdout])
    labels, kinds = labels[is_holdout], kinds[is_holdout]
    slope, intercept = fit_platt(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: find_threshold_for_precision(
            probs[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ..., 0.99 that meets `target_precision`.

    Falls back to 2.0, which no probability can reach.
    """
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= target_precision:
            return float(threshold)
    return 2.0


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, `text_hash` and the PII `spans` for each row of `documents` (doc_id, text).

    Each span has `start` and exclusive `end` offsets in code points, `kind`, `certain` and
    `probability`. Spans are sorted by start offset, then by `PII_KINDS` order.

    Spans marked `certain` are always kept, even if they overlap each other: email addresses, IPv4
    addresses, card numbers of 14 to 19 digits that pass the Luhn check, and phone numbers of 10 to
    15 digits after a "+". Any other candidate is kept if it overlaps no certain span, meets the
    threshold for its kind, and has the highest probability in its cluster of transitively
    overlapping candidates. Ties go to the longer span.

    Null or empty text yields no spans. Every input row produces one output row, including rows
    with null or duplicate ids. Empty input returns an empty result.
    Text is never truncated, and extra columns are ignored.
    """
    texts = documents.select("doc_id", text_hash(), "text")
    candidates = map_column(
        texts, "text", _extract_candidates_batch, _CANDIDATES_SCHEMA
    )
    with staging(documents.sparkSession) as stage:
        candidates = stage(
            candidates.withColumn("row", F.monotonically_increasing_id())
        )
        best_spans = stage(
            _select_best_spans(candidates.select("row", F.inline("candidates")), model)
        )
        detections = candidates.join(with_join_hint(best_spans), "row", "left")
        return materialize(
            detections.select(*ROW_KEY, F.coalesce("spans", F.array()).alias("spans"))
        )


def redact(documents: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each detected span in `text` with `[KIND]`, preserving all other columns."""
    decisions = detections.filter(F.size("spans") > 0).dropDuplicates(list(ROW_KEY))
    joined, decision_col = join_decisions(documents, materialize(decisions), "left")
    spans = F.col(decision_col)["spans"]

    def mask_spans(characters: Column) -> Column:
        def get_span_positions(span: Column) -> Column:
            return F.sequence(span["start"], span["end"] - 1)

        def make_segment(pos: Column, content: Column) -> Column:
            return F.struct(pos.alias("at"), content.alias("content"))

        def make_mask(span: Column) -> Column:
            return make_segment(
                span["start"], F.format_string("[%s]", F.upper(span["kind"]))
            )

        positions = F.sequence(F.lit(0), F.size(characters) - 1)
        unmasked_positions = F.array_except(
            positions, F.flatten(F.transform(spans, get_span_positions))
        )
        unmasked = F.transform(
            unmasked_positions, lambda pos: make_segment(pos, characters[pos])
        )
        return F.array_join(
            F.sort_array(F.concat(unmasked, F.transform(spans, make_mask)))["content"],
            "",
        )

    # Span offsets assume that invalid UTF-8 sequences have been replaced with U+FFFD.
    characters = F.split(F.make_valid_utf8("text"), "")
    text = F.when(spans.isNull(), F.col("text")).otherwise(
        evaluate_once(characters, mask_spans)
    )
    return joined.withColumn("text", text).drop(decision_col)


def _select_best_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Score the candidates, keep the best in each cluster, and collect the spans per `row`."""
    margin = evaluate_once(
        feature_vector(), lambda features: margin_column(model.trees, features)
    )
    calibrated = F.round(1 / (1 + F.exp(-model.slope * margin - model.intercept)), 6)
    probability = F.when(F.col("certain"), 1.0).otherwise(calibrated)
    kind_index = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")) - 1
    threshold = F.lit([model.thresholds[kind] for kind in PII_KINDS])[kind_index]

    # The explode blocks predicate pushdown of the filter below, which would score every row twice.
    scored = candidates.withColumn("probability", F.explode(F.array(probability)))
    eligible = scored.filter(F.col("certain") | (F.col("probability") >= threshold))
    span = F.struct(
        "start", kind_index.alias("order"), "end", "kind", "certain", "probability"
    )
    rank_key = F.struct(
        "probability", F.col("end") - F.col("start"), -kind_index, -F.col("start")
    )
    best_spans = eligible.groupBy("row", "cluster").agg(
        F.max_by(span, rank_key).alias("span")
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_list("span")), lambda s: s.dropFields("order")
    )
    return best_spans.groupBy("row").agg(sorted_spans.alias("spans"))


def _extract_candidates_batch(texts: pa.Array) -> list:
    return [[_extract_candidates_with_context(text) for text in as_strings(texts)]]


def _extract_candidates_with_context(text: str) -> list[tuple]:
    """Extract candidate spans and assign cluster ids, adding context to the uncertain ones.

    Overlapping uncertain candidates share a cluster; each certain span gets its own.
    """
    candidates = find_candidates(text)
    certain_positions = {
        pos
        for start, end, _, certain in candidates
        if certain
        for pos in range(start, end)
    }
    rows, cluster_id, cluster_end = [], 0, 0
    for start, end, kind, certain in candidates:
        if certain:
            cluster_id += 1
            rows.append((start, end, kind, True, cluster_id, None, None, None, None))
        elif certain_positions.isdisjoint(range(start, end)):
            cluster_id = cluster_id + (start >= cluster_end)
            cluster_end = max(cluster_end, end)
            value = text[start:end]
            context = (
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[end : end + CONTEXT_CHARS],
            )
            feature_inputs = value, *context, checks_out(kind, value)
            rows.append((start, end, kind, False, cluster_id, *feature_inputs))
    return rows
