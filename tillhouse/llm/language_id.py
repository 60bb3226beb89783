"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu et al., 2016): the number of character
n-grams of length one to four that two texts share, normalized so that self-similarity is 1. The
Nyström method restricts the solution to a few landmark texts, and each language is fitted
one-vs-rest. Because the kernel is an inner product of presence vectors, the landmarks and their
coefficients reduce to a single weight matrix, and a batch of texts is scored with one matrix
multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import text_hash, drop_rejected
from tillhouse.llm.workers import BATCH_BYTES, as_strings, map_column, map_slices
from tillhouse.sources.staging import staging

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# N-grams are hashed to 2**16 slots.
_SLOT_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Texts per matrix multiplication (8 MB of presence vectors).
_MATMUL_BATCH_SIZE = 32
# A language's minimum fit score is half the 1st percentile of its training texts' fit scores.
_FIT_SHARE, _FIT_QUANTILE = 0.5, 0.01
_PREDICTION_SCHEMA = "lang_pred string, score double, fits boolean"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # One row per n-gram slot and one column per language.
    weights: np.ndarray
    # The median L2 norm of the training texts' presence vectors.
    usual_length: float = 1.0
    # Per-language `_compute_fit_scores` threshold. A lower score indicates an unseen language.
    least_fits: tuple[float, ...] = ()


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 2_000,
    landmarks: int = 256,
    ridge: float = 0.5,
) -> LanguageModel:
    """Train a model on `labelled` (text, lang), using up to `per_language` full texts per language.

    Sampling is by text hash, so it is deterministic and free of duplicates. Up to `landmarks`
    sampled texts, split evenly across languages, span the solution; the number of languages must
    not exceed `landmarks`. Rows with no label or no letters are skipped. If no rows remain, the
    model has no languages. The sample is also used to calibrate each language's minimum fit score.
    """
    spark = labelled.sparkSession
    valid_df = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    distinct_counts = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(distinct_counts.limit(landmarks + 1).collect())
    if len(counts) > landmarks:
        raise ValueError(
            f"{landmarks} landmarks are too few for the languages in the table"
        )
    if not counts:
        return LanguageModel((), np.zeros((2**_SLOT_BITS, 0), np.float32))
    languages = tuple(sorted(counts))

    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    hashed_df = valid_df.select(
        label.alias("label"), "text", F.xxhash64("text").alias("draw")
    )
    rates = F.lit(
        [2 * per_language / max(counts[language], 1) for language in languages]
    )
    uniform_hash = F.shiftrightunsigned("draw", 11) / 2.0**53
    with staging(spark) as stage:
        sample = stage(
            _sample_per_language(
                hashed_df.filter(uniform_hash < rates[F.col("label")]), per_language
            )
        )
        landmark_df = _sample_per_language(sample, landmarks // len(languages))
        packed = map_column(
            landmark_df, "text", _pack_presence, "bits binary"
        ).collect()
        bits = np.array([np.frombuffer(row.bits, np.uint8) for row in sorted(packed)])

        broadcast_bits = spark.sparkContext.broadcast(bits)
        batch_fn = partial(_normal_equations, broadcast_bits, len(languages))
        partial_sums = map_slices(
            sample, "text", batch_fn, "row int, sums array<double>", BATCH_BYTES
        )
        cells = partial_sums.select("row", F.posexplode("sums")).groupBy("row", "pos")
        cells = cells.agg(F.sum("col").alias("total")).toArrow()
        broadcast_bits.unpersist()

        n_landmarks = len(bits)
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        sums[cells["row"].to_numpy(), cells["pos"].to_numpy()] = cells[
            "total"
        ].to_numpy()
        slots, vectors = _landmark_vectors(bits)
        penalty = ridge * (vectors @ vectors.T) + 1e-4 * np.eye(n_landmarks)
        coefficients = np.linalg.solve(
            sums[:, :n_landmarks] + penalty, sums[:, n_landmarks:]
        )
        weights = np.zeros((2**_SLOT_BITS, len(languages)), np.float32)
        weights[slots] = vectors.T @ coefficients.astype(np.float32)
        return _calibrate_model(LanguageModel(languages, weights), sample)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of `documents` (doc_id, text).

    Returns `doc_id`, `text_hash`, `lang_pred` and `score`.

    The prediction depends only on the text, which is never truncated. `score` is the predicted
    language's share of all positive regression outputs; ties go to the first language in code
    point order. Texts that are null or have no letters get `und` with score 0, as do all texts if
    the model has no languages. Null and duplicate ids are passed through, and empty input gives an
    empty result. Extra columns are ignored.
    """
    return _predict_languages(documents, model).drop("fits")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with a score of at least `min_score`.

    All columns are preserved, and `languages` defaults to all of the model's languages. The model
    predicts a language even when none fits, so a text is also dropped if its top regression output
    is far below those of that language's training texts.
    """
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = is_allowed & F.col("fits") & (F.col("score") >= min_score)
    return drop_rejected(
        documents, _predict_languages(documents, model).filter(~is_accepted)
    )


def _predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select("doc_id", text_hash(), "text")
    return map_column(
        texts, "text", partial(_predict_batch, broadcast_model), _PREDICTION_SCHEMA
    )


def _calibrate_model(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Calibrate each language's minimum fit score on the correctly classified texts in `sample`."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    schema = "winner long, output float, length float"
    scored = map_column(
        sample, "text", partial(_compute_top_outputs, broadcast_model), schema
    ).toArrow()
    broadcast_model.unpersist()
    columns = "label", "winner", "output", "length"
    labels, predictions, outputs, norms = (
        scored[column].to_numpy() for column in columns
    )
    median_norm = float(np.median(norms))
    fit_scores = _compute_fit_scores(outputs, norms, median_norm)
    correct_scores = (
        fit_scores[(labels == predictions) & (labels == label)]
        for label in range(len(model.languages))
    )
    thresholds = (
        _FIT_SHARE * np.quantile(scores, _FIT_QUANTILE) if len(scores) else 0
        for scores in correct_scores
    )
    return replace(
        model, usual_length=median_norm, least_fits=tuple(map(float, thresholds))
    )


def _compute_fit_scores(
    outputs: np.ndarray, norms: np.ndarray, median_norm: float
) -> np.ndarray:
    """Normalize regression outputs by L2 norm, with a correction for short texts.

    The normalized output of a short text scales roughly with the square root of its norm.
    """
    return outputs / norms / np.sqrt(np.minimum(norms / median_norm, 1))


def _sample_per_language(df: DataFrame, n_buckets: int) -> DataFrame:
    """Bucket each language's texts by hash and keep the text with the lowest hash per bucket."""
    buckets = df.groupBy("label", F.pmod("draw", n_buckets))
    sample = buckets.agg(
        F.min("draw").alias("draw"), F.min_by("text", "draw").alias("text")
    )
    return sample.select("label", "draw", "text")


def _ngram_presence_matrices(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per batch of texts, marking the n-gram slots present in each text."""
    for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
        batch = texts[start : start + _MATMUL_BATCH_SIZE]
        presence = np.zeros((len(batch), 2**_SLOT_BITS), bool)
        for row, text in zip(presence, batch):
            code_points = np.frombuffer(
                f" {text.lower()} ".encode("utf-32-le"), np.uint32
            )
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for offset in range(_MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                row[(hashes >> np.uint32(32 - _SLOT_BITS)).astype(np.intp)] = True
        yield presence


def _l2_norms(presence: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each presence vector as a column vector."""
    return np.sqrt(np.array([[np.count_nonzero(row)] for row in presence], np.float32))


def _pack_presence(texts: pa.Array) -> list:
    matrices = _ngram_presence_matrices(as_strings(texts))
    return [[np.packbits(row).tobytes() for presence in matrices for row in presence]]


def _landmark_vectors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots present in any landmark and the landmarks' unit vectors over those slots."""
    presence = np.unpackbits(bits, axis=1).view(bool)
    slots = np.flatnonzero(presence.any(axis=0))
    return slots, presence[:, slots] / _l2_norms(presence)


def _normal_equations(bits: Broadcast, languages: int, batch: pa.RecordBatch) -> list:
    """Compute [K'K | K'Y], where K is the text-landmark kernel matrix and Y the one-hot labels."""
    slots, vectors = _landmark_vectors(bits.value)
    matrices = _ngram_presence_matrices(as_strings(batch["text"]))
    kernel = np.vstack(
        [
            (presence[:, slots] / _l2_norms(presence)) @ vectors.T
            for presence in matrices
        ]
    )
    kernel = kernel.astype(np.float64)
    sums = kernel.T @ np.hstack([kernel, np.eye(languages)[batch["label"].to_numpy()]])
    return [np.arange(len(sums)), list(sums)]


def _compute_regression_outputs(
    model: LanguageModel, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regression outputs and L2 norm for each text's presence vector."""
    parts = [
        (presence.astype(np.float32) @ model.weights, _l2_norms(presence))
        for presence in _ngram_presence_matrices(texts)
    ]
    outputs, norms = map(np.vstack, zip(*parts))
    return outputs, norms[:, 0]


def _compute_top_outputs(shared: Broadcast, texts: pa.Array) -> list:
    outputs, norms = _compute_regression_outputs(shared.value, as_strings(texts))
    return [outputs.argmax(axis=1), outputs.max(axis=1), norms]


def _predict_batch(shared: Broadcast, texts: pa.Array) -> list:
    model: LanguageModel = shared.value
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [False] * len(texts)]
    strings = as_strings(texts)
    outputs, norms = _compute_regression_outputs(model, strings)
    thresholds = (
        np.array(model.least_fits)[outputs.argmax(axis=1)] if model.least_fits else 0
    )
    meets_threshold = (
        _compute_fit_scores(outputs.max(axis=1), norms, model.usual_length)
        >= thresholds
    )
    positive = np.maximum(outputs, 0, dtype=np.float64)
    scores = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-30)
    predictions = np.array(model.languages, object)[outputs.argmax(axis=1)]
    has_letter = [any(map(str.isalpha, text)) for text in strings]
    predictions = np.where(has_letter, predictions, UNDETERMINED)
    return [predictions, np.where(has_letter, scores.round(4), 0), meets_threshold]
