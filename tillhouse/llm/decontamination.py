"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

A passage of n words contains n - k + 1 word k-grams, and its fingerprint is their minimum hash.
Each document keeps the minimum hash of every sliding window of that many k-grams, or about one
fingerprint per five words. A document containing a passage therefore always has its fingerprint.
Documents and passages are joined on fingerprint, and each candidate match is verified word by word
against the full passage. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import evaluate_once
from tillhouse.llm.rows import with_join_hint, text_hash, drop_rejected
from tillhouse.llm.word_hashes import ALPHANUMERIC_TRANSLATION, hash_ngrams, hash_words
from tillhouse.llm.workers import map_column, map_slices
from tillhouse.session import materialize
from tillhouse.sources.staging import staging

# Size of the Bloom filter of benchmark fingerprints, fixed regardless of how many there are.
# Only document fingerprints that pass the filter enter the join.
_BLOOM_FILTER_BYTES = 2**23

_WINDOWS_SCHEMA = (
    "item string, length int, fingerprint long, offset int, words array<long>"
)
_FINGERPRINTS_TYPE = "array<struct<length: int, fingerprint: long, position: long, context: array<long>>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_pct: int = 5
) -> DataFrame:
    """Compute each row's overlap in `documents` (doc_id, text) with `benchmark` (item_id, text).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Each item is split into sliding windows of `window` words; a shorter item forms a single window.
    A document word is matched if it falls within an occurrence of a window.

    Returns `doc_id`, `n_words`, `n_hit`, `items` (matched item IDs, sorted as strings), `spans`
    (zero-based ranges of matched words, as `start` and exclusive `end`), `contaminated` (at least
    one word and at least `min_pct` percent of all words matched) and `text_hash`.

    Null text has no words in either table. Every document row produces one result row, even if its
    ID is null or duplicated. Items sharing an ID are listed once, and items with a null ID match
    words but are not listed. An empty benchmark matches nothing, and empty `documents` returns no
    rows. Texts are never truncated, and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with staging(documents.sparkSession) as stage:
        items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
        windows = map_slices(
            items, "text", partial(_extract_windows, window), _WINDOWS_SCHEMA
        )
        windows, lengths = stage.measuring(windows.distinct(), F.collect_set("length"))

        bloom_filter = documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(windows)
        )
        fingerprinted = map_column(
            documents.select("doc_id", text_hash(), "text"),
            "text",
            partial(_fingerprint_texts, sorted(lengths) or [window], bloom_filter),
            f"n_words long, marks {_FINGERPRINTS_TYPE}",
        )
        fingerprinted = stage(
            fingerprinted.withColumn("row", F.monotonically_increasing_id())
        )
        bloom_filter.unpersist()

        matches = stage(
            _find_occurrences(fingerprinted.select("row", F.inline("marks")), windows)
        )
        n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
        return materialize(
            fingerprinted.join(with_join_hint(matches), "row", "left").select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("items", F.array()).alias("items"),
                F.coalesce("spans", F.array()).alias("spans"),
                ((n_hit > 0) & (100 * n_hit >= min_pct * F.col("n_words"))).alias(
                    "contaminated"
                ),
                "text_hash",
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_pct: int = 5
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    contamination = find_contamination(documents, benchmark, window, min_pct)
    return drop_rejected(documents, contamination.filter("contaminated"))


def _find_occurrences(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Join on fingerprint, verify candidates against the full window, and aggregate per row."""
    max_offset = F.size("context") - F.col("length")
    doc_words = F.slice("context", max_offset - F.col("offset") + 1, F.col("length"))
    matches = candidates.join(
        with_join_hint(windows), ["length", "fingerprint"]
    ).filter(doc_words == F.col("words"))
    start = F.col("position") - F.col("offset")
    doc_matches = matches.groupBy("row").agg(
        F.collect_set(F.array(start, start + F.col("length") - 1)).alias("ranges"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    positions = F.flatten(
        F.transform("ranges", lambda bounds: F.sequence(bounds[0], bounds[1]))
    )
    doc_matches = doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(positions))
    )
    spans = evaluate_once(F.col("hit"), _to_consecutive_ranges).alias("spans")
    return doc_matches.select("row", F.size("hit").alias("n_hit"), "items", spans)


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into [start, end) ranges of consecutive values."""
    starts = F.filter(numbers, lambda x, i: ~F.get(numbers, i - 1).eqNullSafe(x - 1))
    ends = F.filter(numbers, lambda x, i: ~F.get(numbers, i + 1).eqNullSafe(x + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    bucket = F.pmod(F.shiftright("fingerprint", 6), _BLOOM_FILTER_BYTES // 8).alias(
        "cell"
    )
    bits = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    buckets = windows.groupBy(bucket).agg(bits).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_BYTES // 8, np.int64)
    bloom_filter[buckets["cell"].to_numpy()] = buckets["bits"].to_numpy()
    return bloom_filter


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return (sieve[(fingerprints >> 6) % len(sieve)] >> (fingerprints & 63)) & 1 == 1


def _winnowing_params(length: int) -> tuple[int, int]:
    """Return the k-gram size and the number of k-grams in a window of `length` words."""
    ngram_size = (length + 1) // 2
    return ngram_size, length - ngram_size + 1


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window, including all ties."""
    count = max(len(hashes) - window_size + 1, 0)
    minima = hashes[:count].copy()
    for offset in range(1, window_size):
        np.minimum(minima, hashes[offset : offset + count], out=minima)
    is_minimum = np.zeros(len(hashes), bool)
    for offset in range(window_size):
        is_minimum[offset : offset + count] |= hashes[offset : offset + count] == minima
    return np.flatnonzero(is_minimum)


def _extract_windows(window: int, batch: pa.RecordBatch) -> list:
    """Return every benchmark window with its fingerprint and the fingerprint's offset within it."""
    hashes, bounds = hash_words(batch["text"], ALPHANUMERIC_TRANSLATION)
    items = []
    lengths = []
    fingerprints = []
    offsets = []
    window_words = []
    for item, (start, end) in zip(batch["item"].to_pylist(), pairwise(bounds)):
        if start == end:
            continue
        words = hashes[start:end]
        length = min(window, end - start)
        ngram_size, num_ngrams = _winnowing_params(length)
        windows = sliding_window_view(
            hash_ngrams(words, ngram_size).view(np.int64), num_ngrams
        )
        items += [item] * len(windows)
        lengths += [length] * len(windows)
        fingerprints += windows.min(axis=1).tolist()
        offsets += windows.argmin(axis=1).tolist()
        window_words += list(sliding_window_view(words.view(np.int64), length))
    return [items, lengths, fingerprints, offsets, window_words]


def _fingerprint_texts(lengths: list[int], sieve: Broadcast, texts: pa.Array) -> list:
    """Return each text's word count and the fingerprints that pass the Bloom filter `sieve`."""
    words, bounds = hash_words(texts, ALPHANUMERIC_TRANSLATION)
    doc_indices, candidates = zip(
        *(
            _select_candidate_fingerprints(words, bounds, length, sieve.value)
            for length in lengths
        )
    )
    doc_indices = np.concatenate(doc_indices)
    offsets = np.append(0, np.cumsum(np.bincount(doc_indices, minlength=len(texts))))
    sorted_candidates = pa.concat_arrays(candidates).take(
        np.argsort(doc_indices, kind="stable")
    )
    return [np.diff(bounds), pa.ListArray.from_arrays(offsets, sorted_candidates)]


def _select_candidate_fingerprints(
    words: np.ndarray, bounds: np.ndarray, length: int, sieve: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the document indices and candidate fingerprints for one window length.

    A candidate's context holds every word that a window containing it could cover, zero-padded
    beyond the document boundaries.
    """
    ngram_size, num_ngrams = _winnowing_params(length)
    ngram_hashes = hash_ngrams(words, ngram_size).view(np.int64)
    positions = winnow(ngram_hashes, num_ngrams)
    positions = positions[_might_contain(sieve, ngram_hashes[positions])]
    doc_indices = np.searchsorted(bounds, positions, side="right") - 1
    indices = positions[:, None] + np.arange(1 - num_ngrams, length)
    in_bounds = (indices >= bounds[doc_indices, None]) & (
        indices < bounds[doc_indices + 1, None]
    )
    context = np.where(in_bounds, words.view(np.int64).take(indices, mode="clip"), 0)
    fields = {
        "length": np.full(len(positions), length, np.int32),
        "fingerprint": ngram_hashes[positions],
        "position": positions - bounds[doc_indices],
        "context": pa.ListArray.from_arrays(
            np.arange(len(positions) + 1) * indices.shape[1], context.ravel()
        ),
    }
    return doc_indices, pa.StructArray.from_arrays(list(fields.values()), list(fields))
