"""Quality filtering: reject documents that are statistical outliers for their language and source.

Instead of a fixed threshold per statistic, each document is scored by its Mahalanobis distance
from a robust estimate of its peer group's mean and covariance. The estimate resists outliers as
long as they make up less than a quarter of the group. Uses only DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import evaluate_once, split_words
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tillhouse.llm.rows import join_lookup, text_hash
from tillhouse.session import materialize
from tillhouse.sources.staging import ParquetStager, staging

# Minimum standard deviation for each feature, which is transformed to be roughly normal on prose.
# The floors absorb insignificant differences, such as a single "&" or one duplicate line.
_FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(1 - n_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.16,
}


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    support_fraction: float = 0.75,
    confidence: float = 0.999999,
    min_group_size: int = 60,
) -> DataFrame:
    """Compute statistics and a quality flag per row of `documents` (doc_id, text, lang, source).

    Returns the columns of `compute_text_statistics`, followed by `base_failed` (fewer than
    `min_words` words, or more than `max_repeated_percent` repeated words), `distance` and `kept`.
    A document is kept if it passes both base rules and lies within the `confidence` ellipsoid of
    its peer group's estimate.

    A peer group consists of all documents with the same language and source that pass the base
    rules. Groups smaller than `min_group_size` fall back to the language, then to the full corpus.

    Null is treated as a regular language or source value. Null or empty text fails the base rules,
    and rows that fail them have a null distance. Rows with null or duplicate ids each produce an
    output row and count towards their peer group. Empty input returns an empty result.
    Text is never truncated, and extra columns are ignored.
    """
    if not 0.5 <= support_fraction < 1 or not 0 < confidence < 1:
        raise ValueError(
            "support must be from 0.5 to below 1, and confidence between 0 and 1"
        )
    n_words = F.col("n_words")
    base_failed = n_words < max(min_words, 1)
    base_failed |= 100 * F.col("n_repeat_words") > max_repeated_percent * n_words
    features = F.when(
        ~base_failed, F.array([F.expr(expr) for expr in _FEATURE_STDDEV_FLOORS])
    )
    with staging(documents.sparkSession) as stage:
        stats = stage(
            compute_text_statistics(documents).withColumn("base_failed", base_failed)
        )
        scoped = stage(
            _with_scope(stats, min_group_size, stage).withColumn("point", features)
        )
        used_scopes = stage(scoped.filter("NOT base_failed").select("scope").distinct())
        points = scoped.select(
            F.explode(_scope_keys()).alias("scope"), "point"
        ).dropna()
        points = stage(join_lookup(points, used_scopes, "scope"))
        estimates = fit_mcd(
            points, list(_FEATURE_STDDEV_FLOORS.values()), support_fraction, stage
        )

        threshold = chi_square_quantile(confidence, len(_FEATURE_STDDEV_FLOORS)) ** 0.5
        distance = F.round(
            F.sqrt(squared_distance(len(_FEATURE_STDDEV_FLOORS))), 6
        ).alias("distance")
        scored = join_lookup(scoped, estimates, "scope", "left").select(
            *stats.columns, distance
        )
        return materialize(
            scored.withColumn("kept", (F.col("distance") <= threshold).eqNullSafe(True))
        )


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, `source` and these full-text counts (0 for null text):

    n_words         words, split on ASCII whitespace
    word_chars      code points in words
    n_symbols       occurrences of any of `#*$%&|<>`
    n_lines         non-blank lines, split on line feeds
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words in any word trigram that occurs more than once
    n_letters       Unicode letters and combining marks
    n_capitals      uppercase letters
    """
    text = F.coalesce("text", F.lit(""))

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def compute_word_stats(words: Column) -> Column:
        return F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_repeated_words(words),
        )

    def compute_line_stats(lines: Column) -> Column:
        return F.array(F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = F.concat(
        evaluate_once(split_words(text), compute_word_stats),
        evaluate_once(lines, compute_line_stats),
        F.array(
            count_chars("#*$%&|<>"),
            F.length(text) - count_chars(r"^\p{L}\p{M}"),
            count_chars(r"\p{Lu}"),
        ),
    )
    names = "n_words word_chars n_repeat_words n_lines n_dup_lines n_symbols n_letters n_capitals"
    counts_df = documents.select(
        "doc_id", text_hash(), "lang", "source", counts.alias("counts")
    )
    count_cols = {
        name: F.col("counts")[i].cast("long") for i, name in enumerate(names.split())
    }
    return counts_df.withColumns(count_cols).drop("counts")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by 64-bit hash to make duplicates adjacent."""

    def make_trigram(_: Column, start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("content"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(trigrams, i - 1)
            following = F.get(trigrams, i + 1)
            return (trigram["content"] == previous["content"]) | (
                trigram["content"] == following["content"]
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + 2))
        )
        return F.size(F.array_distinct(positions))

    placeholders = F.array_repeat(F.lit(0), F.size(words) - 2)
    return evaluate_once(
        F.sort_array(F.transform(placeholders, make_trigram)), count_covered_words
    )


def _scope_keys() -> Column:
    """Return hashed grouping keys at three levels: language and source, language, and corpus."""
    lang, source = ([F.isnull(name), name] for name in ("lang", "source"))
    grouping_sets = [*lang, *source], lang, []
    return F.array(
        [F.xxhash64(F.lit(level), *cols) for level, cols in enumerate(grouping_sets)]
    )


def _with_scope(
    stats: DataFrame, min_group_size: int, stage: ParquetStager
) -> DataFrame:
    """Add `scope`, the most specific of a document's `_scope_keys` with a large enough group."""
    peers = stats.filter("NOT base_failed").select(
        F.explode(_scope_keys()).alias("scope")
    )
    eligible_scopes = stage(
        peers.groupBy("scope").count().filter(F.col("count") >= min_group_size)
    )
    lang_source_key, lang_key, corpus_key = (_scope_keys()[level] for level in range(3))
    keyed = stats.withColumns({"narrow": lang_source_key, "wide": lang_key})
    keyed = join_lookup(
        keyed, eligible_scopes.toDF("narrow", "narrow_peers"), "narrow", "left"
    )
    keyed = join_lookup(
        keyed, eligible_scopes.toDF("wide", "wide_peers"), "wide", "left"
    )
    scope = F.when(F.isnotnull("narrow_peers"), lang_source_key).when(
        F.isnotnull("wide_peers"), lang_key
    )
    return keyed.select(*stats.columns, scope.otherwise(corpus_key).alias("scope"))
