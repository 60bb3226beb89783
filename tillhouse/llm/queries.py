"""Queries that run each operator with its production settings and return a flat report.

The `source` directory contains `documents` (doc_id, text, lang, source), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `labels` (doc_id, quality, toxic), each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.expressions import url_path
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.jaccard_join import find_similar_groups
from tillhouse.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.pii.detection import find_personal_data, fit_span_model
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.url_filter import Rule, classify_urls

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Maps license phrases to labels. Matches are reported regardless of context.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of those marked `certain`."""
    model = fit_span_model(generate_synthetic_examples(spark))
    detections = find_personal_data(read_table(spark, source, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of words sampled per document for a mix the same size as the corpus."""
    plan = plan_mix(read_table(spark, source, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics and whether it is typical of its language and source."""
    scored = evaluate_quality(read_table(spark, source, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is bad if that
    document is labelled low quality or toxic. Pages without a trailing id are unlabelled.
    """
    pages, labels = (read_table(spark, source, name) for name in ("pages", "labels"))
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(/|\.html?)?$", 1
    ).try_cast("long")
    bad_flags = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS bad")
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(
        bad_flags, "doc_id"
    )
    return classify_urls(pages, labelled_urls, URL_RULES)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    groups = find_similar_groups(read_table(spark, source, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove near duplicates of earlier lines and report the number removed per document."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, keep_emptied=True, count_as="n_removed")


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Report the licenses each document mentions and the positions of `LICENSE_PHRASES` matches."""
    scanned = scan_licenses(
        read_table(spark, source, "documents"), phrases=LICENSE_PHRASES
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's predicted language and whether it is in the holdout set."""
    documents = read_table(spark, source, "documents")
    predictions = identify_language(documents, fit_corpus_language_model(documents))
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def fit_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language ID model on the corpus's labels, holding out a third for evaluation."""
    return fit_language_model(documents.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
