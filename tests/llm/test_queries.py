"""Tests for the operators (with production settings) and the pipeline on the sample tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import INVALID_UTF8_SQL, collect_by_id, generate_words, table
from tests.support import assert_matches_sql, get_query_plan
from tillhouse.jobs import read_reference_sql
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.sources.staging import ParquetStager

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(generate_words("item", 30))


def write_corpus(spark, data_dir, rows):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.near_duplicates])
def test_exact_queries_match_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), sample, read_reference_sql(query))


@pytest.mark.parametrize(
    "query, name, in_jvm",
    [
        (queries.personal_data, "documents", False),
        (queries.license_labels, "documents", False),
        (queries.page_texts, "pages", False),
        (queries.source_mix, "documents", True),
        (queries.deduplicated_lines, "documents", True),
        (queries.url_verdicts, "pages", True),
    ],
)
def test_returns_one_result_per_input_row(
    spark, sample, monkeypatch, query, name, in_jvm
):
    plans, original_call = [], ParquetStager.__call__

    def record_plan_and_stage(stager, df):
        plans.append(get_query_plan(df))
        return original_call(stager, df)

    monkeypatch.setattr(ParquetStager, "__call__", record_plan_and_stage)
    result_df = query(spark, sample)
    input_df = queries.read_table(spark, sample, name)
    assert sorted(row[0] for row in result_df.collect()) == sorted(
        row[0] for row in input_df.collect()
    )
    assert in_jvm != bool(
        re.search(
            "Python|InArrow|InPandas", "".join([*plans, get_query_plan(result_df)])
        )
    )


def test_quality_verdicts_match_labels(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, sample)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert verdicts_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    documents_df = queries.read_table(spark, sample, "documents")
    held_out_df = (
        queries.languages(spark, sample).where("held_out").join(documents_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_deduplicates_short_and_long_near_duplicate_lines(spark, source):
    def build_text(lines, edit_interval=None):
        def maybe_edit_word(line, i):
            return (
                f"new{line[i]}" if edit_interval and i % edit_interval == 0 else line[i]
            )

        return "\n".join(
            " ".join(maybe_edit_word(line, i) for i in range(len(line)))
            for line in lines
        )

    short = [generate_words("short", 7)]
    long = [generate_words(n, 10 * n) for n in range(1, 8)]
    texts = [
        build_text(short),
        build_text(long),
        build_text(short, 7),
        build_text(long, 10),
        build_text(long, 3),
    ]
    write_corpus(
        spark, source, [(n, text, "xx", "web", 0) for n, text in enumerate(texts)]
    )
    results = collect_by_id(queries.deduplicated_lines(spark, source))
    assert [results[n].n_removed for n in range(len(texts))] == [0, 0, 1, len(long), 0]
    documents_df = queries.read_table(spark, source, "documents")
    assert set(
        collect_by_id(corpus_pipeline.deduplicate_lines(spark, documents_df, source))
    ) == {0, 1, 4}


def test_pipeline_applies_every_stage(spark, source):
    clean = {n: " ".join(generate_words(n, 100)) for n in range(10)}
    texts = clean | {
        10: "123 456",
        11: None,
        12: "",
        13: clean[0],
        14: f"{clean[1]}\nw1 w2 w3",
        # Same words with different line breaks; only shingle matching detects this duplicate.
        15: re.sub(r"((?:\S+ ){19}\S+) ", "\\1\n", clean[2]),
        16: f"w5 w6 {ITEM}",
        None: " ".join(generate_words("long", 20_000)),
    }
    rows = [
        (n, texts[n], "xx" if n else None, "a" if n is None else None, 0) for n in texts
    ]
    write_corpus(spark, source, rows + rows[3:4])
    mixed_df = corpus_pipeline.run(spark, source)
    assert mixed_df.dtypes == queries.read_table(spark, source, "documents").dtypes
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts == dict.fromkeys([*clean, 14], 3) | {None: 1}
    assert collect_by_id(mixed_df.distinct())[14][1:6] == (
        "w1 w2 w3",
        "xx",
        None,
        8,
        "extra",
    )


@pytest.mark.parametrize(
    "name, step", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_null_rows_in_isolation(spark, source, name, step):
    write_corpus(spark, source, [(None,) * 5, (1, None, None, None, None)])
    result_df = step(spark, queries.read_table(spark, source, "documents"), source)
    assert result_df.count() == (0 if name in ("language_id", "mixing") else 2)


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.personal_data, "spans", "email:8:22"),
        (queries.languages, "lang_pred", "xx"),
        (queries.page_texts, "text", "caf\ufffd \ufffd! a@mail.example MIT license"),
        (queries.license_labels, "labels", "mit"),
        (queries.quality_verdicts, "n_words", 5),
        (corpus_pipeline.run, "doc_id", 0),
    ],
)
def test_jobs_handle_invalid_utf8(spark, source, query, column, expected):
    invalid_utf8_df = spark.range(1).selectExpr("id", f"{INVALID_UTF8_SQL} AS text")
    tables = {
        "documents": [
            "id AS doc_id",
            "text",
            "'xx' AS lang",
            "'web' AS source",
            "0L AS n_chars",
        ],
        "pages": ["id AS page_id", "'http://a.test/' AS url", "text AS html"],
        "benchmark": ["id AS item_id", "concat('other ', text) AS text"],
    }
    for name, columns in tables.items():
        invalid_utf8_df.selectExpr(*columns).write.parquet(f"{source}/{name}.parquet")
    assert [row[column] for row in query(spark, source).collect()] == [expected]


def test_empty_corpus_returns_empty_mix(spark, source):
    write_corpus(spark, source, [])
    assert corpus_pipeline.run(spark, source).isEmpty()


def test_query_runs_from_cli(spark, source, target):
    write_corpus(spark, source, [(1, "MIT License", None, None, 11)])
    main(["license_labels", source, target])
    assert spark.read.parquet(target).first().labels == "mit"
