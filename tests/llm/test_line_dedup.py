"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import re
from functools import reduce
from math import ceil
from operator import xor
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    create_documents_df,
    generate_words,
    split_on_whitespace,
    table,
)
from tests.support import LARGE_DATA_CONF, get_query_plan
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from tillhouse.session import settings, create_small_df
from tillhouse.sources.staging import ParquetStager, staging


def brute_force_repeated_lines(texts, percent):
    seen_sets, results = [], []
    for text in texts:
        lines, unique_lines = (text or "").split("\n"), []
        for line in lines:
            words = set(split_on_whitespace(line.lower()))
            if not any(
                100 * len(words & seen) >= percent * len(words | seen)
                for seen in seen_sets
            ):
                unique_lines.append(line)
            seen_sets += [words] if words else []
        results.append(
            (text and "\n".join(unique_lines), len(lines) - len(unique_lines))
        )
    return results


def make_near_duplicate_texts():
    rng = Random(3)
    long_line = generate_words("long", 20_000)
    lines = [
        apply_random_edits(generate_words("hot", 45), seed, rng.randrange(8))
        for seed in range(150)
    ]
    lines += [
        apply_random_edits(generate_words(n // 4, 2 + n // 4), n, rng.randrange(2))
        for n in range(240)
    ]
    lines += [
        generate_words(seed, rng.randrange(1, 30), vocabulary=14) for seed in range(200)
    ]
    lines += [generate_words("chain", 60)[start : start + 19] for start in range(30)]
    lines += [
        long_line,
        apply_random_edits(long_line, 1, 400),
        ["École", "x"],
        ["X\tÉCOLE\r"],
        [],
        [],
        [" "],
        [" "],
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 4])) for i in range(0, len(lines), 4)
    ]
    return texts + texts[:2] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "percent, changes",
    [(90, {}), (75, {}), (60, LARGE_DATA_CONF)],
    ids=["90", "75", "60"],
)
def test_drops_exactly_the_near_duplicates_of_earlier_lines(spark, percent, changes):
    texts = make_near_duplicate_texts()
    with settings(spark, changes):
        documents = create_documents_df(spark, texts)
        actual = collect_by_id(
            drop_repeated_lines(documents, percent, 10, keep_emptied=True, count_as="n")
        )
    assert [
        (actual[n].text, actual[n].n) for n in range(len(texts))
    ] == brute_force_repeated_lines(texts, percent)


def test_drops_emptied_documents_and_handles_edge_case_rows(spark):
    unchanged = [(1, "a\nb"), (1, "a\nb"), (None, "a\na"), (4, None), (5, "\n")]
    documents = table(
        spark, [*unchanged, (2, "b\n \na"), (3, "a\n\nc"), (6, "d"), (6, "D")]
    )
    deduped_df = drop_repeated_lines(documents, slot_bits=4)
    assert deduped_df.columns == documents.columns
    actual = [
        (row.doc_id, row.text and row.text.lower()) for row in deduped_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        [*unchanged, (3, "\nc"), (6, "d")], key=repr
    )


@pytest.mark.parametrize("percent, extra", [(90, 6), (75, 20)])
def test_avoids_quadratic_comparisons_for_large_clusters(
    spark, monkeypatch, percent, extra
):
    texts = [
        " ".join([*generate_words("crowd", 60), f"end{seed}"]) for seed in range(600)
    ]
    # The first line shares the cluster's rare words, but is too long to meet the threshold.
    texts[0] += " " + " ".join(generate_words("longer", extra))
    pair_counts = []
    original_verify = line_dedup._verify

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", spy_verify)
    assert (
        find_repeated_lines(
            create_documents_df(spark, texts), percent, slot_bits=12
        ).count()
        == len(texts) - 2
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_frequency_table_is_not_copied_into_each_row(spark):
    with staging(spark) as stager:
        word_sets = stager(
            line_dedup._extract_line_word_sets(create_documents_df(spark, ["a b"]))
        )
        plan = get_query_plan(
            line_dedup._compute_signatures(
                word_sets,
                90,
                line_dedup._compute_frequency_levels(word_sets, 4, stager),
                4,
            )
        )
    assert "Subquery" in plan and " AS levels#" not in plan


def test_prefix_join_reuses_one_shuffle_for_both_sides(spark, monkeypatch):
    plans, original_write = [], ParquetStager.__call__

    def spy_write(stager, df):
        plans.append(get_query_plan(df))
        return original_write(stager, df)

    monkeypatch.setattr(ParquetStager, "__call__", spy_write)
    # Disable AQE because adaptive plans only show exchange reuse after execution.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            find_repeated_lines(
                create_documents_df(spark, ["a b c d", "a b c d e"]), slot_bits=4
            ).count()
            == 1
        )
    join_plans = [plan for plan in plans if "bit_count" in plan]
    assert {
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) for plan in join_plans
    } == {1}


def test_each_word_flips_one_signature_bit(spark):
    rng = Random(5)
    word_sets = [
        [rng.randrange(-(2**63), 2**63) for _ in range(size)] for size in (1, 2, 9, 700)
    ]
    word_sets.append([-(2**63), -(2**62), -1, 0, 2**62 - 1, 2**62, 2**63 - 1])
    lines_df = create_small_df(
        spark, enumerate([[], *word_sets]), "doc_id long, words array<long>"
    )
    actual = collect_by_id(line_dedup._with_bitmap_signature(lines_df))

    def get_signature(n):
        return sum(
            actual[n][name] % 2**64 << 64 * i
            for i, name in enumerate(line_dedup._BITMAP_COLUMNS)
        )

    for n, words in enumerate(word_sets, start=1):
        bits = (1 << 64 * ((word + 2**63) >> 62) + word % 64 for word in words)
        assert get_signature(n) ^ get_signature(0) == reduce(xor, bits)


def test_salting_hot_tokens_preserves_all_matches(spark, monkeypatch):
    texts = make_near_duplicate_texts()
    salted_counts = []
    original_postings = line_dedup._postings

    def spy_postings(*args):
        postings_df = original_postings(*args)
        salted_counts.append(postings_df.filter("key != token").count())
        return postings_df

    monkeypatch.setattr(line_dedup, "_HOT_LINES", 1)
    monkeypatch.setattr(line_dedup, "_postings", spy_postings)
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        documents = create_documents_df(spark, texts)
        actual = collect_by_id(
            drop_repeated_lines(documents, 75, 10, keep_emptied=True, count_as="n")
        )
    assert sum(salted_counts) > 0
    assert [
        (actual[n].text, actual[n].n) for n in range(len(texts))
    ] == brute_force_repeated_lines(texts, 75)


def test_token_hash_collisions_do_not_affect_results(spark, monkeypatch):
    texts = make_near_duplicate_texts()
    monkeypatch.setattr(line_dedup, "_HASH_BITS", 6)
    actual = collect_by_id(
        drop_repeated_lines(
            create_documents_df(spark, texts), 75, 10, True, count_as="n"
        )
    )
    assert [
        (actual[n].text, actual[n].n) for n in range(len(texts))
    ] == brute_force_repeated_lines(texts, 75)


def test_encodes_each_word_as_four_byte_token(spark):
    rng, levels = Random(7), [0, 9, 2, 63]
    sizes = 1, 7, 8, 9, 95, 96, 97, 300
    word_sets = [
        [rng.randrange(-(2**63), 2**63) for _ in range(size)] for size in sizes
    ]
    schema = "doc_id long, text_hash long, line_no int, words array<long>"
    lines_df = create_small_df(
        spark, [(n, 0, 0, words) for n, words in enumerate(word_sets)], schema
    )
    levels_df = create_small_df(spark, [[levels]], "levels array<byte>")
    # At a 1% threshold, the prefix covers all but about 1% of the word set.
    signatures_df = line_dedup._compute_signatures(lines_df, 1, levels_df, 2)
    assert dict(signatures_df.dtypes)["prefix"] == "array<int>"
    actual = collect_by_id(signatures_df)
    for n, words in enumerate(word_sets):
        tokens = sorted(levels[word % 4] << 25 | word % 2**64 >> 39 for word in words)
        assert actual[n].prefix == tokens[: len(words) - ceil(len(words) / 100) + 2]


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_bitmap_filter_distinguishes_adjacent_line_ids(spark, changes):
    line_ids = [*range(200), 2**33, 2**33 + 63, 2**34]
    marked_ids = [0, 31, 32, 63, 63, 64, 199, 2**33 + 63]
    lines_df, marked_df = (
        create_small_df(spark, zip(ids), "line long") for ids in (line_ids, marked_ids)
    )
    with settings(spark, changes), staging(spark) as stager:
        for keep in True, False:
            actual = sorted(
                line_dedup._filter_by_line_ids(
                    lines_df, marked_df, stager, keep
                ).collect()
            )
            assert actual == [
                (line,) for line in line_ids if (line in marked_ids) == keep
            ]


def test_empty_input_returns_empty_output(spark):
    assert drop_repeated_lines(table(spark, []), slot_bits=4).isEmpty()
