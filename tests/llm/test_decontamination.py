"""Test winnowing-based decontamination against a brute-force n-gram search."""

from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    sort_rows,
    create_documents_df,
    split_normalized_words,
    generate_words,
    table,
)
from tests.support import LARGE_DATA_CONF
from tillhouse.llm.decontamination import drop_contaminated, find_contamination, winnow
from tillhouse.session import settings

ITEM = generate_words("item", 40)
ITEMS = [
    (2, " ".join(ITEM)),
    (10, " ".join(ITEM[20:] + generate_words("more", 5))),
    (10, "Short, item!"),
    (11, "ha " * 20),
    (12, "solo"),
    (None, "nameless words"),
    (13, None),
    (14, "?!"),
    *((20 + n, " ".join(generate_words(n, n, vocabulary=2))) for n in range(5, 18)),
]


def benchmark(spark, items=ITEMS):
    return table(spark, items, "item_id long, text string")


def reference_contamination(text):
    words = split_normalized_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in ITEMS:
        item_words = split_normalized_words(item)
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hits.update(range(i, i + width))
                matched_ids.add(item_id)
    items = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hits),
        items,
        sorted(hits),
        bool(hits) and 20 * len(hits) >= len(words),
    )


def test_finds_all_benchmark_ngram_occurrences(spark):
    rng, texts = Random(5), []
    for seed in range(120):
        start = rng.randrange(28)
        padding = rng.choice([0, 3, 140])
        words = (
            generate_words(seed, padding) + ITEM[start : start + rng.randrange(11, 17)]
        )
        texts.append(
            rng.choice([" ", "_", ".\n"])
            .join(words + generate_words(-seed, padding))
            .upper()
        )
    texts += [" ".join(generate_words(seed, 60, vocabulary=2)) for seed in range(40)]
    texts += [
        " ".join(ITEM[:13] + generate_words("filler", count))
        for count in (247, 248, 50_000)
    ]
    texts += [
        "ha " * 12,
        "ha " * 50,
        "a short",
        "item b",
        "SHORT ITEM solo nameless words",
    ]
    texts += EDGE_CASE_TEXTS
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_by_id(
            find_contamination(create_documents_df(spark, texts), benchmark(spark))
        )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        hits = [pos for span in row.spans for pos in range(span.start, span.end)]
        assert (
            row.n_words,
            row.n_hit,
            row["items"],
            hits,
            row.contaminated,
        ) == reference_contamination(text)


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 8))
def test_winnow_selects_exactly_the_window_minima(hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    minima = {
        i
        for window in windows
        for i in window
        if hashes[i] == min(hashes[j] for j in window)
    }
    assert winnow(np.array(hashes, np.int64), window_size).tolist() == sorted(minima)


def test_ngrams_do_not_cross_document_boundaries(spark):
    documents = create_documents_df(
        spark, [" ".join(ITEM[:7]), " ".join(ITEM[7:14])]
    ).coalesce(1)
    result_df = find_contamination(
        documents.sortWithinPartitions("doc_id"), benchmark(spark)
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]


def test_evaluates_rows_with_null_or_duplicate_ids_independently(spark):
    expected = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    documents = table(
        spark, [*expected, (1, "solo"), (None, "solo"), (3, "solo"), (3, "solo")]
    )
    clean_df = drop_contaminated(documents, benchmark(spark))
    assert clean_df.columns == documents.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(table(spark, []), benchmark(spark)).isEmpty()
    (row,) = find_contamination(
        create_documents_df(spark, ["solo"]), benchmark(spark, [])
    ).collect()
    assert row[:6] == (0, 1, 0, [], [], False)
