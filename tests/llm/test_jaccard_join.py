"""Test the shingle-based Jaccard join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    apply_random_edits,
    sort_rows,
    create_documents_df,
    generate_words,
    split_on_whitespace,
    table,
)
from tests.support import LARGE_DATA_CONF
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tillhouse.session import settings


def shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_similar_pairs(shingle_sets, percent):
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        union = len(left_set) + len(right_set) - overlap
        if overlap and 100 * overlap >= percent * union:
            yield left_id, right_id, overlap / union


def make_near_duplicate_texts():
    """Generate near-duplicates around the threshold, a chain, nested texts and shared passages."""
    rng = Random(7)
    passage = generate_words("passage", 90)
    long_doc = generate_words("long", 30_000)
    texts = [
        apply_random_edits(generate_words("hot", 120), seed, rng.randrange(12))
        for seed in range(150)
    ]
    texts += [
        apply_random_edits(generate_words(seed // 5, 15 + seed), seed, rng.randrange(5))
        for seed in range(100)
    ]
    texts += [
        generate_words("chain", 400)[start : start + 104] for start in range(0, 280, 14)
    ]
    texts += [generate_words("nested", 4 + count) for count in (29, 30, 40, 54)]
    texts += [
        passage + generate_words(f"own{seed}", rng.randrange(8, 70))
        for seed in range(40)
    ]
    texts += [
        long_doc,
        apply_random_edits(long_doc, 1, 300),
        ["again"] * 9,
        ["AGAIN"] * 5,
        ["again"] * 4,
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 88, fragments=3)], ids=str
)
def test_groups_are_connected_components_of_similarity_graph(spark, similarity):
    texts = make_near_duplicate_texts()
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in enumerate(texts)
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in brute_force_similar_pairs(
        shingle_sets, similarity.percent
    ):
        merged = groups[left_id] | groups[right_id]
        groups |= dict.fromkeys(merged, merged)

    with settings(spark, LARGE_DATA_CONF if similarity.width == 2 else {}):
        actual = collect_by_id(
            find_similar_groups(create_documents_df(spark, texts), similarity)
        )
    assert {doc_id: row[1:5] for doc_id, row in actual.items()} == {
        doc_id: (
            len(shingle_sets[doc_id]),
            min(group),
            len(group),
            doc_id == min(group),
        )
        for doc_id, group in groups.items()
    }


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    canonical_ids = {}
    expected_membership = [
        (doc_id, canonical_ids.setdefault(frozenset(shingles(text, 5)), doc_id))
        for doc_id, text in enumerate(texts)
        if split_on_whitespace(text)
    ]
    pairs, membership = find_similar_pairs(create_documents_df(spark, texts))
    shingle_sets = {
        doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()
    }
    assert sorted(pairs.collect()) == sorted(
        brute_force_similar_pairs(shingle_sets, 75)
    )
    assert sorted(membership.collect()) == expected_membership


def test_avoids_quadratic_comparisons_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    texts = [[*generate_words("crowd", 100), f"end{seed}"] for seed in range(400)]
    texts += [
        generate_words("passage", 30) + generate_words(seed, 90) for seed in range(50)
    ]
    pair_counts = []
    original_links = jaccard_join._JaccardSelfJoin.links

    def spy_links(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardSelfJoin, "links", spy_links)
    groups = find_similar_groups(create_documents_df(spark, map(" ".join, texts)))
    assert groups.filter("is_first").count() == 51 and sum(pair_counts) < 3 * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    expected = [(5, "a b"), (5, "c"), (None, "d"), (8, None), (8, None), (9, "")]
    duplicates = [(5, "a b"), (None, "A  B"), (6, "a b"), (None, "d")]
    documents = table(spark, expected + duplicates)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(table(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
