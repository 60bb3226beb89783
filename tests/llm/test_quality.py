"""Tests for text statistics, robust covariance and quality filtering, using synthetic data."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    split_on_whitespace,
    table,
)
from tests.support import LARGE_DATA_CONF
from tillhouse.llm.quality import evaluate_quality, compute_text_statistics
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tillhouse.session import settings, create_small_df
from tillhouse.sources.staging import staging

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_text_statistics(text):
    text, words = text or "", split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
    }


def article(seed, letters=5, joint=" "):
    rng = Random(seed)
    word_lengths = (
        rng.randint(letters - 3, letters + 3) for _ in range(rng.randint(60, 200))
    )
    return joint.join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=length)) for length in word_lengths
    )


def test_statistics_match_reference_on_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \nx\n \nx\r\n<B>#&|\n",
    ]
    texts += [" ".join(generate_words(seed, 30, vocabulary=3)) for seed in range(20)]
    texts += ["\n".join(generate_words("long", 60_000, vocabulary=40))]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    actual = collect_by_id(compute_text_statistics(table(spark, rows, SCHEMA)))
    for doc_id, text in enumerate(texts):
        expected = reference_text_statistics(text)
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_mcd_is_robust_to_20_percent_outliers(spark):
    covariance = np.array([[4, 1.5, -1], [1.5, 1, 0], [-1, 0, 2]])
    rng = np.random.default_rng(1)
    points = rng.multivariate_normal([1, 2, 3], covariance, 4_000)
    rows = [(1, point) for point in points.tolist()] + [(3, [5.0, 5.0, 5.0])] * 9
    rows += [
        (2, point)
        for point in np.vstack([points, rng.normal(25, 1, (1_000, 3))]).tolist()
    ]
    points_df = create_small_df(spark, rows, "scope long, point array<double>")
    with staging(spark) as stage:
        estimates_df = fit_mcd(stage(points_df), [0.01] * 3, 0.75, stage)
        outliers_df = points_df.join(estimates_df, "scope").filter(
            squared_distance(3) > 40
        )
        assert dict(outliers_df.groupBy("scope").count().collect()) == {2: 1_000}
        estimates = collect_by_id(estimates_df, "scope")

    whitening = np.zeros((3, 3))
    whitening[np.tril_indices(3)] = estimates[1].whitening
    estimated_covariance = np.linalg.inv(whitening.T @ whitening)
    assert np.allclose(estimated_covariance, covariance, atol=0.45)
    assert estimates[1].log_det == pytest.approx(
        np.linalg.slogdet(estimated_covariance)[1]
    )
    assert np.allclose([estimates[1].centre, estimates[2].centre], [1, 2, 3], atol=0.2)
    assert estimates[3].centre == [5, 5, 5] and estimates[3].whitening[
        0
    ] == pytest.approx(100)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_quality_is_evaluated_per_language_and_source(spark, changes):
    clean = [(article(seed), "en", "web") for seed in range(150)]
    clean += [(article(seed, letters=12), None, None) for seed in range(70)]
    clean += [(article(seed, joint=" | "), "en", "tables") for seed in range(60)]
    clean += [(article(1, letters=12), None, "small"), (article(2), "en", "web")]
    outliers = [
        article(3, joint=" | "),
        article(4).upper(),
        article(5, 12),
        article(6, joint="$$ "),
    ]
    base_failures = [None, "", "word " * 49, "round and round " * 30]
    rows = [(1, *row) for row in clean] + [(2, text, "en", "web") for text in outliers]
    rows += [(None, text, "en", "web") for text in base_failures] + [
        (2, article(7), None, "small")
    ]

    with settings(spark, changes):
        results = evaluate_quality(table(spark, rows, SCHEMA)).collect()
    verdict_counts = Counter(
        (r.doc_id, r.base_failed, r.kept, r.distance is None) for r in results
    )
    assert verdict_counts == {
        (1, False, True, False): len(clean),
        (2, False, False, False): len(outliers) + 1,
        (None, True, False, True): len(base_failures),
    }


def test_rejects_mostly_duplicate_short_lines_but_allows_one_repeated_line(spark):
    def make_text_with_duplicate_lines(seed, line_count):
        words = article(seed).split()
        short_lines = Random(seed).choices(words[:5], k=line_count)
        return "\n".join([" ".join(words), article(seed + 1), *short_lines])

    texts = [article(seed) for seed in range(100)] + [
        f"see below\n{article(100)}\nsee below"
    ]
    rows = [
        (n, text, "en", "web")
        for n, text in enumerate([*texts, make_text_with_duplicate_lines(200, 20)])
    ]
    results = evaluate_quality(table(spark, rows, SCHEMA)).collect()
    assert [(row.doc_id, row.base_failed) for row in results if not row.kept] == [
        (101, False)
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_document_tables(spark, count):
    result_df = evaluate_quality(
        table(spark, [(1, article(1), "en", "web")] * count, SCHEMA)
    )
    assert [row.kept for row in result_df.collect()] == [True] * count
