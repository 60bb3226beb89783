"""Test source mixing against hand-computed targets and a sort-based reference sample."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, sort_rows, table
from tests.support import LARGE_DATA_CONF
from tillhouse.functions.draws import DRAW_KEY, uniform
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.session import settings

SCHEMA = "doc_id long, text string, source string"


def make_corpus():
    """Build sources of 60,000, 100, 1,000, 8,900 and 0 words, in code point order, null last."""
    rng, rows = Random(2), []
    for source, remaining_words in {
        "B": 60_000,
        "a": 100,
        "é": 1_000,
        "😀": 8_900,
    }.items():
        while remaining_words:
            size = min(remaining_words, rng.choice([1, 5, 20, 60]))
            rows.append((len(rows), "word\t" * size, source))
            remaining_words -= size
    return rows + [(len(rows), None, None), (len(rows) + 1, " ", "a")]


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(table(spark, make_corpus(), SCHEMA), (1, 2, 3))


def test_redistributes_excess_from_capped_sources_by_weight(plan):
    actual = {row.source: (row.source_size, row.target) for row in plan.collect()}
    assert actual == {
        "B": (60_000, 40_000),
        "a": (100, 300),
        "é": (1_000, 3_000),
        "😀": (8_900, 26_700),
        None: (0, 0),
    }


def test_samples_lowest_pareto_ranks_with_total_closest_to_target(plan):
    draws = plan.withColumn(DRAW_KEY, F.xxhash64("doc_id", "text_hash"))
    odds = F.log1p(5 * F.col("size"))
    rank = uniform(0, "mix") / (1 - uniform(0, "mix")) / odds
    rows = draws.filter("source = 'B'").orderBy(rank).collect()
    totals = list(accumulate((row.size for row in rows), initial=0))
    n_sampled = min(range(len(totals)), key=lambda n: (abs(totals[n] - 40_000), -n))
    assert [row.copies for row in rows] == [1] * n_sampled + [0] * (
        len(rows) - n_sampled
    )
    assert {row.copies for row in group_by_source(plan)["a"]} == {3, 0}


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    with settings(spark, LARGE_DATA_CONF):
        rerun_plan = plan_mix(
            table(spark, make_corpus()[::-1], SCHEMA).repartition(5), (1, 2, 3)
        )
    assert collect_by_id(rerun_plan) == collect_by_id(plan)


def test_includes_full_epochs_and_samples_remainder_by_preference(spark):
    rows = [(n, "one two", "named") for n in range(4_000)] + [
        (-1, "word " * 100_000, "unnamed")
    ]
    odds = F.when(F.col("doc_id") % 2 == 0, 9).otherwise(1)
    actual = group_by_source(
        plan_mix(table(spark, rows, SCHEMA), {"named": 1}, 1 / 9, preference=odds)
    )
    assert [(row.size, row.taken) for row in actual["unnamed"]] == [(100_000, 0)]
    counts = Counter((row.doc_id % 2, row.copies) for row in actual["named"])
    assert counts[0, 2] + counts[1, 2] == counts[0, 1] + counts[1, 1] == 2_000
    assert counts[0, 2] == pytest.approx(1_500, abs=70)


def test_upsamples_rows_with_null_and_duplicate_values_as_planned(spark):
    eligible_rows = [(1, "a", None), (1, "a", None), (None, "b", None)]
    documents = table(
        spark, [*eligible_rows, (1, "a", "left out"), (2, None, None)], SCHEMA
    )
    mixed_df = apply_mix(documents, plan_mix(documents, {None: 1.0}, share=5))
    assert mixed_df.columns == documents.columns
    assert sort_rows(row[:3] for row in mixed_df.collect()) == sort_rows(
        eligible_rows * 3
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    documents = table(spark, [], SCHEMA)
    assert apply_mix(documents, plan_mix(documents, (1, 2, 3))).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents, (1, -1))
