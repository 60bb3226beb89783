"""Tests for the generic operators, using skewed data where one key holds a third of the rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    column,
    get_query_plan,
    records,
)
from tillhouse.functions.draws import DRAW_KEY, random_bits
from tillhouse.operators.cleaning import first_per_key, nulls_last_sort_keys
from tillhouse.operators.columns import rename_columns, require_columns
from tillhouse.operators.distribution import Distribution
from tillhouse.operators.joins import (
    get_broadcast_threshold,
    find_skewed_keys,
    join_dimensions,
)
from tillhouse.operators.merging import unseen, upsert
from tillhouse.operators.profiling import profile_column_sets, select_fingerprints
from tillhouse.operators.ranking import first_n_by_key, number_rows, rank_top_n
from tillhouse.operators.sampling import (
    IS_SAMPLED,
    append_sample,
    find_nth_lowest_key,
    numbered_sample,
)
from tillhouse.session import settings, create_small_df

FACT_ROW_COUNT = 24_000


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the keys are 7, a sixth are null, and some are unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1100 END"
    return spark.range(FACT_ROW_COUNT).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(spark):
    return spark.range(1000).selectExpr("id AS key", "'label ' || id AS label")


def create_keyed_df(spark, row_count, num_partitions=4):
    return spark.range(row_count, numPartitions=num_partitions).withColumn(
        DRAW_KEY, F.col("id")
    )


def draw(df, population, size, seed):
    return append_sample(df, F.lit(True), population, size, seed).filter(IS_SAMPLED)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shuffle_join_balances_partitions_and_matches_plain_join(
    spark, facts, dimension, how
):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_dimensions(facts, how, key=dimension).withColumn(
            "task", F.spark_partition_id()
        )
        actual = records(joined_df)
    rows_per_task = Counter(row.pop("task") for row in actual)
    assert max(rows_per_task.values()) < 1.5 * len(actual) / 8
    assert_same_rows(actual, records(facts.join(dimension, "key", how)))


def test_shuffle_join_spreads_duplicate_rows_across_partitions(spark, dimension):
    duplicates_df = spark.range(FACT_ROW_COUNT, numPartitions=64).selectExpr(
        "if(id < 0, 0, 7L) AS key"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_dimensions(duplicates_df, key=dimension).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(column(joined_df, "task"))
    assert (
        rows_per_task.total() == FACT_ROW_COUNT
        and max(rows_per_task.values()) < FACT_ROW_COUNT / 3
    )


def test_shuffle_join_partitioning_is_deterministic_after_shuffle_loss(
    spark, facts, dimension
):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_dimensions(facts, key=dimension).withColumn(
            "task", F.spark_partition_id()
        )
        first_run = sorted(joined_df.collect())
        map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
        map_output_tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        assert sorted(joined_df.collect()) == first_run


def test_join_broadcasts_only_dimensions_measured_below_threshold(spark, dimension):
    fact_df = spark.range(1000).toDF("key")
    large_dim_df = dimension.withColumn("label", F.repeat("label", 100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin LeftOuter" in get_query_plan(
            join_dimensions(fact_df, "left", key=dimension)
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            join_dimensions(fact_df, "left", key=large_dim_df)
        )


def test_find_skewed_keys_returns_only_high_frequency_keys(facts):
    assert set(column(find_skewed_keys(facts, "key"), "key")) == {7, None}


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("123", 123), ("10MB", 10 * 1024**2)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_first_per_key_keeps_whole_row_regardless_of_input_order(spark):
    rows = [
        (1, None, "a"),
        (1, 5, "c"),
        (1, 5, None),
        (1, 9, "a"),
        (None, 2, "x"),
        (None, 1, "y"),
    ]
    expected = [
        {"key": 1, "day": 5, "note": None},
        {"key": None, "day": 1, "note": "y"},
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_small_df(spark, input_rows, "key int, day int, note string")
        assert_same_rows(
            records(first_per_key(df, "key", nulls_last_sort_keys("day"))), expected
        )


def test_row_numbers_are_ordered_and_consecutive_across_partitions(spark, facts):
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = number_rows(facts, [F.desc("id")], "number", start=100)
        actual = records(numbered_df.withColumn("task", F.spark_partition_id()))
    assert all(row["number"] == 100 + FACT_ROW_COUNT - 1 - row["id"] for row in actual)
    assert len(actual) == FACT_ROW_COUNT and len({row["task"] for row in actual}) == 8


@pytest.mark.parametrize("count, expected", [(0, []), (2, [3, 5]), (9, [3, 5, 8])])
def test_first_n_by_key_returns_lowest_keys(spark, count, expected):
    df = create_small_df(spark, [[8], [3], [5]], "key int")
    assert column(first_n_by_key(df, "key", count), "key") == expected


def test_rank_top_n_breaks_ties_by_label_and_sorts_nulls_last(spark):
    rows = [("b", 5), (None, 5), ("a", 5), ("z", None), ("c", 9)]
    ranked_df = rank_top_n(
        create_small_df(spark, rows, "label string, units int"), "label", "units", 4
    )
    assert [tuple(row) for row in ranked_df.collect()] == [
        (1, "c", 9),
        (2, "a", 5),
        (3, "b", 5),
        (4, None, 5),
    ]


@pytest.mark.parametrize(
    "population, size", [(1, 1), (3, 0), (3, 500), (500, 2), (20_000, 28_000)]
)
def test_sample_has_exact_requested_size(spark, population, size):
    assert draw(create_keyed_df(spark, population), population, size, 1).count() == size


def test_sample_frequencies_follow_poisson_distribution(spark):
    draws_per_id = Counter(
        column(draw(create_keyed_df(spark, 10_000), 10_000, 14_000, 1), "id")
    )
    histogram = Counter(draws_per_id[row_id] for row_id in range(10_000))
    for count in range(6):
        expected = 10_000 * math.exp(-1.4) * 1.4**count / math.factorial(count)
        assert histogram[count] == pytest.approx(expected, abs=4 * math.sqrt(expected))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def get_sampled_ids(seed, num_partitions):
        sample_df = draw(create_keyed_df(spark, 200, num_partitions), 200, 280, seed)
        return sorted(column(sample_df, "id"))

    numbered_df = numbered_sample(
        create_keyed_df(spark, 200), 200, 280, 1, "number", start=5
    )
    assert sorted(column(numbered_df, "number")) == list(range(5, 285))
    assert (
        sorted(column(numbered_df, "id"))
        == get_sampled_ids(1, 1)
        == get_sampled_ids(1, 7)
        != get_sampled_ids(2, 7)
    )


def test_sampling_empty_table_raises(spark):
    with pytest.raises(ValueError, match="empty"):
        draw(create_keyed_df(spark, 0), 0, 1, 1)


def test_histogram_search_finds_exact_nth_lowest_key(spark):
    df = create_keyed_df(spark, 9_000).withColumn(DRAW_KEY, random_bits(1, "test"))
    keys = sorted(column(df, DRAW_KEY))
    for n in (1, 4_321, 9_000):
        assert find_nth_lowest_key(df, n, sortable_rows=2) == keys[n - 1]
        assert (
            find_nth_lowest_key(df, n, sortable_rows=2, likely_from=keys[8_000])
            == keys[n - 1]
        )
    with pytest.raises(ValueError, match="too few"):
        find_nth_lowest_key(df, 9_001)


def test_upsert_updates_inserts_and_matches_null_keys(spark):
    existing_df = create_small_df(
        spark, [(1, "old"), (2, "old"), (None, "old")], "key int, note string"
    )
    updates_df = create_small_df(
        spark, [(2, None), (3, "new"), (None, "new")], "key int, note string"
    )
    merged = upsert(existing_df, updates_df, "key").collect()
    assert len(merged) == 4 and dict(merged) == {
        1: "old",
        2: None,
        3: "new",
        None: "new",
    }
    assert column(
        unseen(updates_df.dropna(subset="key"), existing_df, ["key"]), "key"
    ) == [3]


def test_distinct_fingerprints_match_distinct_rows(spark):
    string_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("x", None),
        (None, "x"),
        ("", "x"),
        (None, None),
    ]
    doubles = [0.0, -0.0, math.nan, -math.nan, None]
    rows = [(*pair, value) for pair in string_pairs for value in doubles]
    df = create_small_df(spark, rows, "a string, b string, c double")
    assert (
        select_fingerprints(df).distinct().count()
        == df.distinct().count()
        == 3 * len(string_pairs)
    )


def test_profile_counts_rows_by_null_pattern_per_column_set(spark):
    df = create_small_df(
        spark, [(1, None), (1, None), (2, None), (1, None)], "a int, b int"
    )
    profile_df = profile_column_sets(df, {"both": ["a", "b"], "first": ["a"]})
    actual = profile_df.select(
        "table_name", "null_columns", "row_count", "distinct_rows"
    ).collect()
    assert sorted(actual) == [
        ("both", [], 0, 0),
        ("both", ["b"], 4, 2),
        ("first", [], 4, 2),
    ]


def test_rename_columns_is_idempotent_and_validates_names(spark):
    df = create_small_df(spark, [], "`Product ID` int, name string")
    renamed_df = rename_columns(df, {"product id": "product_id"})
    assert rename_columns(renamed_df, {"product id": "product_id"}).columns == [
        "product_id",
        "name",
    ]
    for invalid_mapping in ({"absent": "other"}, {"product id": "name"}):
        with pytest.raises(ValueError, match="either"):
            rename_columns(df, invalid_mapping)
    with pytest.raises(ValueError, match="absent"):
        require_columns(df, ["NAME", "absent"])


def test_constant_column_has_one_bin_and_empty_density(spark):
    distribution = Distribution.of(
        create_small_df(spark, [[2.5], [2.5], [None]], "units double"), "units"
    )
    assert distribution.histogram(30).collect() == [(0, 2.5, 2.5, 2)]
    assert (
        distribution.density(200).isEmpty()
        and distribution.approximate_density(200).isEmpty()
    )
