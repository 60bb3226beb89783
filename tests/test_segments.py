"""Tests for customer clustering against reference implementations of features and distances."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests import by_hand
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    column,
    read_table,
    records,
    write_table,
)
from tillhouse.operators import clustering
from tillhouse.operators.clustering import (
    run_lloyd_iterations,
    refine_until_converged,
    assign_clusters,
)
from tillhouse.plans.segments.clusters import (
    SEGMENT_PROFILES,
    customer_segmentation,
    sales_by_learned_segment,
    segment_count_sweep,
    segment_new_customers,
    segment_profiles,
    segment_separation,
    segments_from_business_labels,
)
from tillhouse.plans.segments.features import (
    FEATURE_COLUMNS,
    NUMERIC_FEATURES,
    customer_features,
    encode_incomes,
    build_income_index,
    scaled_customer_features,
)
from tillhouse.plans.segments.model import SEGMENT_MODEL
from tillhouse.session import settings, create_small_df
from tillhouse.sources.lake import Lake
from tillhouse.tables import GOLD_TRANSACTIONS


def reference_customers(lake_root):
    return by_hand.customers(read_table(lake_root, GOLD_TRANSACTIONS))


def labelled(points, rows):
    """Return aligned arrays of the feature vectors in `points` and their labels from `rows`."""
    predictions = {row["customer_id"]: row["prediction"] for row in rows}
    return np.array(list(points.values())), np.array(
        [predictions[key] for key in points]
    )


def nearest_centroid_agreement(features, labels, centroids):
    return (by_hand.nearest(features, centroids)[0] == labels).mean()


def make_single_order_customers(scale_factors, first_id=0, **overrides):
    """Build one order per customer, deriving spend, units and age from each scale factor."""
    return [
        {
            "order_id": customer_id,
            "customer_id": customer_id,
            "order_total_amount": 1000.0 * scale,
            "order_total_purchases": 3 * scale,
            "age": 20 + 10 * scale,
            **overrides,
        }
        for customer_id, scale in enumerate(scale_factors, start=first_id)
    ]


@pytest.fixture(scope="module")
def segmented(spark, sample, tmp_path_factory):
    """Segment the sample customers and return the rows and the lake they were written to."""
    lake = Lake(spark, tmp_path_factory.mktemp("segments"))
    return records(customer_segmentation(spark, sample, lake.root)), lake


def test_customers_are_assigned_to_nearest_centroid(sample, segmented):
    features, labels = labelled(
        by_hand.points(reference_customers(sample)), segmented[0]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (
        nearest_centroid_agreement(
            features, labels, by_hand.compute_centroids(features, labels)
        )
        >= 0.95
    )


def test_segmentation_keeps_all_customers_and_clusters_only_complete_rows(spark, odd):
    with settings(spark, LARGE_DATA_CONF):
        actual = records(customer_segmentation(spark, odd))
    customers = reference_customers(odd)
    points = by_hand.points(customers)
    income_index = by_hand.encode_income_levels(customers)
    assert {
        row["customer_id"] for row in actual if row.pop("prediction") is not None
    } == set(points)
    expected = [
        {name: customer[name] for name in FEATURE_COLUMNS}
        | {"income_encoded": income_index.get(customer["income"], len(income_index))}
        for customer in customers
    ]
    assert len(points) < len(customers)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("kinds", [[1], [1, 1, 2], [1] * 200 + [2, 3, 4]], ids=len)
def test_up_to_four_distinct_points_form_separate_clusters(spark, source, kinds):
    write_table(source, GOLD_TRANSACTIONS, make_single_order_customers(kinds))
    sizes = dict(
        segment_profiles(spark, source).select("prediction", "customers").collect()
    )
    assert sorted(sizes) == list(range(len(set(kinds))))
    assert sorted(sizes.values()) == sorted(Counter(kinds).values())


def test_profiles_match_stored_cluster_sizes_and_means(spark, sample, segmented):
    rows, lake = segmented
    expected = []
    for cluster in range(4):
        members = [row for row in rows if row["prediction"] == cluster]
        means = {
            f"avg_{name}": float(np.mean([m[name] for m in members]))
            for name in NUMERIC_FEATURES
        }
        expected.append({"prediction": cluster, "customers": len(members), **means})
    assert_same_rows(records(lake.read(SEGMENT_PROFILES)), expected)
    assert_same_rows(records(segment_profiles(spark, sample)), expected)


def test_segment_sales_aggregate_orders_by_cluster_and_category(
    spark, sample, segmented
):
    cluster_by_customer = {
        row["customer_id"]: row["prediction"] for row in segmented[0]
    }
    order_counts, unit_totals = Counter(), Counter()
    for order in read_table(sample, GOLD_TRANSACTIONS):
        group = cluster_by_customer[order["customer_id"]], order["product_category"]
        order_counts[group] += 1
        unit_totals[group] += order["order_total_purchases"] or 0
    actual = {
        (row["prediction"], row["product_category"]): (
            row["order_count"],
            row["total_units"] or 0,
        )
        for row in records(sales_by_learned_segment(spark, sample))
    }
    assert actual == {
        group: (order_counts[group], unit_totals[group]) for group in order_counts
    }


def test_silhouette_scores_match_pairwise_reference(spark, sample, segmented):
    features, labels = labelled(
        by_hand.points(reference_customers(sample)), segmented[0]
    )
    scores = by_hand.silhouette_scores(features, labels)
    expected = [
        {
            "prediction": cluster,
            "customers": int((labels == cluster).sum()),
            "silhouette": float(scores[labels == cluster].mean()),
            "borderline_customers": int((scores[labels == cluster] < 0).sum()),
        }
        for cluster in range(4)
    ]
    assert_same_rows(records(segment_separation(spark, sample)), expected)


def test_k_sweep_reports_sizes_and_costs_of_converged_clusters(spark, sample):
    features = np.array(list(by_hand.points(reference_customers(sample)).values()))
    actual = records(segment_count_sweep(spark, sample))
    assert Counter(row["k"] for row in actual) == {k: k for k in range(2, 9)}
    for k in range(2, 9):
        clusters = {row["prediction"]: row for row in actual if row["k"] == k}
        labels, costs = by_hand.nearest(
            features, {n: clusters[n]["centre"] for n in range(k)}
        )
        for cluster_id, cluster in clusters.items():
            assert cluster["customers"] == (labels == cluster_id).sum() > 0
            assert cluster["cost"] == pytest.approx(
                costs[labels == cluster_id].sum(), abs=1e-6
            )
        assert (
            by_hand.within_cluster_sum_of_squares(features, labels)
            >= 0.98 * costs.sum()
        )


def test_k_sweep_stops_at_distinct_point_count(spark, source):
    write_table(
        source, GOLD_TRANSACTIONS, make_single_order_customers([1] * 30 + [2, 3])
    )
    sizes = (
        segment_count_sweep(spark, source, most=4).select("k", "customers").collect()
    )
    assert sorted(size for k, size in sizes if k == 3) == [1, 1, 30]
    assert {k for k, _ in sizes} == {2, 3}


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_business_segment_refinement_matches_lloyds_algorithm(spark, request, tables):
    lake_root = request.getfixturevalue(tables)
    customers = reference_customers(lake_root)
    points = by_hand.points(customers)
    segments = {
        c["customer_id"]: c["first_order"]["customer_segment"] for c in customers
    }
    initial_labels = [
        {"Regular": 0, "Premium": 1, "New": 2}.get(segments[key], 3) for key in points
    ]

    features, labels = np.array(list(points.values())), np.array(initial_labels)
    for iterations in range(1, 21):
        prev_labels, labels = (
            labels,
            by_hand.nearest(features, by_hand.compute_centroids(features, labels))[0],
        )
        if (prev_labels == labels).all():
            break
    actual = {
        row[0]: row[1:]
        for row in segments_from_business_labels(spark, lake_root).collect()
    }
    assert actual == {
        key: (*pair, iterations) for key, *pair in zip(points, initial_labels, labels)
    }


def test_new_customers_are_scored_by_model_fitted_on_established_customers(
    spark, sample
):
    customers = reference_customers(sample)
    first_order_dates = {
        c["customer_id"]: c["first_order"]["order_date"] or date.min for c in customers
    }
    is_new = {
        key: order_date >= date(2025, 1, 1)
        for key, order_date in first_order_dates.items()
    }
    points = by_hand.points(
        customers, [c for c in customers if not is_new[c["customer_id"]]]
    )
    actual = records(segment_new_customers(spark, sample))
    assert {row["customer_id"]: row["is_new"] for row in actual} == {
        k: is_new[k] for k in points
    }

    features, labels = labelled(points, actual)
    is_established = np.array([not is_new[key] for key in points])
    centroids = by_hand.compute_centroids(
        features[is_established], labels[is_established]
    )
    assert set(centroids) == {0, 1, 2, 3} and not is_established.all()
    assert nearest_centroid_agreement(features, labels, centroids) >= 0.95


def test_saved_model_assigns_unseen_customers_to_matching_clusters(
    spark, source, target
):
    write_table(
        source, GOLD_TRANSACTIONS, make_single_order_customers([1, 2, 3, 4] * 5)
    )
    segment_new_customers(spark, source, target)
    model_paths = Lake(spark, target).paths(SEGMENT_MODEL)

    new_customers = make_single_order_customers(
        [1, 2, 3, 4], 100, order_date=date(2025, 6, 1), income="Unheard of"
    )
    write_table(
        source,
        GOLD_TRANSACTIONS,
        new_customers + make_single_order_customers([50], 203),
    )
    actual = records(segment_new_customers(spark, source, target))
    assert len(actual) == 25 and len({row["prediction"] for row in actual}) == 4
    assert len({(row["customer_id"] % 4, row["prediction"]) for row in actual}) == 4
    assert Lake(spark, target).paths(SEGMENT_MODEL) == model_paths


def test_predictions_are_null_without_established_customers(spark, source):
    write_table(
        source,
        GOLD_TRANSACTIONS,
        make_single_order_customers([1, 2], order_date=date(2025, 1, 1)),
    )
    predictions_df = segment_new_customers(spark, source)
    assert sorted(predictions_df.collect()) == [(0, True, None), (1, True, None)]


def test_high_cardinality_income_encoding_matches_with_and_without_broadcast(spark):
    rows = [(i, f"band {i % 300}" if i % 9 else None) for i in range(700)]
    customers_df = create_small_df(spark, rows, "customer_id bigint, income string")
    income_index = by_hand.encode_income_levels(records(customers_df))
    expected = [(*row, income_index.get(row[1], len(income_index))) for row in rows]
    for conf in ({}, LARGE_DATA_CONF):
        with settings(spark, conf):
            encoded_df = encode_incomes(customers_df, build_income_index(customers_df))
            assert sorted(encoded_df.collect()) == expected


def test_feature_varying_only_by_rounding_error_is_treated_as_constant(spark, source):
    customers = make_single_order_customers(
        [i % 7 for i in range(200)], order_amount=19.99
    )
    orders = [row for i, row in enumerate(customers) for _ in range(1 + i % 12)]
    write_table(
        source,
        GOLD_TRANSACTIONS,
        [row | {"order_id": n} for n, row in enumerate(orders)],
    )
    assert (
        len(
            set(
                column(
                    customer_features(spark, source), "average_spend_per_transaction"
                )
            )
        )
        > 1
    )

    assert set(column(scaled_customer_features(spark, source), "scaled_price")) == {0}
    assert set(column(customer_segmentation(spark, source), "prediction")) == {
        0,
        1,
        2,
        3,
    }
    assert Counter(column(segment_count_sweep(spark, source), "k")) == {
        k: k for k in range(2, 9)
    }


def test_non_converging_centroids_raise(spark, monkeypatch):
    points_df = create_small_df(spark, [[0.0], [1.0], [9.0]], "x double")
    monkeypatch.setattr(clustering, "_means", lambda _: {0: [0.0], 1: [9.0]})
    with pytest.raises(ArithmeticError, match="settled"):
        refine_until_converged(points_df, ["x"], {0: [0.0], 1: [9.0]}, 2)


def test_equidistant_point_is_assigned_to_lowest_cluster_id(spark):
    point_df = create_small_df(spark, [[0.0]], "x double")
    assert assign_clusters(
        point_df, ["x"], {3: [-1.0], 1: [1.0]}, "cluster"
    ).collect() == [(0.0, 1)]


def test_empty_cluster_is_reseeded_by_refinement_but_not_by_lloyd_iterations(spark):
    points_df = create_small_df(
        spark, [(0.0, 0), (1.0, 1), (9.0, 1), (10.0, 2)], "x double, start int"
    )
    _, clusters = refine_until_converged(
        points_df, ["x"], {0: [0.0], 1: [500.0], 2: [10.0]}, 3
    )
    assert sorted(cluster.size for cluster in clusters.values()) == [1, 1, 2]
    assert run_lloyd_iterations(points_df, ["x"], "start") == ({0: [0.5], 2: [9.5]}, 2)
