"""Pure-Python reference implementations for checking lake jobs that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np

from tillhouse.plans.segments.features import NUMERIC_FEATURES

_DATE_FORMATS = (
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    r"(?P<month>\d\d)-(?P<day>\d\d)-(?P<year>\d\d)",
)


def parsed_date(text):
    for pattern in _DATE_FORMATS:
        if match := re.fullmatch(pattern, text or "", re.ASCII):
            year = int(match["year"]) + (2000 if len(match["year"]) == 2 else 0)
            try:
                return date(year, int(match["month"]), int(match["day"]))
            except ValueError:
                return None
    return None


def move_to_2025(day):
    if day is None:
        return None
    return (
        date(2025, 2, 28) if (day.month, day.day) == (2, 29) else day.replace(year=2025)
    )


def dated(raw_row):
    """Return the row with `txn_date` parsed and missing values normalized to None."""
    row = raw_row | {"txn_date": parsed_date(raw_row["txn_date"])}
    return {name: None if _is_missing(value) else value for name, value in row.items()}


def customers(transactions):
    """Return each customer's features and first order from denormalized gold rows."""
    orders_by_customer = defaultdict(list)
    for order in transactions:
        orders_by_customer[order["customer_id"]].append(order)
    return [
        _aggregate_customer_orders(orders) for orders in orders_by_customer.values()
    ]


def encode_income_levels(rows):
    counts = Counter(
        customer["income"] for customer in rows if customer["income"] is not None
    )
    ranked = sorted(counts, key=lambda income: (-counts[income], income))
    return {income: index for index, income in enumerate(ranked)}


def points(customer_rows, training_rows=None):
    """Return the seven scaled features by customer id, skipping customers with null features."""
    training_rows = customer_rows if training_rows is None else training_rows
    incomes = encode_income_levels(training_rows)

    def assemble_vectors(rows):
        encoded = [
            c | {"income_encoded": incomes.get(c["income"], len(incomes))} for c in rows
        ]
        features = {
            c["customer_id"]: [c[name] for name in NUMERIC_FEATURES] for c in encoded
        }
        return {
            key: np.array(row, float)
            for key, row in features.items()
            if None not in row
        }

    stddevs = np.std(list(assemble_vectors(training_rows).values()), axis=0, ddof=1)
    stddevs[stddevs == 0] = math.inf
    return {
        key: vector / stddevs for key, vector in assemble_vectors(customer_rows).items()
    }


def compute_centroids(vectors, labels):
    return {
        label: vectors[labels == label].mean(axis=0) for label in sorted(set(labels))
    }


def nearest(vectors, centroids):
    """Return the label of each point's nearest centroid and the squared distance to it."""
    distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids.values()]
    )
    return np.array(list(centroids))[distances.argmin(axis=0)], distances.min(axis=0)


def within_cluster_sum_of_squares(vectors, labels):
    centroids = compute_centroids(vectors, labels)
    return sum(
        ((point - centroids[label]) ** 2).sum() for point, label in zip(vectors, labels)
    )


def silhouette_scores(vectors, labels):
    """Compute each point's silhouette score from all pairwise squared Euclidean distances."""
    scores = []
    for point, cluster in zip(vectors, labels):
        distances = ((vectors - point) ** 2).sum(axis=1)
        n_peers = (labels == cluster).sum() - 1
        intra_dist = distances[labels == cluster].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == label].mean() for label in set(labels) - {cluster}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if n_peers else 0.0
        )
    return np.array(scores)


def _is_missing(value):
    is_nan = isinstance(value, float) and math.isnan(value)
    return is_nan or value in ("", "NA", "N/A", "NaN", "null")


def _aggregate_customer_orders(orders):
    def finite_values(name):
        return [
            o[name] for o in orders if o[name] is not None and math.isfinite(o[name])
        ]

    def total(name):
        return sum(finite_values(name)) if finite_values(name) else None

    def mean(name):
        return total(name) / len(finite_values(name)) if finite_values(name) else None

    first_order = min(
        orders, key=lambda order: (order["order_date"] or date.max, order["order_id"])
    )
    return {
        "customer_id": first_order["customer_id"],
        "total_amount_spent": total("order_total_amount"),
        "total_transactions": len(orders),
        "average_spend_per_transaction": mean("order_amount"),
        "total_quantity_purchased": total("order_total_purchases"),
        "average_rating": mean("ratings"),
        "customer_age": first_order["age"],
        "income": first_order["income"],
        "first_order": first_order,
    }
