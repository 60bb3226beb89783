"""Gradient-boosted trees for binary classification, trained on a sample and scored as a Spark column.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index. Such trees resist overfitting, and each one is a single array lookup in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 32


class Tree(NamedTuple):
    # One (feature index, threshold) split per level. Values above the threshold set that level's bit.
    questions: tuple[tuple[int, float], ...]
    leaves: tuple[float, ...]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> list[Tree]:
    """Fit `count` trees by Newton boosting on the logistic loss, using histogram-based splits."""
    quantiles = np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1)
    bin_edges = [
        np.unique(np.quantile(np.unique(column), quantiles, method="lower"))
        for column in features.T
    ]
    binned = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)
    ]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probabilities = sigmoid(margins)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        leaf_indices, splits = np.zeros(len(labels), np.intp), []
        for level in range(depth):
            gains = np.array(
                [
                    _compute_split_gains(
                        leaf_indices * _NUM_BINS + bins, 2**level, derivatives, l2_reg
                    )
                    for bins in binned
                ]
            )
            feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
            split_bin = min(split_bin, len(bin_edges[feature]) - 1)
            splits.append((feature, float(bin_edges[feature][split_bin])))
            leaf_indices += (binned[feature] > split_bin) * 2**level
        gradient, hessian = (
            np.bincount(leaf_indices, derivative, 2**depth)
            for derivative in derivatives
        )
        leaf_values = (learning_rate * gradient / (hessian + l2_reg)).round(5)
        margins += leaf_values[leaf_indices]
        trees.append(Tree(tuple(splits), tuple(leaf_values.tolist())))
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's log-odds for each row of a feature matrix."""
    margins = np.zeros(len(features))
    for splits, leaf_values in trees:
        bits = (
            (features[:, feature] > threshold) * 2**level
            for level, (feature, threshold) in enumerate(splits)
        )
        margins += np.array(leaf_values)[sum(bits)]
    return margins


def margin_column(trees: Sequence[Tree], features: Column) -> Column:
    """Return the log-odds for a feature array column, embedding the trees as one plan literal."""

    def tree_to_sql(tree: Tree) -> str:
        split_literals = (
            f"({feature}, {threshold}D, {2**level})"
            for level, (feature, threshold) in enumerate(tree.questions)
        )
        leaf_literals = (f"{leaf}D" for leaf in tree.leaves)
        return (
            f"(array({', '.join(split_literals)}), array({', '.join(leaf_literals)}))"
        )

    def apply_split(leaf_index: Column, split: Column) -> Column:
        is_above = features[split["at"]] > split["cut"]
        return leaf_index + F.when(is_above, split["bit"]).otherwise(0)

    def add_tree_score(margin: Column, tree: Column) -> Column:
        return (
            margin
            + tree["leaves"][F.aggregate(tree["questions"], F.lit(0), apply_split)]
        )

    tree_schema = "questions: array<struct<at: int, cut: double, bit: int>>, leaves: array<double>"
    ensemble = F.expr(f"array({', '.join(map(tree_to_sql, trees))})").cast(
        f"array<struct<{tree_schema}>>"
    )
    return F.aggregate(ensemble, F.lit(0.0), add_tree_score)


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_split_gains(
    histogram_indices: np.ndarray,
    num_leaves: int,
    derivatives: Sequence[np.ndarray],
    l2_reg: float,
) -> np.ndarray:
    """Return the gain from splitting all leaves after each bin of a single feature."""
    histograms = (
        np.bincount(histogram_indices, derivative, num_leaves * _NUM_BINS).reshape(
            num_leaves, _NUM_BINS
        )
        for derivative in derivatives
    )
    gradient, hessian = (histogram.cumsum(axis=1) for histogram in histograms)
    right_gain = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + l2_reg
    )
    return (gradient**2 / (hessian + l2_reg) + right_gain).sum(axis=0)
