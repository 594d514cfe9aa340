"""Gradient-boosted trees for binary classification, trained and scored with SQL expressions only.

Each tree level takes one Spark aggregation of gradients by node, feature and bin. Only that
histogram is collected to the driver. The trained model is a sum of CASE expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.columns import with_columns_once
from dayloom.sources import materialize

# Bins have a fixed width on a log scale, so no extra pass is needed to compute bin boundaries.
_BINS_PER_UNIT = 64
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A decision tree with heap-indexed nodes: the root is 1, and node n has children 2n, 2n + 1.

    Each split holds a feature index and the highest bin routed to the left child.
    """

    splits: dict[int, tuple[int, int]]
    leaves: dict[int, float]

    def sql(self, leaf_exprs: dict[int, str] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf's entry in `leaf_exprs`."""
        if node not in self.splits:
            return (
                f"{self.leaves[node]!r}D"
                if leaf_exprs is None
                else leaf_exprs.get(node, "NULL")
            )
        feature, threshold = self.splits[node]
        left = self.sql(leaf_exprs, 2 * node)
        right = self.sql(leaf_exprs, 2 * node + 1)
        return f"CASE WHEN _bin_{feature} <= {threshold} THEN {left} ELSE {right} END"


class BoostedTrees(NamedTuple):
    """A tree ensemble with its feature names and initial log-odds."""

    features: Sequence[str]
    base: float
    trees: list[Tree]

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as `output_col`."""
        bin_exprs = _build_bin_exprs(self.features)
        return (
            with_columns_once(rows, bin_exprs)
            .withColumn(output_col, F.expr(self.sql()))
            .drop(*bin_exprs)
        )

    def sql(self) -> str:
        """Build a SQL expression for the positive-class probability over binned features."""
        margin = " + ".join([f"{self.base!r}D", *(tree.sql() for tree in self.trees)])
        return f"1 / (1 + exp(-({margin})))"


def fit_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
    *,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
    min_gain: float = 1.0,
) -> BoostedTrees:
    """Minimize logistic loss with Newton boosting on rows whose boolean `label_col` is not null.

    Features must be finite numbers; nulls are treated as 0. Training stops early when no split
    reaches `min_gain`. Ties are broken by the first feature, then the lowest bin. Empty input
    produces a model that predicts 0.5.
    """
    bin_exprs = _build_bin_exprs(features)
    counts_df = materialize(
        with_columns_once(rows.filter(F.isnotnull(label_col)), bin_exprs)
        .groupBy(*bin_exprs)
        .agg(F.count("*").alias("total"), F.count_if(label_col).alias("yes")),
        "feature-cells",
    )
    total, positives = (
        count or 0 for count in counts_df.selectExpr("sum(total)", "sum(yes)").first()
    )
    model = BoostedTrees(
        features, math.log((positives + 1) / (total - positives + 1)), []
    )
    while len(model.trees) < trees:
        tree = _grow_tree(counts_df, model, depth, learning_rate, min_gain)
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _build_bin_exprs(features: Sequence[str]) -> dict[str, str]:
    return {
        f"_bin_{index}": f"nvl(int(signum(`{name}`) * {_BINS_PER_UNIT} * log1p(abs(`{name}`))), 0)"
        for index, name in enumerate(features)
    }


class _GradientStats(NamedTuple):
    """Gradient sum, Hessian sum, row count and positive count for a subset of the data."""

    gradient: float = 0.0
    curvature: float = 0.0
    total: int = 0
    yes: int = 0

    def plus(self, other: _GradientStats, sign: int = 1) -> _GradientStats:
        return _GradientStats(*(a + sign * b for a, b in zip(self, other, strict=True)))

    def step(self) -> float:
        return -self.gradient / (self.curvature + _L2_PENALTY)

    def gain(self) -> float:
        return -self.gradient * self.step() / 2


def _grow_tree(
    counts_df: DataFrame,
    model: BoostedTrees,
    depth: int,
    learning_rate: float,
    min_gain: float,
) -> Tree:
    tree, frontier = Tree({}, {1: 0.0}), [1]
    while frontier and frontier[0] < 2**depth:
        histograms = _compute_histograms(counts_df, model, tree, frontier)
        frontier = []
        for node, feature_histograms in histograms.items():
            gain, split, child_stats = max(
                _iter_splits(feature_histograms), key=lambda x: round(x[0], 6)
            )
            if gain >= min_gain and all(stats.total for stats in child_stats):
                tree.splits[node] = split
                for child, stats in enumerate(child_stats, 2 * node):
                    # Clip the Newton step: a rare class flattens the loss, so it would overshoot.
                    tree.leaves[child] = round(
                        learning_rate * max(-8.0, min(stats.step(), 8.0)), 9
                    )
                    if 0 < stats.yes < stats.total:
                        frontier.append(child)
    return tree


def _compute_histograms(
    counts_df: DataFrame, model: BoostedTrees, tree: Tree, nodes: list[int]
) -> dict:
    """Aggregate gradient statistics by node, feature and bin, with bins in ascending order."""
    prediction_exprs = {
        "node": tree.sql({node: str(node) for node in nodes}),
        "p": model.sql(),
    }
    bin_cols = ", ".join(_build_bin_exprs(model.features))
    agg_exprs = (
        "sum(total * p - yes)",
        "sum(total * p * (1 - p))",
        "sum(total)",
        "sum(yes)",
    )
    rows = (
        with_columns_once(counts_df, prediction_exprs)
        .filter("node IS NOT NULL")
        .selectExpr(
            "node",
            "p",
            "total",
            "yes",
            f"posexplode(array({bin_cols})) AS (feature, bin)",
        )
        .groupBy("node", "feature", "bin")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    histograms = defaultdict(lambda: defaultdict(dict))
    for node, feature, bin_id, *values in sorted(rows):
        histograms[node][feature][bin_id] = _GradientStats(*values)
    return histograms


def _iter_splits(feature_histograms: dict[int, dict[int, _GradientStats]]):
    """Yield `(gain, split, (left stats, right stats))` for every candidate split of a node."""
    for feature, bins in feature_histograms.items():
        parent = _GradientStats(*map(sum, zip(*bins.values(), strict=True)))
        left = _GradientStats()
        for bin_id, stats in bins.items():
            left = left.plus(stats)
            right = parent.plus(left, -1)
            yield left.gain() + right.gain() - parent.gain(), (feature, bin_id), (
                left,
                right,
            )
