"""Gradient-boosted trees for binary classification, trained with aggregations and scored in SQL.

Trees are grown level-wise from histograms of log-loss gradients, with Newton steps as leaf weights
(Chen and Guestrin, 2016). Rows with identical features are pre-aggregated. Each level then takes
one aggregation, and only the histograms are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sparkmarts.runtime.scratch import materialize

# Features are integers, clipped to [0, _MAX_BIN].
_MAX_BIN = 255
_CELLS_PER_TASK = 500_000
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1
# Clip Newton steps, which overshoot when the classes are imbalanced.
_MAX_STEP = 4.0


class _Split(NamedTuple):
    feature: str
    limit: int
    low_step: float
    high_step: float


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node n routes to 2n + 1 above its threshold, else to 2n."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_fn: Callable[[int], object], node: int = 1) -> str:
        """Build a SQL expression that evaluates to `leaf_fn(n)` for the leaf n a row reaches."""
        if node not in self.splits:
            return str(leaf_fn(node))
        feature, threshold = self.splits[node]
        left = self.sql(leaf_fn, 2 * node)
        right = self.sql(leaf_fn, 2 * node + 1)
        return f"if(`{feature}` > {threshold}, {right}, {left})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts log odds as `base` plus the row's leaf weight in each tree."""

    base: float
    trees: tuple[Tree, ...]

    def probability(self) -> Column:
        """Return the positive-class probability from the feature columns, treating nulls as 0."""
        tree_exprs = [
            tree.sql(lambda node: f"{tree.values[node]!r}D") for tree in self.trees
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *tree_exprs])})))"
        )


def train_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit a model on rows with a non-null boolean `label`. If there are none, it predicts 0.5.

    Training stops early when a tree finds no split.
    """
    binned_features = [
        F.expr(f"int(least(greatest(`{name}`, 0), {_MAX_BIN})) AS `{name}`")
        for name in features
    ]
    counts = F.count_if(label).alias("_yes"), F.count("*").alias("_all")
    cells = materialize(
        df.filter(F.isnotnull(label)).groupBy(*binned_features).agg(*counts)
    )
    num_cells, num_positive, num_rows = cells.selectExpr(
        "count(*)", "sum(_yes)", "sum(_all)"
    ).first()
    if not num_cells:
        return BoostedTrees(0.0, ())
    cells = cells.coalesce(math.ceil(num_cells / _CELLS_PER_TASK))
    model = BoostedTrees(
        math.log((num_positive + 0.5) / (num_rows - num_positive + 0.5)), ()
    )
    for _ in range(max_trees):
        gradients = cells.withColumn("_p", model.probability()).selectExpr(
            "*", "_yes - _all * _p AS _slope", "_all * _p * (1 - _p) AS _curvature"
        )
        tree = _grow_tree(gradients, features, depth, learning_rate)
        if not tree.splits:
            break
        model = BoostedTrees(model.base, (*model.trees, tree))
    return model


def _grow_tree(
    gradients: DataFrame, features: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    stack_args = ", ".join(f"'{name}', `{name}`" for name in features)
    for level in range(depth):
        node_features = gradients.selectExpr(
            f"{tree.sql(int)} AS node",
            f"stack({len(features)}, {stack_args}) AS (feature, value)",
            "_slope",
            "_curvature",
        )
        grouped = node_features.filter(f"node >= {1 << level}").groupBy(
            "node", "feature", "value"
        )
        bins = sorted(grouped.agg(F.sum("_slope"), F.sum("_curvature")).collect())
        prev_num_splits = len(tree.splits)
        for node, node_bins in groupby(bins, itemgetter(0)):
            if split := _find_best_split(node_bins):
                tree.splits[node] = split.feature, split.limit
                tree.values[2 * node] = learning_rate * split.low_step
                tree.values[2 * node + 1] = learning_rate * split.high_step
        if len(tree.splits) == prev_num_splits:
            break
    return tree


def _find_best_split(bins: Iterable[Row]) -> _Split | None:
    """Find the highest-gain split in a node's sorted histograms, keeping the first on ties."""
    best_split, best_gain = None, _MIN_GAIN
    for feature, feature_bins in groupby(bins, itemgetter(1)):
        _, _, values, gradients, hessians = zip(*feature_bins)
        grad_sum, hess_sum = sum(gradients), sum(hessians)
        for threshold, *left in zip(
            values[:-1], accumulate(gradients), accumulate(hessians)
        ):
            right = grad_sum - left[0], hess_sum - left[1]
            gain = (
                _leaf_gain(*left) + _leaf_gain(*right) - _leaf_gain(grad_sum, hess_sum)
            )
            # Floating-point sums vary between runs; the tolerance keeps tie-breaking deterministic.
            if gain > best_gain * (1 + 1e-9):
                best_split = _Split(
                    feature, threshold, _leaf_weight(*left), _leaf_weight(*right)
                )
                best_gain = gain
    return best_split


def _leaf_gain(grad_sum: float, hess_sum: float) -> float:
    return grad_sum * grad_sum / (hess_sum + _L2_PENALTY)


def _leaf_weight(grad_sum: float, hess_sum: float) -> float:
    return round(
        max(-_MAX_STEP, min(grad_sum / (hess_sum + _L2_PENALTY), _MAX_STEP)), 6
    )
