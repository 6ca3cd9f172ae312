"""Histogram-based version of MLlib's gradient boosting, for tables too large for MLlib's per-row object cache.

Rows are binned and stored once in blocks, using one byte per feature. For each tree level, Spark aggregates them
by node, feature and bin. Only these histograms are collected, and their size is independent of the row count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.binned_rows import (
    HISTOGRAM_SCHEMA,
    BLOCK_SCHEMA,
    MAX_BINS,
    Steps,
    after_steps,
    bin_totals,
    in_blocks,
)
from ratingflow.scaling.scratch import materialize, release

# Sample size for computing bin thresholds, as in MLlib.
SAMPLED_ROWS = 10_000
# Depth is capped because each pass aggregates all nodes of a level at once.
MAX_DEPTH = 10
TREES_PER_REWRITE = 20
SPLITS_PER_REWRITE = 400
# Python task startup costs more than aggregating a million rows, and training makes many passes.
ROWS_PER_TASK = 10_000_000
_GAIN_TOLERANCE = 1e-9
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass
class _Tree:
    """A regression tree: row count and residual sum per node, plus each split and its squared error reduction."""

    counts: list[float]
    totals: list[float]
    splits: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)

    def means(self) -> np.ndarray:
        return np.divide(self.totals, np.maximum(self.counts, 1))


def fit_binned_gbt(df: DataFrame, estimator: GBTRegressor) -> GBTRegressionModel:
    """Fit a model on all rows with squared loss and the estimator's params. The label must be the last column."""
    df = df.select(*(F.col(name).cast("double") for name in df.columns))
    n_rows = df.count()
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    sample = df.sample(min(1.0, SAMPLED_ROWS / n_rows), estimator.getSeed()).toArrow()
    thresholds = [
        _compute_bin_thresholds(column.to_numpy()) for column in sample.columns[:-1]
    ]
    blocks, trees, steps = (
        _materialize_blocks(df, partial(in_blocks, thresholds)),
        [],
        [],
    )
    for tree_index in range(estimator.getMaxIter()):
        if (
            len(steps) >= TREES_PER_REWRITE
            or sum(len(splits) for splits, _ in steps) >= SPLITS_PER_REWRITE
        ):
            old_blocks, blocks, steps = (
                blocks,
                _materialize_blocks(blocks, partial(after_steps, steps)),
                [],
            )
            release(old_blocks)
        tree = _grow(
            blocks.coalesce(n_tasks), steps, len(thresholds), estimator, tree_index
        )
        trees.append(tree)
        steps.append(
            (
                tree.splits,
                tree.means() * (2 * estimator.getStepSize() if tree_index else 1),
            )
        )
    release(blocks)
    return _to_mllib_model(df.sparkSession, trees, thresholds, estimator).copy(
        estimator.extractParamMap()
    )


def _compute_bin_thresholds(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values that divide the sample into roughly equal-frequency bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts)
    if len(values) <= MAX_BINS:
        return midpoints
    thresholds = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * len(sample) / MAX_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _materialize_blocks(df: DataFrame, transform: Callable) -> DataFrame:
    return materialize(
        df.mapInArrow(transform, BLOCK_SCHEMA), options=_SMALL_ROW_GROUPS
    )


def _grow(
    blocks: DataFrame,
    steps: Steps,
    n_features: int,
    estimator: GBTRegressor,
    number: int,
) -> _Tree:
    seed = [estimator.getSeed() % 2**64, number]
    rng = np.random.default_rng(seed)
    n_sampled = math.ceil(float(estimator.getFeatureSubsetStrategy()) * n_features)
    tree, level = _Tree([0.0], [0.0]), range(1)
    for _ in range(max(1, estimator.getMaxDepth())):
        hist_fn = partial(
            bin_totals,
            steps,
            tree.splits,
            n_features,
            estimator.getSubsamplingRate(),
            seed,
        )
        cells, *sums = (
            blocks.mapInArrow(hist_fn, HISTOGRAM_SCHEMA)
            .groupBy("cell")
            .sum("n", "total")
            .toArrow()
            .columns
        )
        histograms = np.zeros((2, n_features * level.stop * MAX_BINS))
        histograms[:, cells.to_numpy()] = [column.to_numpy() for column in sums]
        counts, totals = histograms.reshape(2, n_features, level.stop, MAX_BINS).cumsum(
            axis=-1
        )
        if not tree.splits:
            tree = _Tree([counts[0, 0, -1]], [totals[0, 0, -1]])
        for node in level if estimator.getMaxDepth() else ():
            is_sampled = rng.permutation(n_features) < n_sampled
            _add_best_split(
                tree,
                node,
                counts[:, node],
                totals[:, node],
                is_sampled,
                estimator.getMinInstancesPerNode(),
            )
        level = range(level.stop, len(tree.counts))
        if not level:
            break
    return tree


def _add_best_split(
    tree: _Tree,
    node: int,
    n_left: np.ndarray,
    sum_left: np.ndarray,
    is_sampled: np.ndarray,
    min_rows: int,
) -> None:
    """Add the node's highest-gain split, given its cumulative histograms. Ties go to the first candidate."""
    n_right = n_left[:, -1:] - n_left
    sum_right = sum_left[:, -1:] - sum_left
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    is_valid = (
        is_sampled[:, None]
        & (np.minimum(n_left, n_right) >= min_rows)
        & (np.abs(mean_diff) > _GAIN_TOLERANCE)
    )
    if is_valid.any():
        gains = is_valid * mean_diff**2 * n_left * n_right / tree.counts[node]
        best = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _GAIN_TOLERANCE))), MAX_BINS
        )
        tree.splits.append((node, *best))
        tree.gains.append(gains[best])
        tree.counts += [n_left[best], n_right[best]]
        tree.totals += [sum_left[best], sum_right[best]]


def _to_mllib_model(
    spark: SparkSession,
    trees: list[_Tree],
    thresholds: list[np.ndarray],
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model for scoring and persistence.

    A node's impurity is the variance explained by the splits in its subtree.
    """
    jvm = spark._jvm
    ml = spark._jvm.org.apache.spark.ml
    stats_cls = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    split_cls = ml.tree.ContinuousSplit
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    tree_cls = ml.regression.DecisionTreeRegressionModel

    def to_java_array(element_type, values: list):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        for i, value in enumerate(values):
            java_array[i] = value
        return java_array

    def build_root_node(tree: _Tree, scale: float):
        split_index_by_node = {split[0]: k for k, split in enumerate(tree.splits)}
        nodes, subtree_gain = {}, {}
        for node, mean in reversed(list(enumerate((scale * tree.means()).tolist()))):
            k, n = split_index_by_node.get(node), float(tree.counts[node])
            gain = 0.0 if k is None else scale**2 * float(tree.gains[k])
            subtree_gain[node] = (
                0.0
                if k is None
                else gain + subtree_gain[2 * k + 1] + subtree_gain[2 * k + 2]
            )
            stats = stats_cls(
                to_java_array(
                    jvm.double, [n, n * mean, n * mean**2 + subtree_gain[node]]
                ),
                int(n),
            )
            if k is None:
                nodes[node] = leaf_cls(mean, 0.0, stats)
            else:
                _, feature, last_bin = tree.splits[k]
                java_split = split_cls(feature, float(thresholds[feature][last_bin]))
                children = nodes[2 * k + 1], nodes[2 * k + 2]
                nodes[node] = internal_cls(
                    mean, subtree_gain[node] / n, gain / n, *children, java_split, stats
                )
        return nodes[0]

    # After the first tree, MLlib fits twice the residual.
    roots = [
        build_root_node(tree, 2.0 if tree_index else 1.0)
        for tree_index, tree in enumerate(trees)
    ]
    java_trees = to_java_array(
        tree_cls,
        [tree_cls(f"tree_{i}", root, len(thresholds)) for i, root in enumerate(roots)],
    )
    weights = to_java_array(
        jvm.double, [1.0] + [estimator.getStepSize()] * (len(trees) - 1)
    )
    return GBTRegressionModel(
        ml.regression.GBTRegressionModel(
            estimator.uid, java_trees, weights, len(thresholds)
        )
    )
