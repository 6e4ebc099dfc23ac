"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Spark ML has no implementation. Each tree is fitted in its own task on a sample of a few hundred rows.
The forest stays under a megabyte regardless of input size and scores rows in Arrow batches.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_TREES = 100
SAMPLES_PER_TREE = 256
SEED = 42

# Each tree is a complete binary tree in heap order, with a split per internal node and a path length per leaf.
TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, path_length array<double>"
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest with one row per tree. Path lengths are normalized by the mean for the sample size."""

    trees: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        features_col: str,
        trees: int = NUM_TREES,
        sample_size: int = SAMPLES_PER_TREE,
        seed: int = SEED,
    ) -> IsolationForest:
        """Fit the trees on the array column `features_col`.

        Sampling hashes the unique `key_col`, so it is independent of partitioning. It first selects a
        pool about as large as all samples combined, then draws each tree's sample from that pool.
        """
        row_count = max(df.count(), 1)
        pool_size = min(row_count, max(trees, 4) * sample_size)
        sampled_df = (
            df.filter(f"pmod(xxhash64({key_col}, {seed}), {row_count}) < {pool_size}")
            .select(key_col, _to_single_precision(features_col).alias("point"))
            .selectExpr("*", f"explode(sequence(0, {trees - 1})) AS tree")
            .selectExpr(
                "*", f"pmod(xxhash64({key_col}, {seed}, tree), {pool_size}) AS draw"
            )
            .filter(f"draw < {2 * sample_size}")
        )

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"].slice(0, 1)
            sample = candidates.sort_by(
                [("draw", "ascending"), (key_col, "ascending")]
            )["point"].slice(0, sample_size)
            nodes = _grow_tree(
                _to_matrix(sample.combine_chunks()),
                np.random.default_rng([seed, tree_id[0].as_py()]),
            )
            return pa.table(
                {"tree": tree_id, **{name: [values] for name, values in nodes.items()}}
            )

        return cls(
            sampled_df.groupBy("tree")
            .applyInArrow(fit_tree, TREE_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )

    def score(self, features_col: str) -> Column:
        """Return the anomaly score of an array column: about 0.5 or less for inliers, approaching 1 for outliers."""
        trees = [
            tuple(
                np.array(tree[field])
                for field in ("feature", "threshold", "path_length")
            )
            for tree in self.trees.to_pylist()
        ]

        @F.arrow_udf("double")
        def isolation_score(points: pa.Array) -> pa.Array:
            matrix = _to_matrix(points)
            total_path_length = sum(
                (_path_lengths(matrix, *tree) for tree in trees), np.zeros(len(matrix))
            )
            return pa.array(np.exp2(-total_path_length / max(len(trees), 1)))

        return isolation_score(_to_single_precision(features_col))


def _to_single_precision(features_col: str) -> Column:
    """Cast to float32 so rounding error in the low-order bits does not affect which values compare equal."""
    return F.col(features_col).cast("array<float>")


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    values = points.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(points), len(values) // max(len(points), 1))


def _mean_path_length(size: int) -> float:
    """Return the expected number of splits needed to isolate one of `size` points."""
    if size <= 2:
        return float(size == 2)
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow a tree level by level using random splits. A node that cannot be split routes all points left."""
    max_depth = max((len(sample) - 1).bit_length(), 1)
    num_internal_nodes = 2**max_depth - 1
    feature = np.zeros(num_internal_nodes, np.int32)
    threshold = np.full(num_internal_nodes, np.inf)
    level_nodes = [(0, sample, 0)]
    for _ in range(max_depth):
        children = []
        for node, points, depth in level_nodes:
            low = points.min(axis=0, initial=np.inf)
            high = points.max(axis=0, initial=-np.inf)
            nonconstant_features = np.flatnonzero(low < high)
            if len(nonconstant_features) == 0:
                children.append((2 * node + 1, points, depth))
                continue
            split_feature = nonconstant_features[
                rng.integers(len(nonconstant_features))
            ]
            feature[node], threshold[node] = split_feature, rng.uniform(
                low[split_feature], high[split_feature]
            )
            is_right = points[:, split_feature] > threshold[node]
            children += [
                (2 * node + 1, points[~is_right], depth + 1),
                (2 * node + 2, points[is_right], depth + 1),
            ]
        level_nodes = children

    path_length = np.zeros(num_internal_nodes + 1)
    for node, points, depth in level_nodes:
        path_length[node - num_internal_nodes] = (
            depth + _mean_path_length(len(points))
        ) / (_mean_path_length(len(sample)) or 1)
    return {"feature": feature, "threshold": threshold, "path_length": path_length}


def _path_lengths(
    points: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    path_length: np.ndarray,
) -> np.ndarray:
    """Return each point's path length in one tree, using a vectorized traversal."""
    num_points, num_features = points.shape
    if num_features == 0:
        return np.full(num_points, path_length[0])
    values = points.ravel()
    row_offsets = np.arange(num_points) * num_features
    node = np.zeros(num_points, np.int64)
    for _ in range(len(feature).bit_length()):
        node = 2 * node + 1 + (values[row_offsets + feature[node]] > threshold[node])
    return path_length[node - len(feature)]
