"""Histogram-based random forests and gradient boosting for large tables, fitting all targets in the same passes.

Spark ML fits one target at a time and caches several objects per row for each. Here the rows are cached
once, in blocks with one byte per feature. For each tree level, tasks build target histograms per node,
feature and bin, which Spark then merges. Histogram size is independent of the row count.

Targets are quantized so that every sum is exact, and rows are sampled by key hash. Training is therefore
deterministic regardless of partitioning and task completion order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, exp, factorial, frexp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# As in Spark ML, bin edges are computed from a sample. The trees are fitted on every row.
BINS, EDGE_SAMPLE_ROWS = 32, 10_000

# Node indices within a level must fit in one byte.
MAX_DEPTH = 8
BLOCK_ROWS = 131_072

# Number of boosting rounds between refreshes of the cached residuals.
ROUNDS_PER_CACHE = 10

# Lookup table from 16 random bits to a row's bootstrap weight, distributed as Poisson(1).
_BOOTSTRAP_WEIGHTS = np.searchsorted(
    np.cumsum([exp(-1) / factorial(n) for n in range(9)]),
    np.arange(0.5, 1 << 16) / (1 << 16),
)
_BOOTSTRAP_WEIGHTS = _BOOTSTRAP_WEIGHTS.astype(np.uint8)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A columnar block of rows: (key hashes, bin indices per feature, values per target).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A complete binary tree in heap order. Bins above a node's `cut` go right, so a split at the last bin is a no-op.

    For each target index in `outputs`, `value` holds a prediction per leaf and `gain` holds the reduction
    in squared error per split.
    """

    outputs: list[int]
    feature: list[int]
    cut: list[int]
    value: list[list[float]]
    gain: list[list[float]]

    @classmethod
    def root(cls, outputs: Iterable[int]) -> Tree:
        return cls(list(outputs), [], [], [], [])

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        node = np.zeros(bins.shape[1], np.uint8)
        for level in range(len(self.cut).bit_length()):
            is_right = np.zeros(len(node), bool)
            for node_idx, split in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
                is_right |= (node == node_idx) & (
                    bins[self.feature[split]] > self.cut[split]
                )
            node = node + node + is_right
        return node

    def deepened(
        self, histograms: np.ndarray, candidates: np.ndarray
    ) -> tuple[Tree, np.ndarray]:
        """Apply the highest-gain split to each leaf and return the new tree and the child row counts.

        `histograms` holds the row count and target sums per leaf, candidate feature and bin.
        """
        left_stats = histograms.cumsum(axis=2)
        child_stats = np.stack([left_stats, left_stats[:, :, -1:] - left_stats], axis=3)
        counts = child_stats[..., :1]
        means = child_stats[..., 1:] / np.maximum(counts, 1)
        gains = (
            counts.prod(axis=3)
            / np.maximum(counts.sum(axis=3), 1)
            * (means[:, :, :, 0] - means[:, :, :, 1]) ** 2
        )
        total_gains = gains.sum(axis=3).reshape(len(histograms), -1)
        candidate_idx, cut = np.divmod(
            np.where(total_gains.any(axis=1), total_gains.argmax(axis=1), BINS - 1),
            BINS,
        )
        best = np.arange(len(histograms)), candidate_idx, cut
        feature = candidates[best[:2]].tolist()
        value = means[best].reshape(2 * len(histograms), -1).tolist()
        gain = self.gain + gains[best].tolist()
        return (
            Tree(
                self.outputs,
                self.feature + feature,
                self.cut + cut.tolist(),
                value,
                gain,
            ),
            counts[best][..., 0],
        )


@dataclass(frozen=True)
class AdditiveTreeModel:
    """A fitted ensemble that predicts each target as the sum of its trees' predictions."""

    targets: list[str]
    edges: list[list[float]]
    trees: list[Tree]

    def predict(self, features: Sequence[str]) -> Column:
        """Return an array column with one prediction per target."""

        @F.arrow_udf("array<double>")
        def tree_sums(*columns: pa.Array) -> pa.Array:
            sums = _predict(
                self.trees, _bin_features(columns, self.edges), len(self.targets)
            )
            return pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, len(sums), np.int32), sums.T.ravel()
            )

        return tree_sums(*map(F.expr, features))

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, averaged over the targets."""
        gains = np.zeros((len(self.edges), len(self.targets)))
        for tree in self.trees:
            np.add.at(gains, np.ix_(tree.feature, tree.outputs), tree.gain)
        return (gains / np.where(gains.any(axis=0), gains.sum(axis=0), 1)).mean(axis=1)


@dataclass(frozen=True)
class _TrainingData:
    """Cached blocks of training rows, with each target's range and the quantization step `grid`."""

    blocks: RDD[Block]
    features: int
    lowest: list[float]
    highest: list[float]
    grid: float


def supports_settings(name: str, settings: Mapping[str, object]) -> bool:
    """Return whether this implementation supports the given Spark ML estimator parameters."""
    required = {
        "numTrees" if name == "random_forest" else "maxIter",
        "maxDepth",
        "seed",
    }
    return (
        set(settings) - {"stepSize"} == required
        and 1 <= settings["maxDepth"] <= MAX_DEPTH
    )


def fit_tree_models(
    train_df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    targets: Sequence[str],
    settings: Mapping[str, Mapping[str, object]],
) -> dict[str, AdditiveTreeModel]:
    """Fit each ensemble type in `settings`. The `features` expressions must evaluate to finite values."""
    range_exprs = (
        f"array({', '.join(f'double({agg}({target}))' for target in targets)})"
        for agg in ("min", "max")
    )
    row_count, non_null_count, mins, maxs = train_df.selectExpr(
        "count(*)", f"count({', '.join(targets)})", *range_exprs
    ).first()
    if non_null_count < row_count or not np.isfinite(mins + maxs).all():
        raise ValueError("Every train row needs finite targets.")
    grid = 2.0 ** (
        frexp(row_count * int(_BOOTSTRAP_WEIGHTS.max()) * max(map(abs, mins + maxs)))[1]
        - 52
    )

    value_exprs = (
        f"{expr} AS value_{i}" for i, expr in enumerate([*features, *targets])
    )
    hashed_df = train_df.selectExpr(
        f"xxhash64({', '.join(key_cols)}) AS hashed", *value_exprs
    )
    sample = hashed_df.filter(
        f"pmod(hashed, {row_count}) < {EDGE_SAMPLE_ROWS}"
    ).toArrow()
    edges = [
        _compute_bin_edges(column.to_numpy())
        for column in sample.columns[1 : 1 + len(features)]
    ]

    # Boosting takes hundreds of passes, so repartition to run each in a single wave of tasks.
    # A task holds one block in memory at a time.
    repartitioned_df = hashed_df.repartition(
        train_df.sparkSession.sparkContext.defaultParallelism, "hashed"
    )
    packed_df = repartitioned_df.mapInArrow(
        partial(_pack_blocks, edges, grid), "hashed binary, bins binary, targets binary"
    )
    blocks = packed_df.rdd.map(_unpack_block)
    examples = _TrainingData(
        blocks.persist(StorageLevel.MEMORY_AND_DISK), len(features), mins, maxs, grid
    )
    trainers = {"random_forest": _fit_forest, "gradient_boosting": _fit_boosting}
    try:
        return {
            name: AdditiveTreeModel(
                list(targets), edges, trainers[name](examples, params)
            )
            for name, params in settings.items()
        }
    finally:
        blocks.unpersist()


def _fit_forest(examples: _TrainingData, settings: Mapping[str, object]) -> list[Tree]:
    """Fit multi-output trees on bootstrap samples, considering a random third of the features at each node."""
    num_trees = settings["numTrees"]
    rng = np.random.default_rng(settings["seed"] % 2**64)
    salts = rng.integers(2**64, size=num_trees, dtype=np.uint64) | 1
    trees = [Tree.root(range(len(examples.lowest)))] * num_trees
    for level in range(settings["maxDepth"]):
        permuted_features = rng.random(
            (num_trees, 2**level, examples.features)
        ).argsort()
        candidates = permuted_features[..., : ceil(examples.features / 3)]
        histograms = examples.blocks.mapPartitions(
            partial(_compute_forest_histograms, trees, salts, candidates)
        ).reduceByKey(np.add)
        trees = [
            tree
            for _, tree in sorted(
                histograms.map(partial(_grow_tree, trees, candidates)).collect()
            )
        ]
    scaled_values = (
        np.clip(tree.value, examples.lowest, examples.highest) / num_trees
        for tree in trees
    )
    return [
        tree._replace(value=values.tolist())
        for tree, values in zip(trees, scaled_values, strict=True)
    ]


def _grow_tree(
    trees: Sequence[Tree], candidates: np.ndarray, numbered: tuple[int, np.ndarray]
) -> tuple[int, Tree]:
    tree_idx, histograms = numbered
    return tree_idx, trees[tree_idx].deepened(histograms, candidates[tree_idx])[0]


def _compute_forest_histograms(
    trees: Sequence[Tree],
    salts: np.ndarray,
    candidates: np.ndarray,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    histograms = np.zeros((*candidates.shape, BINS, 1 + len(trees[0].outputs)))
    for key_hashes, bins, targets in blocks:
        for tree_idx, tree in enumerate(trees):
            bootstrap_weights = _BOOTSTRAP_WEIGHTS.take(
                (key_hashes * salts[tree_idx] >> 48).view(np.int64)
            )
            leaves = tree.leaves(bins)
            in_bag = bootstrap_weights > 0
            for leaf, features in enumerate(candidates[tree_idx]):
                rows = np.flatnonzero((leaves == leaf) & in_bag)
                weights = bootstrap_weights.take(rows).astype(float)
                histograms[tree_idx, leaf] += _compute_histograms(
                    bins,
                    features,
                    rows,
                    [weights, *targets.take(rows, axis=1) * weights],
                )
    return enumerate(histograms)


def _fit_boosting(
    examples: _TrainingData, settings: Mapping[str, object]
) -> list[Tree]:
    """Fit one tree per boosting round and target.

    As in Spark ML, the first tree has weight 1 and later trees fit twice the residual.
    """
    applied = []
    pending = []
    cached_rdds = [examples.blocks]
    try:
        for round_idx in range(settings["maxIter"]):
            if round_idx and round_idx % ROUNDS_PER_CACHE == 0:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_compute_residuals, pending))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                applied, pending = applied + pending, []
            weight, gradient_scale = (
                (settings.get("stepSize", 0.1), 2) if round_idx else (1, 1)
            )
            for tree in _fit_boosting_round(
                examples, cached_rdds[-1], pending, settings["maxDepth"]
            ):
                value = _quantize(
                    np.multiply(tree.value, weight * gradient_scale), examples.grid
                )
                gain = np.multiply(tree.gain, gradient_scale**2)
                pending = [
                    *pending,
                    tree._replace(value=value.tolist(), gain=gain.tolist()),
                ]
            if len(cached_rdds) > 2:
                cached_rdds.pop(1).unpersist()
    finally:
        for rdd in cached_rdds[1:]:
            rdd.unpersist()
    return applied + pending


def _fit_boosting_round(
    examples: _TrainingData, blocks: RDD[Block], pending: Sequence[Tree], depth: int
) -> list[Tree]:
    """Fit one tree per target using histogram subtraction.

    Only the smaller child of each split is aggregated. Subtracting it from the parent gives its sibling.
    """
    trees = [Tree.root([target]) for target in range(len(examples.lowest))]
    smaller_children, histograms = np.zeros((len(trees), 1), int), None
    for level in range(depth):
        level_histograms = blocks.mapPartitions(
            partial(
                _compute_boosting_histograms,
                pending,
                trees,
                smaller_children.tolist(),
                examples.features,
            )
        )
        level_histograms = level_histograms.reduce(np.add)
        if level:
            left = np.where(
                smaller_children[..., None, None, None] % 2,
                histograms - level_histograms,
                level_histograms,
            )
            level_histograms = np.stack([left, histograms - left], axis=2).reshape(
                len(trees), -1, *left.shape[2:]
            )
        histograms, candidates = level_histograms, np.tile(
            np.arange(examples.features), (2**level, 1)
        )
        split_results = [
            tree.deepened(hist, candidates)
            for tree, hist in zip(trees, histograms, strict=True)
        ]
        trees, child_counts = zip(*split_results, strict=True)
        smaller_children = 2 * np.arange(2**level) + np.argmin(child_counts, axis=2)
    return list(trees)


def _compute_boosting_histograms(
    pending: Sequence[Tree],
    trees: Sequence[Tree],
    wanted: list[list[int]],
    features: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    histograms = np.zeros((*np.shape(wanted), features, BINS, 2))
    for _, bins, residuals in map(partial(_compute_residuals, pending), blocks):
        for target, tree in enumerate(trees):
            leaves = tree.leaves(bins)
            for i, leaf in enumerate(wanted[target]):
                rows = np.flatnonzero(leaves == leaf) if tree.cut else slice(None)
                histograms[target, i] += _compute_histograms(
                    bins, range(features), rows, [None, residuals[target][rows]]
                )
    yield histograms


def _compute_histograms(
    bins: np.ndarray,
    features: Sequence[int],
    rows: np.ndarray | slice,
    weights: Sequence[np.ndarray | None],
) -> np.ndarray:
    """Sum each weight array per feature and bin; None counts rows. Processing features in pairs halves the passes."""
    pairs = np.resize(features, (ceil(len(features) / 2), 2))
    joint = np.empty((len(pairs), len(weights), BINS, BINS))
    for pair_idx, (first, second) in enumerate(pairs):
        joint_bins = (bins[first][rows] * np.uint16(BINS) + bins[second][rows]).astype(
            np.intp
        )
        for weight_idx, weight in enumerate(weights):
            joint[pair_idx, weight_idx] = np.bincount(
                joint_bins, weight, BINS * BINS
            ).reshape(BINS, BINS)
    marginals = np.stack(
        [np.einsum("pwab->paw", joint), np.einsum("pwab->pbw", joint)], axis=1
    )
    return marginals.reshape(-1, BINS, len(weights))[: len(features)]


def _predict(trees: Sequence[Tree], bins: np.ndarray, num_targets: int) -> np.ndarray:
    predictions = np.zeros((num_targets, bins.shape[1]))
    for tree in trees:
        leaves = tree.leaves(bins).astype(np.intp)
        for target, values in zip(tree.outputs, np.transpose(tree.value), strict=True):
            predictions[target] += values.take(leaves)
    return predictions


def _compute_residuals(trees: Sequence[Tree], block: Block) -> Block:
    key_hashes, bins, targets = block
    return key_hashes, bins, targets - _predict(trees, bins, len(targets))


def _quantize(values: np.ndarray, grid: float) -> np.ndarray:
    return np.rint(values / grid) * grid


def _compute_bin_edges(sample: np.ndarray) -> list[float]:
    """Return midpoints between consecutive distinct values as bin edges.

    If there are more distinct values than bins, choose the midpoints that approximate equal-frequency bins.
    """
    values, counts = np.unique(sample.astype(float), return_counts=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= BINS:
        return midpoints
    edges = []
    for edge, cumulative_count, next_count in zip(
        midpoints, counts.cumsum()[:-1], counts[1:], strict=True
    ):
        if cumulative_count + next_count / 2 > (len(edges) + 1) * len(sample) / BINS:
            edges.append(edge)
    return edges


def _bin_features(
    columns: Sequence[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(col_edges, col)
            for col_edges, col in zip(edges, columns, strict=True)
        ],
        np.uint8,
    )


def _pack_blocks(
    edges: Sequence[Sequence[float]], grid: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine a partition's Arrow batches into blocks and serialize each block as one output row."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < BLOCK_ROWS
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        key_hashes, *columns = pa.Table.from_batches(buffered).columns
        block = {
            "hashed": key_hashes.to_numpy(),
            "bins": _bin_features(columns[: len(edges)], edges),
            "targets": _quantize(
                np.array(
                    [column.to_numpy() for column in columns[len(edges) :]], float
                ),
                grid,
            ),
        }
        if len(key_hashes):
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in block.items()}
            )


def _unpack_block(packed: tuple[bytes, bytes, bytes]) -> Block:
    key_hashes, bins, targets = map(np.frombuffer, packed, (np.uint64, np.uint8, float))
    return (
        key_hashes,
        bins.reshape(-1, len(key_hashes)),
        targets.reshape(-1, len(key_hashes)),
    )
