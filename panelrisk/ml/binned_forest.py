"""A random forest for large training sets, grown level by level from class histograms per node and feature.

The algorithm follows MLlib's random forest: a Poisson bootstrap of all rows per tree, sqrt(n_features) candidate
features per node, 32 bins and Gini impurity. Unlike in MLlib, each row is stored as one byte per feature, bootstrap
counts are regenerated from the seed instead of stored, and each partition shuffles one count array per tree and level
rather than per node.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from panelrisk.ml.binned_rows import (
    BINS,
    BLOCK_STORAGE_LEVEL,
    MIN_GAIN,
    NO_SPLIT,
    BinnedTrees,
    TreeTraverser,
    bin_rows,
    active_bin_mask,
    make_rng,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block stays in the CPU cache while successive trees scan it.
ROWS_PER_BLOCK = 32_768
MAX_COUNTS_PER_PASS = 16_000_000
_MAX_DRAWS = 12


class BinnedForest(BinnedTrees):
    """A random forest whose leaves hold class probabilities. Predictions are averaged over all trees."""

    def _shares(self, traverser: TreeTraverser) -> np.ndarray:
        total = np.zeros((traverser.size, self.leaves.shape[-1]))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            total += leaves.take(traverser.nodes(features, cuts), axis=0)
        return total / len(self.leaves)


@dataclass(frozen=True)
class ForestTrainer:
    """Trainer for a class-weighted random forest on ``size`` rows with ``width`` features."""

    size: int
    width: int
    class_weights: Sequence[float]
    depth: int
    min_leaf_rows: int
    seed: int

    def trees_per_pass(self, level: int) -> int:
        """Return how many trees' histograms at ``level`` fit in one task; 0 for very deep trees with many classes."""
        return MAX_COUNTS_PER_PASS // math.prod(self._shape(level))

    def grow(self, rows: DataFrame, trees: int) -> BinnedForest:
        """Fit a forest of ``trees`` trees to the ``features`` and ``label`` index columns.

        Sampling depends only on the seed and on each row's partition and position.
        """
        edges, blocks = bin_rows(rows, self.size, self.width, self.seed, ROWS_PER_BLOCK)
        bin_mask = active_bin_mask(edges)
        features = np.zeros((trees, 2**self.depth), np.intp)
        cuts = np.full(features.shape, NO_SPLIT, np.uint8)
        leaves = np.zeros((*features.shape, len(self.class_weights)))
        blocks.persist(BLOCK_STORAGE_LEVEL)
        try:
            for level in range(self.depth):
                nodes, batch_size = slice(
                    2**level, 2 ** (level + 1)
                ), self.trees_per_pass(level)
                for start in range(0, trees, batch_size):
                    batch = range(start, min(start + batch_size, trees))
                    splits = {
                        tree: (features[tree, : nodes.start], cuts[tree, : nodes.start])
                        for tree in batch
                    }
                    counts = blocks.mapPartitionsWithIndex(
                        partial(self._count, bin_mask, level, splits)
                    ).reduceByKey(add)
                    for tree, *result in counts.map(
                        partial(self._best_splits, bin_mask, level, splits)
                    ).collect():
                        (
                            features[tree, nodes],
                            cuts[tree, nodes],
                            leaves[tree, : nodes.stop],
                        ) = result
        finally:
            blocks.unpersist()
        return BinnedForest(edges, features, cuts, leaves)

    def _shape(self, level: int) -> tuple[int, int, int, int]:
        """Return the histogram shape for one tree: (candidate features, nodes, classes, bins)."""
        return math.ceil(math.sqrt(self.width)), 2**level, len(self.class_weights), BINS

    def _candidates(self, tree: int, level: int) -> np.ndarray:
        """Sample the candidate split features for the nodes at ``level``, with one column per node."""
        n_candidates, n_nodes, *_ = self._shape(level)
        return (
            make_rng(self.seed, tree, level)
            .random((self.width, n_nodes))
            .argsort(axis=0)[:n_candidates]
            .copy()
        )

    def _count(
        self,
        bin_mask: np.ndarray,
        level: int,
        splits: dict,
        partition: int,
        blocks: Iterable,
    ) -> Iterator[tuple]:
        """Yield a partition's histograms at ``level`` for each tree, given its upper levels in ``splits``.

        Only active bins are emitted, ordered by node, candidate feature and bin, each with its per-class counts.
        """
        shape = self._shape(level)
        poisson_table = _poisson_table()
        counts = {
            tree: np.zeros(shape, np.min_scalar_type(self.size * _MAX_DRAWS))
            for tree in splits
        }
        candidates = {tree: self._candidates(tree, level) for tree in splits}
        in_bag_threshold = int(np.argmax(poisson_table > 0))
        for block_idx, (bins, labels) in enumerate(blocks):
            traverser = TreeTraverser(bins)
            n_rows = len(labels)
            class_offsets = labels.astype(np.intp) * BINS
            for tree, tree_splits in splits.items():
                draws = make_rng(self.seed, tree, partition, block_idx).integers(
                    2**16, size=n_rows, dtype=np.uint16
                )
                in_bag_rows = np.flatnonzero(draws >= in_bag_threshold)
                bootstrap_counts = poisson_table.take(draws.take(in_bag_rows)).astype(
                    counts[tree].dtype
                )
                node = traverser.nodes(*tree_splits).take(in_bag_rows).astype(np.intp)
                bin_offsets = node * (
                    len(self.class_weights) * BINS
                ) + class_offsets.take(in_bag_rows)
                for histogram, feature_offsets in zip(
                    counts[tree], candidates[tree] * n_rows
                ):
                    indexes = feature_offsets.take(node)
                    indexes += in_bag_rows
                    np.add(bin_offsets, bins.take(indexes), out=indexes)
                    np.add.at(histogram.reshape(-1), indexes, bootstrap_counts)
        for tree in splits:
            yield tree, counts.pop(tree).transpose(1, 0, 3, 2)[
                bin_mask[candidates[tree].T]
            ]

    def _best_splits(
        self,
        bin_mask: np.ndarray,
        level: int,
        splits: dict,
        tree_counts: tuple[int, np.ndarray],
    ) -> tuple:
        """Return the tree index, each node's best feature and cut at ``level``, and the child class probabilities."""
        tree, counts = tree_counts
        node = np.arange(2**level)
        candidates = self._candidates(tree, level)
        is_active = bin_mask[candidates.T]
        # Map each node's cuts to indexes into the counts. A cut past the last active bin is equivalent to a cut at it.
        cut_indexes = is_active.cumsum().reshape(len(node), -1) - 1
        n_bins = is_active.sum(axis=-1).ravel()
        cumsum = counts.cumsum(axis=0, dtype=float)
        bounds = np.vstack([np.zeros_like(cumsum[0]), cumsum[n_bins.cumsum() - 1]])
        child_counts = np.stack(
            [
                cumsum - bounds[:-1].repeat(n_bins, axis=0),
                bounds[1:].repeat(n_bins, axis=0) - cumsum,
            ]
        )
        is_valid_split = (child_counts.sum(axis=-1) >= self.min_leaf_rows).all(axis=0)[
            cut_indexes
        ]
        if level > 0:
            _, ancestor_cuts = splits[tree]
            is_valid_split &= (ancestor_cuts[(node + len(node)) // 2] != NO_SPLIT)[
                :, None
            ]

        child_counts *= self.class_weights
        weights = np.maximum(child_counts.sum(axis=-1), np.finfo(float).tiny)
        purity = (np.square(child_counts).sum(axis=-1) / weights).sum(axis=0)[
            cut_indexes
        ] / weights[0, cut_indexes[:, -1:]]
        gains = np.where(is_valid_split, purity - purity[:, -1:], 0)
        best_split = np.where(
            gains.max(axis=1) > MIN_GAIN, gains.argmax(axis=1), NO_SPLIT
        )
        best_idx = cut_indexes[node, best_split]
        class_probs = (
            (child_counts[:, best_idx] / weights[:, best_idx, None])
            .swapaxes(0, 1)
            .reshape(2 * len(node), -1)
        )
        return (
            tree,
            candidates[best_split // BINS, node],
            best_split % BINS,
            class_probs,
        )


def _poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) bootstrap count."""
    cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(_MAX_DRAWS)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
