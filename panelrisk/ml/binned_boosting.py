"""Gradient-boosted trees for large training sets, grown level by level from sums per node, feature and bin.

The method is that of MLlib's boosting: a first tree of full weight on labels of -1 and 1, then trees on the slope of
the logistic loss, with a share of the rows per tree and of the features per node, 32 bins and the variance as impurity.
But a row is kept once for all classes, as one byte per feature, and one pass serves the trees of several classes.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, cloudpickle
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

# Tasks carry this code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 32_768
# Starting a task costs more than summing a partition, so tasks take several as long as no core is left idle.
ROWS_PER_TASK = 2_000_000
MAX_SUMS_PER_PASS = 4_000_000
# Each class of a pass adds a margin to every cached row.
MAX_CLASSES_PER_PASS = 16
# The sums of more partitions than this, or than fit these bytes, are added up in steps before they reach the caller.
MAX_PARTS_PER_SUM = 32
MAX_BYTES_PER_SUM = 64_000_000
ROUNDS_PER_CHECKPOINT = 25
# Multiples of this add up exactly, so no tree depends on the order in which tasks finish.
RESIDUAL_STEP = 2.0**-24


class BinnedBoosting(BinnedTrees):
    """Trees by class and round, whose leaves add up to the class's margin against the rest.

    Of two classes, only the second has trees.
    """

    def _shares(self, descent: TreeTraverser) -> np.ndarray:
        margins = np.zeros((len(self.leaves), descent.size))
        for margin, *trees in zip(margins, self.features, self.cuts, self.leaves):
            for features, cuts, leaves in zip(*trees):
                margin += leaves.take(descent.nodes(features, cuts))
        against_rest = _probability(
            np.vstack([-margins, margins]) if len(margins) == 1 else margins
        )
        return (against_rest / against_rest.sum(axis=0)).T


@dataclass(frozen=True)
class BoostingTrainer:
    """How to boost trees on ``size`` rows of ``width`` features."""

    size: int
    width: int
    depth: int
    learning_rate: float
    sampling: float
    min_leaf_rows: int
    seed: int

    @property
    def classes_per_pass(self) -> int:
        """For how many classes a task has room to sum the last level. Very deep or very wide trees give 0."""
        return min(
            MAX_SUMS_PER_PASS // (self.width * 2 ** (self.depth - 1) * BINS),
            MAX_CLASSES_PER_PASS,
        )

    def grow(
        self, rows: DataFrame, targets: Sequence[int], rounds: int
    ) -> BinnedBoosting:
        """Fit each ``label`` index in ``targets`` against the rest. The session needs a folder for checkpoints."""
        edges, blocks = bin_rows(rows, self.size, self.width, self.seed, ROWS_PER_BLOCK)
        cores = blocks.context.defaultParallelism
        at_once = self.classes_per_pass
        blocks = blocks.mapPartitionsWithIndex(_placed).coalesce(
            cores * math.ceil(self.size / (cores * ROWS_PER_TASK))
        )
        groups = [
            targets[first : first + at_once]
            for first in range(0, len(targets), at_once)
        ]
        fitted = [
            self._boost(blocks, active_bin_mask(edges), group, rounds)
            for group in groups
        ]
        return BinnedBoosting(edges, *map(np.concatenate, zip(*fitted)))

    def _boost(
        self, blocks: RDD, in_use: np.ndarray, targets: Sequence[int], rounds: int
    ) -> tuple:
        """The features, cuts and leaves of some classes' trees. Each round caches the rows with their margins."""
        features = np.zeros((len(targets), rounds, 2**self.depth), np.intp)
        cuts = np.full(features.shape, NO_SPLIT, np.uint8)
        leaves = np.zeros(features.shape)
        earlier = blocks = blocks.map(
            lambda block: (*block, np.zeros((len(targets), len(block[-1]))))
        )
        try:
            for turn in range(rounds):
                trees = list(zip(features[:, turn], cuts[:, turn], leaves[:, turn]))
                blocks.persist(BLOCK_STORAGE_LEVEL)
                if turn and turn % ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                for level in range(self.depth):
                    parts = blocks.mapPartitions(
                        partial(self._sum, in_use, targets, trees, turn, level)
                    )
                    totals = _total(parts, len(targets) * 2**level * int(in_use.sum()))
                    for sums, tree in zip(totals, trees):
                        self._split(in_use, sums, turn, level, *tree)
                    if turn and level == 0:
                        earlier.unpersist()
                earlier, blocks = blocks, blocks.map(partial(_update_margins, trees))
        finally:
            earlier.unpersist()
            blocks.unpersist()
        return features, cuts, leaves

    def _sum(
        self,
        in_use: np.ndarray,
        targets: Sequence[int],
        trees: Sequence,
        turn: int,
        level: int,
        blocks: Iterable,
    ) -> Iterator[np.ndarray]:
        """A partition's sums by class, node and bin in use. The real part adds residuals, the imaginary one rows."""
        nodes = 2**level
        sums = np.zeros((len(targets), self.width, nodes * BINS), complex)
        totals = np.zeros((len(targets), nodes), complex)
        for place, bins, labels, margins in blocks:
            descent = TreeTraverser(bins)
            is_drawn = (
                make_rng(self.seed, turn, *place).random(len(labels)) < self.sampling
            )
            # An indicator has most rows in its first bin, which is cheaper to get from the node's total.
            visited = [
                (
                    np.flatnonzero(own > 0)
                    if np.count_nonzero(own) < len(own) / 4
                    else slice(None)
                )
                for own in bins
            ]
            for target, (features, cuts, _), margin, by_feature, total in zip(
                targets, trees, margins, sums, totals
            ):
                sign = (labels == target) * 2.0 - 1
                residuals = 4 * sign * _probability(-sign * margin) if turn else sign
                values = np.empty(len(labels), complex)
                values.real, values.imag = (
                    np.rint(residuals / RESIDUAL_STEP) * RESIDUAL_STEP * is_drawn,
                    is_drawn,
                )
                node = descent.nodes(features[:nodes], cuts[:nodes]).astype(np.intp)
                np.add.at(total, node, values)
                first_cell = node * BINS
                for cells, own, rows in zip(by_feature, bins, visited):
                    np.add.at(cells, first_cell[rows] + own[rows], values[rows])
        sums = sums.reshape(len(targets), self.width, nodes, BINS).swapaxes(1, 2)
        sums[..., 0] = totals[..., None] - sums[..., 1:].sum(axis=-1)
        yield sums[:, :, in_use]

    def _split(
        self,
        in_use: np.ndarray,
        sums: np.ndarray,
        turn: int,
        level: int,
        features: np.ndarray,
        cuts: np.ndarray,
        leaves: np.ndarray,
    ) -> None:
        """Give the nodes of one level of a tree their best cuts, and make their children its leaves."""
        nodes, node = 2**level, np.arange(2**level)
        left = np.zeros((nodes, *in_use.shape), complex)
        left[:, in_use] = sums
        left = left.cumsum(axis=-1).reshape(nodes, -1)
        sides = np.stack([left, left[:, -1:] - left])
        order = (
            make_rng(self.seed, turn, level).random((nodes, self.width)).argsort(axis=1)
        )
        is_allowed = (order < math.ceil(self.sampling * self.width)).repeat(
            BINS, axis=1
        )
        is_allowed &= (sides.imag >= self.min_leaf_rows).all(axis=0)
        if level > 0:
            is_allowed &= (cuts[(node + nodes) // 2] != NO_SPLIT)[:, None]

        sizes = np.maximum(sides.imag, 1)
        means = sides.real / sizes
        explained = (means * sides.real).sum(axis=0) / sizes[0, :, -1:]
        gains = np.where(is_allowed, explained - explained[:, -1:], 0)
        best = np.where(gains.max(axis=1) > MIN_GAIN, gains.argmax(axis=1), NO_SPLIT)
        features[nodes : 2 * nodes], cuts[nodes : 2 * nodes] = np.divmod(best, BINS)
        leaves[: 2 * nodes] = means[:, node, best].T.ravel() * (
            self.learning_rate if turn else 1
        )


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * margins))


def _placed(partition: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Blocks with the place that decides their draws, whichever task gets them."""
    return (((partition, position), *block) for position, block in enumerate(blocks))


def _update_margins(trees: Sequence[tuple], block: tuple) -> tuple:
    """A block whose margins include one more tree per class."""
    place, bins, labels, margins = block
    descent = TreeTraverser(bins)
    steps = [
        leaves.take(descent.nodes(features, cuts)) for features, cuts, leaves in trees
    ]
    return place, bins, labels, margins + steps


def _total(parts: RDD, cells: int) -> np.ndarray:
    """The sum of one array of ``cells`` per partition, in as few stages as keep each addition small."""
    at_once = min(
        max(MAX_BYTES_PER_SUM // (cells * np.dtype(complex).itemsize), 2),
        MAX_PARTS_PER_SUM,
    )
    return parts.treeReduce(
        add, max(math.ceil(math.log(parts.getNumPartitions(), at_once)), 1)
    )
