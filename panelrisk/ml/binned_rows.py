"""Feature binning (one byte per feature) and tree traversal, used to train tree ensembles on large datasets."""

from __future__ import annotations

import io
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Pickle by value so executors don't need the package installed. Any project module used here must do the same.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# As in MLlib, bin edges are computed from a sample of this size and then applied to all rows.
BIN_EDGE_SAMPLE_SIZE = 10_000
# No bin exceeds this threshold, so a leaf routes all its rows to the left child.
NO_SPLIT = BINS - 1
MIN_GAIN = 1e-12
# Blocks are read in every pass, so they are cached without compression.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Bitset traversal costs one bit per row and node at each level. Beyond this depth, a per-row node lookup is cheaper.
LEVELS_BY_BITS = 8


@dataclass(frozen=True, eq=False)
class BinnedTrees:
    """Tree ensemble with bin ``edges`` per feature, and split ``features``, thresholds (``cuts``) and ``leaves`` per tree.

    The root is node 1. A row moves from node n to 2n, or to 2n + 1 if its bin exceeds the split threshold.
    """

    edges: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, vectors: Column) -> Column:
        """Return an array column with one probability per class."""

        def predict(batch: pa.Array) -> pa.Array:
            probs = self._shares(TreeTraverser(_assign_bins(batch, self.edges)))
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * probs.shape[1], probs.ravel()
            )

        return F.arrow_udf(predict, "array<double>")(vector_to_array(vectors))

    def save(self, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        SparkSession.active().createDataFrame(
            [(buffer.getvalue(),)], "arrays binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(
            **np.load(
                io.BytesIO(SparkSession.active().read.parquet(path).first().arrays)
            )
        )

    def _shares(self, traverser: TreeTraverser) -> np.ndarray:
        """Return class probabilities with shape (rows, classes)."""
        raise NotImplementedError


class TreeTraverser:
    """Routes the rows of ``bins``, shaped (features, rows), through any number of trees.

    Trees reuse the same few split conditions, so each is evaluated once for all rows and cached as a bitset.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self.bins, self.size = bins, bins.shape[1]
        self._answers: dict[tuple[int, int], bytes] = {}

    def nodes(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the node each row reaches after the given tree levels, indexed from the left within its level."""
        node_ids = np.zeros(self.size, np.min_scalar_type(len(thresholds) - 1))
        node_masks = np.packbits(np.ones((1, self.size), bool), axis=1)
        for level in range(len(thresholds).bit_length() - 1):
            level_slice = slice(2**level, 2 ** (level + 1))
            if level < LEVELS_BY_BITS:
                split_masks = b"".join(
                    map(
                        self._above,
                        zip(
                            features[level_slice].tolist(),
                            thresholds[level_slice].tolist(),
                        ),
                    )
                )
                right = node_masks & np.frombuffer(split_masks, np.uint8).reshape(
                    node_masks.shape
                )
                goes_right = np.unpackbits(np.bitwise_or.reduce(right), count=self.size)
                if level_slice.stop < len(thresholds):
                    node_masks = np.concatenate(
                        [node_masks ^ right, right], axis=1
                    ).reshape(level_slice.stop, right.shape[1])
            else:
                goes_right = (
                    self.bins[features[level_slice][node_ids], np.arange(self.size)]
                    > thresholds[level_slice][node_ids]
                )
            node_ids += node_ids
            node_ids += goes_right
        return node_ids

    def _above(self, split: tuple[int, int]) -> bytes:
        if split not in self._answers:
            feature, threshold = split
            self._answers[split] = np.packbits(self.bins[feature] > threshold).tobytes()
        return self._answers[split]


def bin_rows(
    df: DataFrame, size: int, num_features: int, seed: int, rows_per_block: int
) -> tuple[np.ndarray, RDD]:
    """Bin rows with ``features`` and a ``label`` index, returning the bin edges and an RDD of (bins, labels) blocks."""

    def decode_block(block: Row) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(block.bins, np.uint8).reshape(
            num_features, -1
        ), np.frombuffer(block.labels, np.int32)

    df = df.select("features", F.col("label").cast("int"))
    feature_array = vector_to_array(F.col("features")).alias("features")
    sample = (
        df.sample(min(1.0, BIN_EDGE_SAMPLE_SIZE / size), seed)
        .select(feature_array)
        .toArrow()
    )
    edges = _compute_bin_edges(
        _to_matrix(sample["features"].combine_chunks(), num_features)
    )
    encode_blocks = partial(_build_blocks, edges, rows_per_block)
    return edges, df.select(feature_array, "label").mapInArrow(
        encode_blocks, "bins binary, labels binary"
    ).rdd.map(decode_block)


def active_bin_mask(edges: np.ndarray) -> np.ndarray:
    """Return a mask of the bins each feature can use. A binary feature has only two."""
    return np.arange(BINS) <= np.isfinite(edges).sum(axis=1, keepdims=True)


def make_rng(seed: int, *stream_key: int) -> np.random.Generator:
    """Create a random generator that is reproducible across executors and retries for a given seed and stream key."""
    return np.random.default_rng([seed % 2**64, len(stream_key), *stream_key])


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Compute the midpoints that split each feature into roughly equal-frequency bins, padded with infinity."""
    edges = np.full((sample.shape[1], BINS - 1), np.inf)
    for feature_edges, values in zip(edges, sample.T):
        distinct, counts = np.unique(values, return_counts=True)
        split_indices = np.arange(len(distinct) - 1)
        if len(distinct) > BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, BINS) * len(values) / BINS
            )
            split_indices = np.unique(np.minimum(quantile_indices, split_indices[-1]))
        feature_edges[: len(split_indices)] = (
            distinct[split_indices] / 2 + distinct[split_indices + 1] / 2
        )
    return edges


def _to_matrix(rows: pa.Array, num_features: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), num_features)


def _assign_bins(rows: pa.Array, edges: np.ndarray) -> np.ndarray:
    columns = _to_matrix(rows, len(edges)).T
    return np.stack(
        [
            feature_edges.searchsorted(values).astype(np.uint8)
            for feature_edges, values in zip(edges, columns)
        ]
    )


def _build_blocks(
    edges: np.ndarray, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's bins and labels in blocks whose boundaries are independent of the Arrow batch size."""
    binned_batches = [
        (_assign_bins(batch["features"], edges), batch["label"].to_numpy().copy())
        for batch in batches
    ]
    if not binned_batches:
        return
    arrays = dict(zip(("bins", "labels"), map(np.hstack, zip(*binned_batches))))
    for start in range(0, len(arrays["labels"]), size):
        yield pa.record_batch(
            {
                name: [array[..., start : start + size].tobytes()]
                for name, array in arrays.items()
            }
        )
