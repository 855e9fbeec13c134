"""Build word shingle sets, ordered by ascending document frequency for prefix filtering.

A shingle unique to one text counts toward that set's size but not toward any intersection. Most shingles are unique,
so each set stores only its size and its shared shingles. A set with too few shared shingles to reach the similarity
threshold stores no shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    to_list_array,
    combine_hashes,
    hash_strings,
    offsets,
    segment_ids,
    ranks,
)
from panelrisk.llm.columns import digest
from panelrisk.llm.words import (
    EncodedTexts,
    read_block_words,
    iter_blocks,
    lower_words,
    shard_count,
    write_blocks,
)
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources.scratch import ScratchDirectory

BLOCK_BYTES = 8 << 20
SHINGLES_PER_SHARD = 2_000_000
_SHINGLE_COUNT_SCHEMA = "block long, shard int, keys array<int>, counts array<int>"


def build_shingle_sets(
    texts: DataFrame, width: int, percent: int, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``texts`` with a ``set_id`` replacing the text, and each set's ``size`` and ``shared`` shingles.

    Exact duplicates share one set. Shingles are 64-bit hashes. All sets use the same global order: by document
    frequency rounded up to a power of two, then by hash.
    """
    blocks = write_blocks(
        texts.withColumn("content", digest(F.col("text"))),
        lower_words,
        scratch,
        BLOCK_BYTES,
    )
    rows = blocks.select("block", F.posexplode("rows").alias("slot", "row")).select(
        "block", (F.col("block") + F.col("slot")).alias("place"), "row.*"
    )
    set_ids = scratch.store(
        rows.groupBy("content").agg(
            F.min("block").alias("block"), F.min("place").alias("set_id")
        )
    )
    members = join_skewed_lookup(
        rows.drop("block", "place"), set_ids.drop("block"), ["content"]
    ).drop("content")

    slots = set_ids.groupBy("block").agg(
        F.collect_list(F.col("set_id") - F.col("block")).alias("slots")
    )
    distinct_texts = blocks.select("block", "vocabulary", "codes", "lengths").join(
        slots, "block"
    )
    shards = shard_count(blocks, "n_words", SHINGLES_PER_SHARD)
    levels = (
        distinct_texts.mapInArrow(
            partial(_tallies, width, shards), _SHINGLE_COUNT_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(_frequency_levels, "block long, shard int, levels array<tinyint>")
    )
    cogrouped = distinct_texts.groupBy("block").cogroup(levels.groupBy("block"))
    sets = cogrouped.applyInArrow(
        partial(_build_ordered_sets, width, percent),
        "set_id long, size long, shared array<long>",
    )
    return members, scratch.store(sets)


def shingle_hashes(words: EncodedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle and the shingle count per text.

    A non-empty text with fewer than ``width`` words produces one shingle.
    """
    gap = width - 1
    padded = np.zeros(len(words.codes) + gap * (len(words.lengths) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + gap * segment_ids(words.lengths)] = (
        hash_strings(words.vocabulary)[words.codes]
    )
    hashes = padded[: len(padded) - gap]
    for shift in range(1, width):
        hashes = combine_hashes(hashes, padded[shift : shift + len(hashes)])
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - gap, 1), 0)
    return (
        hashes[np.repeat(offsets(words.lengths + gap)[:-1], counts) + ranks(counts)],
        counts,
    )


def _build_incidence_pairs(
    block: pa.StructScalar, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of a block's ``slots`` and the distinct (slot, shingle index) pairs."""
    hashes, counts = shingle_hashes(read_block_words(block), width)
    slot = segment_ids(counts)
    is_selected = np.isin(slot, block["slots"].values.to_numpy(), kind="table")
    shingles, index = np.unique(hashes[is_selected], return_inverse=True)
    pairs = np.sort(slot[is_selected].astype(np.int64) << 32 | index)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return shingles, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _tallies(
    width: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingle counts per block. The upper 32 hash bits select the shard; the lower 32 are the key within it.

    Key collisions only inflate a shingle's frequency, consistently across blocks, so no similar pair is missed.
    """
    for block in iter_blocks(batches):
        shingles, _, index = _build_incidence_pairs(block, width)
        shard_ids, sizes = np.unique(
            ((shingles >> 32) * np.uint64(shards) >> 32).astype(np.int32),
            return_counts=True,
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(shard_ids)),
                "shard": shard_ids,
                "keys": to_list_array(shingles.astype(np.int32), sizes),
                "counts": to_list_array(np.bincount(index).astype(np.int32), sizes),
            }
        )


def _frequency_levels(tallies: pa.Table) -> pa.Table:
    """Return ``ceil(log2(total count))`` for each key in a shard. Level 0 means the key occurs in only one text."""
    keys = tallies["keys"].combine_chunks()
    _, index = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(index, tallies["counts"].combine_chunks().flatten().to_numpy())
    levels = np.ceil(np.log2(totals)).astype(np.int8)[index]
    return tallies.select(["block", "shard"]).append_column(
        "levels", to_list_array(levels, keys.value_lengths().to_numpy())
    )


def _build_ordered_sets(
    width: int, percent: int, blocks: pa.Table, answers: pa.Table
) -> pa.Table:
    (block,) = iter_blocks(blocks.to_batches())
    shingles, slot, index = _build_incidence_pairs(block, width)
    level = (
        answers.sort_by("shard")["levels"].combine_chunks().flatten().to_numpy()[index]
    )
    slots = np.sort(block["slots"].values.to_numpy())
    set_sizes = np.bincount(slot, minlength=slots[-1] + 1)
    n_shared = np.bincount(slot[level > 0], minlength=len(set_sizes))
    n_shared[100 * n_shared < percent * set_sizes] = 0
    keep_mask = (level > 0) & (n_shared > 0)[slot]
    # The pairs are already sorted by slot and hash, and lexsort is stable, so ties stay in hash order.
    shared = shingles[
        index[keep_mask][np.lexsort((level[keep_mask], slot[keep_mask]))]
    ].view(np.int64)
    return pa.table(
        {
            "set_id": block["block"].as_py() + slots,
            "size": set_sizes[slots],
            "shared": to_list_array(shared, n_shared[slots]),
        }
    )
