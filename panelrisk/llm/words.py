"""Dictionary-encoded texts, held in task memory or stored as a table of blocks.

Several operators need a corpus-wide statistic for every word of every text. Shuffling one row per word would move many
times the corpus size and cause skew on frequent words such as "the". Instead, each block stores several megabytes of
documents as a vocabulary and a sequence of codes. Only the vocabularies are shuffled; the results are joined back
without shuffling the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    to_list_array,
    offsets,
    compress_ints,
    segment_sums,
    rebatch_by_bytes,
    decompress_ints,
)
from panelrisk.sources.scratch import ScratchDirectory

BLOCK_BYTES = 16 << 20
END_OF_TEXT = ""


class EncodedTexts(NamedTuple):
    """Concatenated texts, where ``codes`` index into ``vocabulary`` and ``lengths`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def without_empty(self) -> EncodedTexts:
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        return EncodedTexts(
            self.vocabulary,
            self.codes[is_nonempty],
            segment_sums(is_nonempty, self.lengths),
        )

    def with_ends(self) -> EncodedTexts:
        """Return a copy with the ``END_OF_TEXT`` token appended to each text."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([END_OF_TEXT], self.vocabulary.type)]
        )
        codes = np.insert(self.codes, offsets(self.lengths)[1:], len(self.vocabulary))
        return EncodedTexts(vocabulary, codes, self.lengths + 1)


def dictionary_encode_words(words: pa.Array, lengths: np.ndarray) -> EncodedTexts:
    """Assign an integer code to each distinct word."""
    encoded = pc.dictionary_encode(words)
    return EncodedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), lengths
    )


def lower_words(texts: pa.Array) -> EncodedTexts:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    return dictionary_encode_words(
        tokens.flatten(), pc.list_value_length(tokens).to_numpy()
    ).without_empty()


def write_blocks(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], EncodedTexts],
    scratch: ScratchDirectory,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write ``docs`` as encoded blocks bucketed by ``block``, with all columns except ``text`` in the ``rows`` array.

    A block ends with the text that brings it to ``block_bytes``. The sum of ``block`` and a row's index within the
    block is unique across the table.
    """
    metadata_schema = docs.drop("text").schema
    metadata_columns = metadata_schema.names

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            words = tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "block": batch["row_number"][:1],
                    "rows": to_list_array(
                        batch.select(metadata_columns).to_struct_array(),
                        [batch.num_rows],
                    ),
                    "vocabulary": to_list_array(
                        words.vocabulary, [len(words.vocabulary)]
                    ),
                    "codes": [compress_ints(words.codes)],
                    "lengths": [compress_ints(words.lengths)],
                    "n_words": [len(words.codes)],
                    "n_distinct": [len(words.vocabulary)],
                }
            )

    schema = (
        f"block long, rows array<{metadata_schema.simpleString()}>, vocabulary array<string>, codes binary, lengths binary, "
        "n_words long, n_distinct long"
    )
    indexed_docs = docs.withColumn("row_number", F.monotonically_increasing_id())
    return scratch.store(
        indexed_docs.mapInArrow(encode_blocks, schema), bucket_by="block"
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield each row of a block table as a struct."""
    for batch in batches:
        yield from batch.to_struct_array()


def read_block_words(block: pa.StructScalar) -> EncodedTexts:
    """Deserialize the encoded texts of a stored block."""
    codes, lengths = (
        decompress_ints(block[name].as_py()) for name in ("codes", "lengths")
    )
    return EncodedTexts(block["vocabulary"].values, codes, lengths)


def shard_count(blocks: DataFrame, size_column: str, target_shard_size: int) -> int:
    """Return the number of shards needed for each to hold about ``target_shard_size`` of the ``size_column`` total."""
    return (blocks.agg(F.sum(size_column)).first()[0] or 0) // target_shard_size + 1
