"""SentencePiece encoding and decoding. Encoding uses a sharded lookup table of distinct chunks.

A chunk is a word with its leading whitespace markers. If no piece has a marker after a non-marker character, no piece
crosses a chunk boundary, and a text's token ids are the concatenation of its chunks' ids. Chunks are therefore
hash-partitioned, each distinct chunk is encoded once, and its ids are shuffled back to the blocks that contain it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    to_list_array,
    hash_strings,
    offsets,
    compress_ints,
    string_bytes,
    decompress_ints,
)
from panelrisk.llm.columns import select_id_and_text
from panelrisk.llm.tokenizer_files import TokenizerFile, load_sentencepiece_processor
from panelrisk.llm.words import (
    BLOCK_BYTES,
    EncodedTexts,
    read_block_words,
    iter_blocks,
    dictionary_encode_words,
    shard_count,
    write_blocks,
)
from panelrisk.sources.scratch import ScratchDirectory

MARKER = "▁"
CHUNKS_PER_SHARD = 500_000
# Chunks and ids are concatenated and compressed for the shuffle. These delimiters never occur in UTF-8 or as ids.
CHUNK_SEPARATOR = b"\xff"
END_OF_CHUNK = -1


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    add_bos: bool = False,
    add_eos: bool = False,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching SentencePiece on the full text without sampling.

    A null or empty text yields only the requested BOS and EOS ids. Models with pieces that span words are rejected.
    ``round_trip`` adds the decoded ``text`` in the same task, avoiding the second worker that ``decode`` would need.
    """
    spark = docs.sparkSession
    model_bytes = TokenizerFile.read(model_path).content
    processor = load_sentencepiece_processor(model_bytes)
    require_pieces_within_chunks(
        map(processor.id_to_piece, range(processor.get_piece_size()))
    )
    prefix_ids = [processor.bos_id()] * add_bos
    suffix_ids = [processor.eos_id()] * add_eos
    if -1 in prefix_ids + suffix_ids:
        raise ValueError("The model lacks the begin or end id that was asked for")

    model = spark.sparkContext.broadcast(model_bytes)
    blocks = write_blocks(
        select_id_and_text(docs),
        partial(_split_chunks, model),
        ScratchDirectory(spark, "chunk-blocks"),
        block_bytes,
    )
    shards = shard_count(blocks, "n_distinct", chunks_per_shard)
    encoded_chunks = (
        blocks.select("block", "vocabulary")
        .mapInArrow(
            partial(_build_shard_requests, shards),
            "block long, shard int, chunks binary",
        )
        .repartitionById(shards, "shard")
        .mapInArrow(
            partial(_encode_shard_chunks, model), "block long, shard int, ids binary"
        )
    )

    def assemble_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = iter_blocks(block_table.to_batches())
        ids = _assemble_token_ids(
            read_block_words(block), responses, shards, prefix_ids, suffix_ids
        )
        result = pa.table({"doc_id": block["rows"].values.field("doc_id"), "ids": ids})
        return (
            result.append_column(
                "text", _decode_ids(load_sentencepiece_processor(model.value), ids)
            )
            if round_trip
            else result
        )

    schema = "doc_id long, ids array<int>" + ", text string" * round_trip
    return (
        blocks.groupBy("block")
        .cogroup(encoded_chunks.groupBy("block"))
        .applyInArrow(assemble_block, schema)
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``. Null or empty ids decode to an empty string."""
    model = encoded.sparkSession.sparkContext.broadcast(
        TokenizerFile.read(model_path).content
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load_sentencepiece_processor(model.value)
        for batch in batches:
            yield _decode_ids(processor, batch)

    return encoded.withColumn("text", decode_udf("ids"))


def require_pieces_within_chunks(pieces: Iterable[str]) -> None:
    """Raise if a piece has a marker after a non-marker character, since splitting there could change the ids."""
    for piece in pieces:
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(
                f"The piece {piece!r} spans words, so this model can't be applied chunk by chunk"
            )


def _split_chunks(model: Broadcast, texts: pa.Array) -> EncodedTexts:
    """Normalize texts and split them before each run of markers. Markers are stored as single-byte spaces."""
    processor = load_sentencepiece_processor(model.value)
    normalized = (
        processor.normalize(text.as_py()).replace(MARKER, " ") for text in texts
    )
    data, byte_lengths = string_bytes(pa.array(normalized, pa.string()))
    text_offsets = offsets(byte_lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return dictionary_encode_words(
        chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))
    )


def _sort_codes_by_shard(
    vocabulary: pa.Array, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's dictionary codes sorted by shard, and the corresponding shard ids."""
    shard_ids = (hash_strings(vocabulary) % np.uint64(shards)).astype(np.int32)
    sorted_codes = np.argsort(shard_ids, kind="stable")
    return sorted_codes, shard_ids[sorted_codes]


def _build_shard_requests(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        vocabulary = block["vocabulary"].values
        sorted_codes, shard_ids = _sort_codes_by_shard(vocabulary, shards)
        unique_shards, chunk_counts = np.unique(shard_ids, return_counts=True)
        chunks_by_shard = to_list_array(
            vocabulary.cast(pa.binary()).take(sorted_codes), chunk_counts
        )
        payloads = [
            zstandard.compress(CHUNK_SEPARATOR.join(chunks.as_py()))
            for chunks in chunks_by_shard
        ]
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(unique_shards)),
                "shard": unique_shards,
                "chunks": pa.array(payloads, pa.binary()),
            }
        )


def _encode_shard_chunks(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the chunks sent to one shard. Requests are streamed; only the shard's chunk cache stays in memory."""
    cache = _ChunkCache(load_sentencepiece_processor(model.value))
    for batch in batches:
        requests = (
            zstandard.decompress(payload.as_py()).split(CHUNK_SEPARATOR)
            for payload in batch["chunks"]
        )
        responses = (
            np.frombuffer(b"".join([cache[chunk] for chunk in chunks]), np.int32)
            for chunks in requests
        )
        ids = pa.array(
            [compress_ints(response - END_OF_CHUNK) for response in responses],
            pa.binary(),
        )
        yield batch.drop_columns("chunks").append_column("ids", ids)


class _ChunkCache(dict):
    """Cache of packed token ids by chunk. Each chunk is encoded on first lookup."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self.processor = processor
        self.adds_marker = processor.normalize("a").startswith(MARKER)

    def __missing__(self, chunk: bytes) -> bytes:
        text = (chunk[1:] if self.adds_marker else chunk).decode()
        # SentencePiece restores the leading marker, unless the text is empty.
        ids = (
            self.processor.encode(text)
            if text
            else [self.processor.piece_to_id(MARKER)]
        )
        self[chunk] = packed_ids = array("i", [*ids, END_OF_CHUNK]).tobytes()
        return packed_ids


def _assemble_token_ids(
    chunks: EncodedTexts,
    responses: pa.Table,
    shards: int,
    prefix_ids: list[int],
    suffix_ids: list[int],
) -> pa.ListArray:
    """Concatenate ``prefix_ids``, the token ids of each chunk in order, and ``suffix_ids`` for each text in a block."""
    ids_by_shard = [
        decompress_ints(payload.as_py()) + END_OF_CHUNK
        for payload in responses.sort_by("shard")["ids"]
    ]
    ids = np.concatenate(
        [*ids_by_shard, [*prefix_ids, END_OF_CHUNK, *suffix_ids, END_OF_CHUNK]],
        dtype=np.int32,
    )
    lookup = to_list_array(
        ids[ids != END_OF_CHUNK],
        np.diff(np.flatnonzero(ids == END_OF_CHUNK), prepend=-1) - 1,
    )
    code_to_index = np.argsort(
        _sort_codes_by_shard(chunks.vocabulary, shards)[0]
    ).astype(np.int32)
    text_boundaries = np.repeat(offsets(chunks.lengths), 2)[1:-1]
    lookup_indices = np.insert(
        code_to_index[chunks.codes],
        text_boundaries,
        np.tile([len(lookup) - 2, len(lookup) - 1], len(chunks.lengths)),
    )
    ids_by_chunk = lookup.take(lookup_indices)
    return pa.ListArray.from_arrays(
        ids_by_chunk.offsets.take(offsets(chunks.lengths + 2)), ids_by_chunk.values
    )


def _decode_ids(
    processor: sentencepiece.SentencePieceProcessor, sequences: pa.ListArray
) -> pa.Array:
    id_lists = (
        ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in sequences
    )
    return pa.array([processor.decode(ids) for ids in id_lists], pa.string())
