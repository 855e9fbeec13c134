"""NumPy and Arrow batch helpers. Ragged arrays are represented as flat values plus segment lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

ROW_BYTES = 64


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the size of ``column``, ending each batch at the row that brings it to ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[column]).to_numpy() + ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(
                    np.searchsorted(
                        byte_offsets,
                        byte_offsets[start] + target_bytes - buffered_bytes,
                    )
                ),
                batch.num_rows,
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += byte_offsets[stop] - byte_offsets[start]
            start = stop
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def ranks(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's byte length. The input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    mixed = hashes >> np.uint64(29)
    mixed ^= hashes
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += next_hashes
    return mixed


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, grouping bytes by significance because the high-order bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints``."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<i4").ravel()
