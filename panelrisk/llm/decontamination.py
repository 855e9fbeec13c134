"""Benchmark decontamination: find benchmark passages in training texts, allowing for word substitutions.

Training and benchmark windows are joined on their seeds, and each candidate is verified word by word. The corpus has
several seeds per word, so a Bloom filter of the benchmark seeds first reduces it to candidate passages, which are
deduplicated before the join. The filter size is capped: a very large benchmark raises the false positive rate but
does not change the result.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    to_list_array,
    offsets,
    segment_ids,
    ranks,
    rebatch_by_bytes,
)
from panelrisk.llm.columns import (
    digest,
    select_id_and_text,
    bind_once,
    row_key,
    sanitize_text,
)
from panelrisk.llm.row_filters import drop_rows_by_key
from panelrisk.llm.spaced_seeds import (
    PROBE_FACTORS,
    OverlapConfig,
    filter_bits,
    probe_bloom_filter,
    window_seeds,
    word_hashes,
)
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources import storage
from panelrisk.sources.scratch import ScratchDirectory

BATCH_BYTES = 4 << 20
WINDOWS_PER_BATCH = 50_000
FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 1 << 27


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, a ``contaminated`` flag, and the matched ``spans`` and ``item_ids`` for each row.

    ``benchmark`` must have an integer ``item_id`` and a ``text``. A span is a maximal run of words covered by overlaps,
    from ``start`` (inclusive) to ``end`` (exclusive), counting only words that contain a letter or digit. A window
    shared by several items is attributed to the smallest ID. Null and empty texts never match, on either side.

    Exact matches of items shorter than ``min_words`` words are reported only in ``short_item_ids``.
    """
    return _compute_overlaps(docs, benchmark, overlap).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    drop_short: bool = False,
) -> DataFrame:
    """Drop rows that overlap the benchmark, leaving the rest unchanged. Duplicate rows are kept or dropped together.

    A short item such as "yes" could match the entire corpus, so rows that match only short items are dropped only if
    ``drop_short`` is set. Otherwise, a warning reports how many were kept.
    """
    overlaps = _compute_overlaps(docs, benchmark, overlap)
    has_short_match = F.size("short_item_ids") > 0
    should_drop = (
        F.col("contaminated") | has_short_match if drop_short else F.col("contaminated")
    )
    if n_retained := overlaps.filter(has_short_match & ~should_drop).count():
        message = f"Kept {n_retained} rows with a benchmark item of under {overlap.min_words} words; see short_item_ids"
        warnings.warn(f"{message} of find_overlaps", RuntimeWarning, stacklevel=2)
    return drop_rows_by_key(docs, overlaps.filter(should_drop))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    spark = docs.sparkSession
    with ScratchDirectory(spark, "decontamination") as scratch:
        items = benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        )
        benchmark_windows = scratch.store(_build_benchmark_windows(items, overlap))
        widths = sorted(
            row.width
            for row in benchmark_windows.select(F.size("window").alias("width"))
            .distinct()
            .collect()
        )
        find_candidates = partial(
            _find_candidate_passages,
            spark.sparkContext.broadcast(_build_bloom_filter(benchmark_windows)),
            widths,
            overlap,
        )
        schema = "doc_id long, key binary, n_words long, passages array<struct<start long, words array<long>>>"
        scanned_docs = scratch.store(
            select_id_and_text(docs, row_key().alias("key")).mapInArrow(
                find_candidates, schema
            )
        )

        passage_id = digest(F.col("words").cast("string"))
        passages = scanned_docs.select("key", F.inline("passages")).withColumn(
            "passage", passage_id
        )
        verified = _verify_candidates(
            passages.select("passage", "words").distinct(),
            benchmark_windows,
            widths,
            overlap,
        )
        doc_spans = F.transform(
            "spans",
            lambda span: _span(
                span["start"] + F.col("start"), span["end"] + F.col("start")
            ),
        )
        matches = join_skewed_lookup(
            passages.drop("words"), verified, ["passage"], "inner"
        ).groupBy("key")
        id_cols = ("item_ids", "short_item_ids")
        matches = matches.agg(
            _collect_array_union(doc_spans).alias("spans"),
            *(_collect_array_union(F.col(name)).alias(name) for name in id_cols),
        )
        array_cols = {name: F.coalesce(name, F.array()) for name in ("spans", *id_cols)}
        result = join_skewed_lookup(
            scanned_docs.drop("passages"), matches, ["key"]
        ).withColumns(array_cols)
        contaminated = (F.size("spans") > 0).alias("contaminated")
        return storage.checkpoint(
            result.select("key", "doc_id", "n_words", contaminated, *array_cols)
        )


def _build_benchmark_windows(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each distinct benchmark ``window`` with its ``seeds`` and the smallest ``item_id`` that contains it."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            hashes, lengths = word_hashes(batch["text"])
            item_widths = np.minimum(lengths, overlap.words)
            for width in set(item_widths[lengths > 0].tolist()):
                mask = item_widths == width
                ids = batch.select(["item_id"]).filter(mask)
                yield from _generate_windows(
                    ids, hashes[np.repeat(mask, lengths)], lengths[mask], width, overlap
                )

    windows = items.mapInArrow(
        extract_windows,
        "item_id long, offset long, window array<long>, seeds array<long>",
    )
    return windows.groupBy("window", "seeds").agg(F.min("item_id").alias("item_id"))


def _generate_windows(
    ids: pa.RecordBatch,
    hashes: np.ndarray,
    lengths: np.ndarray,
    width: int,
    overlap: OverlapConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per sliding window: the text's ``ids`` columns, ``offset``, ``window`` and ``seeds``."""
    text_idx = segment_ids(lengths)
    word_offsets = ranks(lengths)
    seeds = np.column_stack(list(window_seeds(hashes, width, overlap)))
    valid_starts = np.flatnonzero(word_offsets + width <= lengths[text_idx])
    for batch_start in range(0, len(valid_starts), WINDOWS_PER_BATCH):
        starts = valid_starts[batch_start : batch_start + WINDOWS_PER_BATCH]
        batch = ids.take(text_idx[starts]).append_column(
            "offset", pa.array(word_offsets[starts])
        )
        for name, values in (
            ("window", hashes[starts[:, None] + np.arange(width)]),
            ("seeds", seeds[starts]),
        ):
            batch = batch.append_column(
                name,
                to_list_array(
                    values.ravel().view(np.int64), [values.shape[1]] * len(starts)
                ),
            )
        yield batch


def _build_bloom_filter(benchmark_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of benchmark seeds as a byte array. Executors compute the bits; only the filter is collected."""
    n_seeds = benchmark_windows.agg(F.sum(F.size("seeds"))).first()[0] or 1
    n_bits = min(1 << (n_seeds * FILTER_BITS_PER_SEED).bit_length(), MAX_FILTER_BITS)

    def compute_bitmasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seeds"].flatten().to_numpy().view(np.uint64)
            for factor in PROBE_FACTORS:
                bit_idx = filter_bits(seeds, factor, n_bits)
                yield pa.record_batch(
                    {"cell": bit_idx >> 6, "bit": np.int64(1) << (bit_idx & 63)}
                )

    bitmasks = benchmark_windows.select("seeds").mapInArrow(
        compute_bitmasks, "cell long, bit long"
    )
    cells = bitmasks.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom.view(np.uint8)


def _find_candidate_passages(
    bloom: Broadcast,
    widths: Sequence[int],
    overlap: OverlapConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_words`` and ``passages``: maximal runs of words in windows with a Bloom filter hit."""
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        hashes, lengths = word_hashes(batch["text"])
        text_offsets = offsets(lengths)
        text_idx = segment_ids(lengths)
        is_covered = np.zeros(len(hashes), bool)
        for width in widths:
            for seeds in window_seeds(hashes, width, overlap):
                starts = probe_bloom_filter(seeds, bloom.value)
                is_covered[
                    starts[starts + width <= text_offsets[text_idx[starts] + 1], None]
                    + np.arange(width)
                ] = True

        word_idx = np.flatnonzero(is_covered)
        passage_starts = np.flatnonzero(
            (np.diff(word_idx, prepend=-2) > 1)
            | (word_idx == text_offsets[text_idx[word_idx]])
        )
        passage_text_idx = text_idx[word_idx[passage_starts]]
        passage_words = to_list_array(
            hashes[word_idx].view(np.int64),
            np.diff(passage_starts, append=len(word_idx)),
        )
        passages = pa.StructArray.from_arrays(
            [word_idx[passage_starts] - text_offsets[passage_text_idx], passage_words],
            ["start", "words"],
        )
        passages_per_row = to_list_array(
            passages, np.bincount(passage_text_idx, minlength=len(lengths))
        )
        yield batch.drop_columns("text").append_column(
            "n_words", pa.array(lengths)
        ).append_column("passages", passages_per_row)


def _verify_candidates(
    passages: DataFrame,
    benchmark_windows: DataFrame,
    widths: Sequence[int],
    overlap: OverlapConfig,
) -> DataFrame:
    """Return passage-relative ``spans``, ``item_ids`` and ``short_item_ids`` for each ``passage`` with a verified match."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["words"].flatten().to_numpy()
            lengths = batch["words"].value_lengths().to_numpy()
            for width in widths:
                yield from _generate_windows(
                    batch.select(["passage"]),
                    hashes.view(np.uint64),
                    lengths,
                    width,
                    overlap,
                )

    windows = passages.mapInArrow(
        extract_windows,
        "passage binary, offset long, window array<long>, seeds array<long>",
    )
    seed = F.explode("seeds").alias("seed")
    seed_hits = windows.select("passage", "offset", "window", seed).join(
        benchmark_windows.select("item_id", F.col("window").alias("test"), seed), "seed"
    )
    n_substitutions = F.size(
        F.array_remove(
            F.zip_with("window", "test", lambda left, right: left == right), True
        )
    )
    is_short = F.size("test") < overlap.min_words
    span = _span(F.col("offset"), F.col("offset") + F.size("window"))
    return (
        seed_hits.filter(
            n_substitutions * overlap.words
            <= F.when(is_short, 0).otherwise(overlap.substitutions * F.size("test"))
        )
        .groupBy("passage")
        .agg(
            F.sort_array(F.collect_set(F.when(~is_short, span))).alias("spans"),
            F.collect_set(F.when(~is_short, F.col("item_id"))).alias("item_ids"),
            F.collect_set(F.when(is_short, F.col("item_id"))).alias("short_item_ids"),
        )
        .withColumn("spans", _merge_spans(F.col("spans")))
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _span)

    return bind_once(
        _span(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_sorted_bounds,
    )
