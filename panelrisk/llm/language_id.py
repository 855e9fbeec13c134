"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest substrings found in a language's reference text. Encoding each phrase costs
about log2 of the reference length in bits, so the phrase count gives an estimate of the cross-entropy. The language
with the lowest cross-entropy is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.arrays import offsets, segment_sums, rebatch_by_bytes, string_bytes
from panelrisk.llm.automaton import PADDING, count_phrases, build_suffix_automaton
from panelrisk.llm.columns import select_id_and_text, sanitize_text
from panelrisk.sources import storage

UNDETERMINED = "und"
LETTER = r"\p{L}"
MODEL_SCHEMA = "lang string, n_bytes long, edges binary"
MAX_MODEL_BYTES = 512 << 20
WINDOW_BYTES = 512
BATCH_BYTES = 8 << 20


def fit_language_identifier(
    labelled_docs: DataFrame,
    sample_documents: int = 256,
    reference_bytes: int = 1 << 16,
) -> DataFrame:
    """Fit a persistable model from ``text`` and ``lang``: one suffix automaton of a reference text per language.

    Each reference holds up to ``reference_bytes`` of passages from at most ``sample_documents`` distinct texts. Both
    texts and passages are sampled by hash. Rows with no label or no letters are ignored. IDs, row order and duplicates
    do not affect the result.
    """
    examples = (
        labelled_docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53)
    )
    # Downsample each language to a few times the sample size first, so no task has to sort a language's whole corpus.
    fraction = (
        4 * sample_documents / F.greatest(F.approx_count_distinct("draw"), F.lit(1))
    )
    sample_fractions = storage.checkpoint(
        examples.groupBy("lang").agg(fraction.alias("share"))
    )
    if sample_fractions.count() * WINDOW_BYTES > MAX_MODEL_BYTES:
        raise ValueError(
            "The column lang has too many values to be a list of languages"
        )
    sample = (
        examples.join(F.broadcast(sample_fractions), "lang")
        .filter(F.col("draw") <= F.col("share"))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(F.col("rank") <= sample_documents)
    )

    def fit_language(texts: pa.Table) -> pa.Table:
        reference = _shuffle_passages(texts["text"].combine_chunks())[:reference_bytes]
        edges = build_suffix_automaton(reference).tobytes()
        return pa.table(
            {"lang": texts["lang"][:1], "n_bytes": [len(reference)], "edges": [edges]}
        )

    return (
        sample.select("lang", "text")
        .groupBy("lang")
        .applyInArrow(fit_language, MODEL_SCHEMA)
    )


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``bits_per_byte`` and a ``score`` from 0 to 1.

    The score is the predicted language's weight, ``2 ** -bits``, normalized over all languages. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    The full text is parsed in windows of ``WINDOW_BYTES``, each starting a new phrase. The documents are not shuffled.
    """
    model = storage.checkpoint(model)
    if (model.agg(F.sum(F.length("edges"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "The model is too large to send to every executor; fit it with fewer reference_bytes"
        )
    automata = sorted(
        (row.lang, row.n_bytes, bytes(row.edges)) for row in model.collect()
    )
    texts = select_id_and_text(docs).withColumn(
        "has_letter", F.col("text").rlike(LETTER)
    )
    predict = partial(_predict, docs.sparkSession.sparkContext.broadcast(automata))
    return texts.mapInArrow(
        predict, "doc_id long, lang_pred string, score double, bits_per_byte double"
    )


def to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts and split them into padded windows of ``WINDOW_BYTES``.

    Texts are lowercased, and each run of ASCII non-letters is collapsed to one space, or dropped if it is leading.
    Returns the windows, plus the window count and normalized byte length of each text.
    """
    data, sizes = string_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    text_starts = offsets(sizes)[:-1][sizes > 0]
    keep_mask[text_starts] = is_letter[text_starts]
    sizes = segment_sums(keep_mask, sizes)

    window_counts = -(-sizes // WINDOW_BYTES)
    run_lengths = np.column_stack([sizes, window_counts * WINDOW_BYTES - sizes]).ravel()
    windows = np.full(window_counts.sum() * WINDOW_BYTES, PADDING, np.uint8)
    windows[np.repeat(np.tile([True, False], len(sizes)), run_lengths)] = np.where(
        is_letter, data, ord(" ")
    )[keep_mask]
    return windows.reshape(-1, WINDOW_BYTES), window_counts, sizes


def _shuffle_passages(texts: pa.Array) -> bytes:
    windows, _, _ = to_byte_windows(texts)
    passages = {window[window != PADDING].tobytes() for window in windows}
    return b" ".join(sorted(passages, key=xxhash.xxh3_128_digest))


def _predict(
    automata: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *(lang for lang, _, _ in automata.value)])
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        windows, window_counts, sizes = to_byte_windows(batch["text"])
        transposed_windows = np.ascontiguousarray(windows.T)
        # Row 0 is UNDETERMINED: it has the highest cost if the text contains a letter, and the lowest otherwise.
        bits = [
            np.where(
                batch["has_letter"].to_numpy(zero_copy_only=False),
                np.finfo(float).max,
                -1.0,
            )
        ]
        for _, n_bytes, edges in automata.value:
            phrase_counts = count_phrases(
                np.frombuffer(edges, np.int32).reshape(-1, 3), transposed_windows
            )
            # Each phrase is encoded as an offset into the reference or as one of 256 literal bytes.
            bits.append(
                segment_sums(phrase_counts, window_counts) * np.log2(n_bytes + 256)
            )
        best_idx = np.argmin(bits, axis=0)
        min_bits = np.min(bits, axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": np.where(
                    best_idx > 0, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0
                ),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(sizes, 1), mask=best_idx == 0
                ),
            }
        )
