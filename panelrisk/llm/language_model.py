"""Hidden Markov language model (HMM), trained with Baum-Welch on the full training set.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. A state emits a
symbol, and the symbol emits a token. The most frequent tokens each get their own symbol; the rest are bucketed by
suffix and emitted in proportion to their counts. The lexicon therefore grows with the corpus and stays in a DataFrame,
while the broadcast parameters have a fixed size. Out-of-vocabulary tokens map to one unknown token with count 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    to_list_array,
    offsets,
    segment_sums,
    rebatch_by_bytes,
    string_bytes,
)
from panelrisk.llm.columns import select_id_and_text
from panelrisk.llm.hmm import Hmm, expected_counts, log10_likelihoods
from panelrisk.llm.words import (
    EncodedTexts,
    read_block_words,
    iter_blocks,
    lower_words,
    write_blocks,
)
from panelrisk.operators.selection import top_k
from panelrisk.sources import storage
from panelrisk.sources.scratch import ScratchDirectory
from panelrisk.sources.tables import read_table, table_path, write_table

PSEUDO_COUNT = 0.5
UNKNOWN_SYMBOL = 0
SYMBOL_TYPE = np.dtype("<u2")
BATCH_BYTES = 1_000_000 * SYMBOL_TYPE.itemsize
PARAMETERS_FILE = "parameters.json"
SEQUENCE_SCHEMA = (
    "doc_id long, trains boolean, n_tokens long, n_known long, unigram_score double, within_symbols double, "
    "symbols binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and number of Baum-Welch iterations."""

    states: int = 8
    common_tokens: int = 8192
    ending_classes: int = 1024
    passes: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.states, self.ending_classes) < 1
            or self.symbols > np.iinfo(SYMBOL_TYPE).max
        ):
            raise ValueError(
                "A model has a state and an ending class at least, and 65,535 symbols at most"
            )

    @property
    def symbols(self) -> int:
        return 1 + self.common_tokens + self.ending_classes


@dataclass(frozen=True)
class Lexicon:
    """Training vocabulary: ``table`` has ``count`` and ``symbol`` per ``token``; the arrays hold totals per symbol."""

    table: DataFrame
    counts: np.ndarray
    pseudo_counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model that can be saved, loaded and used to score new documents."""

    lexicon: Lexicon
    hmm: Hmm

    def save(self, model_dir: str) -> None:
        """Write the lexicon as a table, then write the remaining parameters to a JSON file."""
        write_table(self.lexicon.table, table_path(model_dir, "lexicon"))
        arrays = {
            "counts": self.lexicon.counts,
            "pseudo_counts": self.lexicon.pseudo_counts,
            **self.hmm._asdict(),
        }
        parameters = {name: values.tolist() for name, values in arrays.items()}
        storage.write_json(
            self.lexicon.table.sparkSession,
            storage.join(model_dir, PARAMETERS_FILE),
            parameters,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LanguageModel:
        parameters = storage.read_json(spark, storage.join(model_dir, PARAMETERS_FILE))
        arrays = {name: np.array(values) for name, values in parameters.items()}
        lexicon = Lexicon(
            read_table(spark, model_dir, "lexicon"),
            arrays.pop("counts"),
            arrays.pop("pseudo_counts"),
        )
        return cls(lexicon, Hmm(**arrays))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as ``fit_and_score``."""
        with ScratchDirectory(docs.sparkSession, "language-model") as scratch:
            blocks, block_token_counts = _tokenise(docs, F.lit(False), scratch)
            return _score_sequences(
                scratch.store(
                    _build_sequences(blocks, block_token_counts, self.lexicon)
                ),
                self,
            )


def fit_and_score(
    docs: DataFrame, is_train: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows where ``is_train`` is true, then score every row.

    The scores have ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    two log10 probabilities: ``unigram_score`` from token counts alone and ``score`` from the HMM. A null or empty text
    has only the end-of-text token. With no training rows, the unknown token has probability 1 and all scores are 0.
    """
    with ScratchDirectory(docs.sparkSession, "language-model") as scratch:
        blocks, block_token_counts = _tokenise(docs, is_train, scratch)
        lexicon = _build_lexicon(block_token_counts, config, scratch)
        sequences = scratch.store(_build_sequences(blocks, block_token_counts, lexicon))
        hmm = _initial_model(lexicon, config)
        for _ in range(config.passes):
            hmm = _reestimate(
                _aggregate_expected_counts(
                    sequences.filter("trains").select("symbols"), hmm
                ),
                lexicon,
            )
        model = LanguageModel(lexicon, hmm)
        return model, _score_sequences(sequences, model)


def _tokenise(
    docs: DataFrame, is_train: Column, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the tokenized blocks, and the ``token`` and its training ``count`` for each ``block`` and ``code``."""
    blocks = write_blocks(
        select_id_and_text(docs, F.coalesce(is_train, F.lit(False)).alias("trains")),
        _split_tokens,
        scratch,
    )
    return blocks, blocks.mapInArrow(
        _count_block_tokens, "block long, code int, token string, count long"
    )


def _split_tokens(texts: pa.Array) -> EncodedTexts:
    return lower_words(texts).with_ends()


def _count_block_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        tokens = read_block_words(block)
        vocab_size = len(tokens.vocabulary)
        train_mask = np.repeat(
            block["rows"].values.field("trains").to_numpy(zero_copy_only=False),
            tokens.lengths,
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], vocab_size),
                "code": np.arange(vocab_size, dtype=np.int32),
                "token": tokens.vocabulary,
                "count": np.bincount(tokens.codes[train_mask], minlength=vocab_size),
            }
        )


def _build_lexicon(
    block_token_counts: DataFrame, config: TrainingConfig, scratch: ScratchDirectory
) -> Lexicon:
    token_counts = scratch.store(
        block_token_counts.filter(F.col("count") > 0)
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    top_tokens = top_k(
        token_counts, [F.desc("count"), "token"], config.common_tokens, "rank"
    ).drop("count")
    suffix_bucket = (
        1
        + config.common_tokens
        + F.pmod(F.hash(F.right("token", F.lit(3))), config.ending_classes)
    )
    symbol = F.coalesce("rank", suffix_bucket).alias("symbol")
    table = storage.checkpoint(
        token_counts.join(F.broadcast(top_tokens), "token", "left").select(
            "token", "count", symbol
        )
    )

    symbol_counts, distinct_counts = np.zeros((2, config.symbols), np.int64)
    distinct_counts[UNKNOWN_SYMBOL] = 1
    for symbol, total, n_distinct in (
        table.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    ):
        symbol_counts[symbol], distinct_counts[symbol] = total, n_distinct
    return Lexicon(table, symbol_counts, PSEUDO_COUNT * distinct_counts)


def _build_sequences(
    blocks: DataFrame, block_token_counts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Encode each document as packed ``symbols`` and compute the statistics that don't depend on the HMM states."""
    known_tokens = (
        block_token_counts.drop("count")
        .join(lexicon.table.hint("shuffle_hash"), "token")
        .drop("token")
    )
    encode = partial(_encode_block, lexicon.counts + lexicon.pseudo_counts)
    # Re-alias the columns to avoid ambiguous references, since ``known_tokens`` also derives from ``blocks``.
    aliased_blocks = blocks.select(
        *(
            F.col(name).alias(name)
            for name in ("block", "rows", "vocabulary", "codes", "lengths")
        )
    )
    return (
        aliased_blocks.groupBy("block")
        .cogroup(known_tokens.groupBy("block"))
        .applyInArrow(encode, SEQUENCE_SCHEMA)
    )


def _encode_block(
    symbol_weights: np.ndarray, blocks: pa.Table, known: pa.Table
) -> pa.Table:
    (block,) = iter_blocks(blocks.to_batches())
    vocabulary, codes, lengths = read_block_words(block)
    token_counts = np.zeros(len(vocabulary))
    token_symbols = np.full(len(vocabulary), UNKNOWN_SYMBOL, SYMBOL_TYPE)
    token_counts[known["code"].to_numpy()] = known["count"].to_numpy()
    token_symbols[known["code"].to_numpy()] = known["symbol"].to_numpy()
    token_weights = token_counts + PSEUDO_COUNT
    buffers = [
        None,
        pa.py_buffer(offsets(lengths) * SYMBOL_TYPE.itemsize),
        pa.py_buffer(token_symbols[codes]),
    ]
    return pa.table(
        {
            "doc_id": block["rows"].values.field("doc_id"),
            "trains": block["rows"].values.field("trains"),
            "n_tokens": lengths.astype(np.int64),
            "n_known": segment_sums((token_counts > 0)[codes], lengths),
            "unigram_score": segment_sums(
                np.log10(token_weights / symbol_weights.sum())[codes], lengths
            ),
            "within_symbols": segment_sums(
                np.log10(token_weights / symbol_weights[token_symbols])[codes], lengths
            ),
            "symbols": pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary()),
        }
    )


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_lengths = string_bytes(batch["symbols"])
    return data.view(SYMBOL_TYPE), byte_lengths // SYMBOL_TYPE.itemsize


def _initial_model(lexicon: Lexicon, config: TrainingConfig) -> Hmm:
    """Initialize an HMM with high self-transition probabilities and noisy emissions, so states diverge quickly."""
    noise = np.random.default_rng(config.seed).lognormal(
        0, 1.5, (config.symbols, config.states)
    )
    emission = (
        (lexicon.counts + lexicon.pseudo_counts)[:, None]
        * noise
        / noise.sum(axis=1, keepdims=True)
    )
    uniform = np.full(config.states, 1 / config.states)
    return Hmm(
        uniform,
        0.95 * np.eye(config.states) + 0.05 * uniform,
        emission / emission.sum(axis=0),
    )


def _aggregate_expected_counts(sequences: DataFrame, hmm: Hmm) -> Hmm:
    """Run the E-step: compute a matrix of expected counts per partition, then sum the matrices row by row."""
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(tuple(hmm))
    n_states = len(hmm.start)
    partial_counts = sequences.mapInArrow(
        partial(_compute_partition_counts, broadcast_hmm),
        "row long, counts array<double>",
    )
    total_counts = partial_counts.groupBy("row").agg(
        *(F.sum(F.col("counts")[state]) for state in range(n_states))
    )
    count_matrix = np.zeros_like(np.vstack(hmm))
    for row_index, *counts in total_counts.collect():
        count_matrix[row_index] = counts
    broadcast_hmm.unpersist()
    return Hmm(
        count_matrix[0], count_matrix[1 : 1 + n_states], count_matrix[1 + n_states :]
    )


def _compute_partition_counts(
    shipped: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hmm = Hmm(*shipped.value)
    count_matrix = np.zeros_like(np.vstack(hmm))
    for batch in rebatch_by_bytes(batches, BATCH_BYTES, "symbols"):
        count_matrix += np.vstack(expected_counts(hmm, *_unpack_symbols(batch)))
    nonzero_rows = np.flatnonzero(count_matrix.any(axis=1))
    yield pa.record_batch(
        {
            "row": nonzero_rows,
            "counts": to_list_array(
                count_matrix[nonzero_rows].ravel(),
                [count_matrix.shape[1]] * len(nonzero_rows),
            ),
        }
    )


def _reestimate(counts: Hmm, lexicon: Lexicon) -> Hmm:
    """Run the M-step. Lexicon pseudo-counts are split across states, so a one-state HMM equals the unigram model."""
    state_counts = counts.emission.sum(axis=0) + PSEUDO_COUNT
    emission = counts.emission + np.outer(
        lexicon.pseudo_counts, state_counts / state_counts.sum()
    )
    start = counts.start + PSEUDO_COUNT
    transition = counts.transition + PSEUDO_COUNT
    return Hmm(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _score_sequences(sequences: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(tuple(model.hmm))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES, "symbols"):
            log_likelihoods = log10_likelihoods(
                Hmm(*broadcast_hmm.value), *_unpack_symbols(batch)
            )
            yield batch.drop_columns("symbols").append_column(
                "of_symbols", pa.array(log_likelihoods)
            )

    scored = sequences.mapInArrow(
        score_batches,
        sequences.drop("symbols").withColumn("of_symbols", F.lit(0.0)).schema,
    )
    train_tokens = (
        F.lit(int(model.lexicon.counts.sum())).cast("long").alias("train_tokens")
    )
    score = (F.col("of_symbols") + F.col("within_symbols")).alias("score")
    return storage.checkpoint(
        scored.select(
            "doc_id",
            "trains",
            "n_tokens",
            "n_known",
            train_tokens,
            "unigram_score",
            score,
        )
    )
