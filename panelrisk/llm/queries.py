"""Named queries. Each runs one operator on the full ``documents`` table in a directory and summarizes the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import (
    decontamination,
    jaccard,
    language_id,
    language_model,
    line_templates,
    pieces,
    quality,
    token_counts,
)
from panelrisk.sources.tables import read_table

CONTEXT_TOKENS = 4096
FOLDS = 5


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), cache_dir=cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its cluster of exact and near-duplicates."""
    return jaccard.cluster_documents(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, its failed rules, and flags for failing a basic rule and passing all rules."""
    basic_rule_names = F.lit([rule.name for rule in quality.BASIC_RULES])
    return quality.assess_quality(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", basic_rule_names).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring lines removed, plus the count and indices of the dropped lines."""
    return line_templates.report_dropped_lines(_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_dropped_lines"),
        F.array_join(F.col("dropped_lines").cast("array<string>"), ",").alias(
            "dropped_lines"
        ),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count (including EOS) and SHA-256 digests of its token ids and decoded text."""
    return pieces.encode(
        _documents(spark, data_dir), add_eos=True, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` table: contamination flag, word count, spans and item ids.

    Matched items that are too short to count as a passage are listed separately.
    """
    overlaps = decontamination.find_overlaps(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_overlap_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return overlaps.select(
        "doc_id",
        "contaminated",
        n_overlap_words.alias("n_overlap_words"),
        F.array_join(spans, ",").alias("word_spans"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("item_ids"),
        F.array_join(F.col("short_item_ids").cast("array<string>"), ",").alias(
            "short_item_ids"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on four of five folds, and flag the held-out documents."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(0)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models fitted on four of five folds."""
    _, scores = language_model.fit_and_score(_documents(spark, data_dir), ~_in_fold(1))
    return scores.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        fold
    )
