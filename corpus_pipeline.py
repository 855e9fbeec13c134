"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve
their input columns. See the individual operators for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import decontamination, jaccard, line_templates, pieces, quality
from panelrisk.sources import storage
from panelrisk.sources.tables import read_table, table_path, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts count as too short."""
    return quality.filter_by_quality(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines and passages, and drop documents that end up empty.

    Near-duplicates are not reduced to fragments, which the next stage would miss. Recomputes ``n_chars`` if present.
    """
    cleaned = line_templates.drop_recurring_lines(
        docs, keep_emptied=False, near_copies=jaccard.SimilarityConfig()
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning ``doc_id``, ``ids`` (including EOS) and ``n_tokens``."""
    return pieces.encode(docs, add_eos=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output for the next to read.

    Output goes to ``output_dir``, or to a new work directory on shared storage by default. Rerunning with the same
    ``output_dir`` resumes from the first incomplete stage.
    """
    work_dir = output_dir or storage.new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        path = table_path(work_dir, name)
        resuming = resuming and storage.is_write_complete(spark, path)
        docs = (
            spark.read.parquet(path)
            if resuming
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs
