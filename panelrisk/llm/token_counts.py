"""Token counts, cached by content digest to avoid re-tokenizing a text within or across runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.arrays import rebatch_by_bytes
from panelrisk.llm.columns import digest, select_id_and_text
from panelrisk.llm.tokenizer_files import TokenizerFile, make_token_counter
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources import storage
from panelrisk.sources.scratch import ScratchDirectory
from panelrisk.sources.tables import literal_table

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
BATCH_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Both counts are 0 for null or empty text.

    The cache is a Parquet table keyed by tokenizer version and content digest; without ``cache_dir`` it starts empty.
    Normalization is limited to changes that cannot affect tokenization: null becomes an empty string, and invalid
    bytes become the replacement character. Cache hits shuffle only digests; texts are re-read only on a cache miss.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    version = tokenizer.version_digest()
    cache_dir = str(cache_dir or storage.new_work_dir(spark, "token-cache"))

    texts = select_id_and_text(docs).withColumn("content", digest(F.col("text")))
    digests = storage.checkpoint(
        texts.select(
            "doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    with ScratchDirectory(spark, "token-misses") as scratch:
        cache_keys = digests.groupBy("content").agg(
            F.min(F.xxhash64("doc_id")).alias("holder")
        )
        misses = scratch.store(
            cache_keys.join(
                read_cached_counts(spark, cache_dir, version), "content", "left_anti"
            )
        )
        if not misses.isEmpty():
            # Keep one representative document per text. Adding its id hash to the join key avoids skew: large groups
            # of duplicates are spread across all tasks and then filtered out.
            uncached = texts.withColumn("holder", F.xxhash64("doc_id")).join(
                misses, ["content", "holder"], "left_semi"
            )
            counts = _compute_token_counts(
                uncached.select("content", "text"), tokenizer
            )
            counts.select(F.lit(version).alias("tokenizer"), "*").write.mode(
                "append"
            ).parquet(cache_dir)
    return join_skewed_lookup(
        digests, read_cached_counts(spark, cache_dir, version), ["content"]
    ).drop("content")


def read_cached_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Return the cached ``n_tokens`` for each ``content`` digest, deduplicating entries appended more than once."""
    if storage.exists(spark, cache_dir):
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    else:
        cache = literal_table(spark, [], CACHE_SCHEMA)
    return (
        cache.filter(F.col("tokenizer") == version)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tuple(tokenizer))

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = make_token_counter(*broadcast_tokenizer.value)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            distinct = dict(
                zip(batch["content"].to_pylist(), batch["text"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "content": list(distinct),
                    "n_tokens": [count(text) for text in distinct.values()],
                }
            )

    return texts.mapInArrow(count_partition_tokens, "content binary, n_tokens long")
