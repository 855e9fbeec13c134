"""Filter corpus rows by the ``row_key`` values that an operator produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.columns import row_key
from panelrisk.sources import storage

# Keys are 16 bytes each, so a broadcast table of this size uses well under 100 MB per executor.
MAX_BROADCAST_KEYS = 500_000


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``key`` column of ``keys``, with all columns unchanged.

    The keys are counted first to choose a join strategy. A small key set is broadcast to avoid shuffling the texts.
    A larger one uses a shuffle hash join, which streams the texts, whereas a sort-merge join would sort them.
    """
    keys = storage.checkpoint(keys.select("key").distinct())
    strategy = "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    return _key_rows(docs).join(keys.hint(strategy), "key", "left_anti").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys``. A full-row hash breaks ties on equal id and text."""
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    matched_rows = _key_rows(docs).join(
        storage.checkpoint(keys.select("key")), "key", "left_semi"
    )
    return (
        matched_rows.withColumn("choice", row_number)
        .filter(F.col("choice") == 1)
        .select("row.*")
    )


def _key_rows(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))
