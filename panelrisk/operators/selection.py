"""Row filters, lookup joins, top-k selection and size-limited collects to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelrisk.functions.naming import column

# Upper bound on the number of weeks in the years 1 to 9999.
MAX_WEEKS = 600_000
# The key bitmap uses 64-bit words and is capped at 8 MB.
KEYS_PER_BITMAP_WORD = 2
MAX_BITMAP_WORDS = 1 << 20


def drop_incomplete(df: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(reduce(and_, [column(name).isNotNull() for name in required]))


def filter_by_values(df: DataFrame, **conditions: object) -> DataFrame:
    """Keep rows where each named column equals the given value or is in the given list, tuple or set."""
    for name, value in conditions.items():
        is_collection = isinstance(value, (list, tuple, set))
        df = df.filter(
            column(name).isin(list(value))
            if is_collection
            else column(name).eqNullSafe(value)
        )
    return df


def join_skewed_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which must be unique per key, to potentially skewed ``rows`` using null-safe equality.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and the join would otherwise reuse
    the partitioning of an aggregate on the join keys. Null-safe keys hash differently, which forces a new shuffle.
    """
    key_aliases = {name: f"_key_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def build_bitmap_filter(others: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom-style predicate matching all rows whose ``keys`` are in ``others``, with few false positives.

    Key types must match on both sides. The predicate probes a bitmap of bounded size, so the filtered rows are not
    shuffled. Very large key sets only raise the false positive rate. ``others`` is read twice.
    """
    num_words = min(others.count() // KEYS_PER_BITMAP_WORD + 1, MAX_BITMAP_WORDS)
    key_hash = F.xxhash64(*map(column, keys))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    zero_words = others.sparkSession.range(num_words, numPartitions=1).withColumn(
        "bits", F.lit(0)
    )
    bitmap_words = (
        zero_words.union(others.select(word_index, bit_mask))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = bitmap_words.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    return F.get(bitmap, word_index.cast("int")).bitwiseAND(bit_mask) != 0


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, numbered from 1 in the column ``rank``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    For small ``k``, Spark keeps only each task's top ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a table that must be small, such as a list of pivot values.

    Raises ``ValueError`` above ``limit`` rows, rather than truncating the result or collecting it in full.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def collect_distinct_weeks(df: DataFrame) -> list[date]:
    """Return the distinct non-null values of ``week_start`` in ascending order."""
    weeks = drop_incomplete(df, "week_start").select("week_start").distinct()
    return sorted(
        row.week_start for row in collect_at_most(weeks, MAX_WEEKS, "distinct weeks")
    )
