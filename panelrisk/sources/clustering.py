"""A clustered Parquet layout that supports key lookups without a full table scan.

Each row gets a *slot*, a sort key derived from its key hash and optional week. Files are sorted by slot, so Parquet
statistics can skip nearly all non-matching pages. Tables keyed by week are also partitioned by month for pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.naming import column
from panelrisk.sources.tables import SUCCESS_MARKER_OPTIONS

FOLDER, SLOT = "month_number", "_slot"
ROWS_PER_PAGE = 500
# Maximum number of slot ranges in a lookup predicate. Extra ranges are merged into wider ones, so no row is missed.
MAX_RANGES = 128
_HASH_BITS = 31
_TIME_BUCKET_BITS = 10


@dataclass(frozen=True)
class Clustering:
    """Clusters rows by the ``key`` column and, optionally, the ``week`` date column."""

    key: str
    week: str | None = None

    @property
    def columns(self) -> list[str]:
        return [self.key, self.week] if self.week else [self.key]

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` in this layout, overwriting any incomplete table. A skewed slot is split across files."""
        (
            self._dealt(df)
            .sortWithinPartitions(FOLDER, SLOT)
            .write.partitionBy(FOLDER)
            .options(
                **SUCCESS_MARKER_OPTIONS,
                **{"parquet.page.row.count.limit": ROWS_PER_PAGE},
            )
            .parquet(path, mode="overwrite")
        )

    def near(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate matching every stored row with a key in ``keys_df``, with few false positives."""
        # Collect at most one row per week and hash bucket, regardless of the number of keys.
        buckets = self._placed(keys_df).groupBy(
            FOLDER, F.shiftright(SLOT, _HASH_BITS - _TIME_BUCKET_BITS)
        )
        bucket_bounds = buckets.agg(F.min(SLOT), F.max(SLOT)).collect()
        if not bucket_bounds:
            return F.lit(False)
        ranges = _coalesce_ranges(
            sorted((low, high) for _, _, low, high in bucket_bounds)
        )
        return F.col(FOLDER).isin({row[0] for row in bucket_bounds}) & F.expr(
            _build_range_predicate(ranges)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Add the month and slot columns, then repartition to co-locate adjacent slots."""
        slotted_df = self._placed(df)
        if self.week:
            # Each week is already a contiguous slot range, and AQE splits large partitions. Range partitioning would
            # compute all rows a second time to sample the boundaries.
            return slotted_df.hint("rebalance", self.week)
        return slotted_df.repartitionByRange(SLOT, F.xxhash64(*map(column, df.columns)))

    def _placed(self, df: DataFrame) -> DataFrame:
        week = F.coalesce(self.week or F.lit(None), F.lit(calendar.EPOCH))
        key_hash = F.shiftrightunsigned(
            F.xxhash64(F.col(self.key).cast("string")), 64 - _HASH_BITS
        )
        slot = F.shiftleft(F.unix_date(week).cast("long"), _HASH_BITS) + key_hash
        return df.withColumns({FOLDER: F.year(week) * 100 + F.month(week), SLOT: slot})


BY_RESIDENT = Clustering("resident_id")
BY_RESIDENT_WEEK = Clustering("resident_id", "week_start")


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES`` ranges, preserving the widest gaps."""
    indexes_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted(indexes_by_gap[: MAX_RANGES - 1])
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip([0, *splits], [*splits, len(ranges)])
    ]


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    return f"{SLOT} >= {ranges[0][0]} AND {SLOT} <= {ranges[-1][1]} AND {_build_gap_exclusion_predicate(ranges)}"


def _build_gap_exclusion_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Exclude gaps with a binary search of simple comparisons, allowing Parquet pushdown and few checks per row."""
    if len(ranges) == 1:
        return "true"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return f"({SLOT} <= {lower[-1][1]} AND {_build_gap_exclusion_predicate(lower)} OR {SLOT} >= {upper[0][0]} AND {_build_gap_exclusion_predicate(upper)})"
