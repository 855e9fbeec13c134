"""Grain and referential integrity checks for clinical tables, used to flag deduplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.naming import column
from panelrisk.operators.ordering import with_running_totals
from panelrisk.operators.selection import drop_incomplete, join_skewed_lookup

COPIES_COLUMN = "copies"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``copies``. Null equals null, and NaN equals NaN."""
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias(COPIES_COLUMN))


def flag_key_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``lookup_df`` has a row with the same join keys.

    The keys are never broadcast. Spark estimates their size from the source files, and a small file of stays
    can expand to many millions of weeks.
    """
    lookup_keys_df = (
        lookup_df.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
    )
    return join_skewed_lookup(df, lookup_keys_df.hint("merge"), join_keys).fillna(
        {flag_col: False}
    )


def find_conflicting_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the ids that appear in more than one row. In deduplicated input, each is a conflict."""
    return (
        drop_incomplete(df, id_col).groupBy(id_col).count().filter(F.col("count") > 1)
    )


def find_overlapping_stays(stays_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return stays that overlap another stay of the same resident, including a duplicate.

    Stays that only touch at an endpoint do not overlap. A sweep line avoids a self-join: the overlap count is
    the number of stays that start before this one ends, minus those that have ended by its start.
    """
    stay_keys = ["resident_id", "admission_date", "end_date", *keep]
    has_duration = F.col("admission_date") < F.col("end_date")
    row_count = F.col(COPIES_COLUMN)

    def build_event(
        time_col: str,
        step: Column | int,
        begin: Column | int = 0,
        end: Column | int = 0,
        query_sign: int = 0,
    ) -> Column:
        fields = {
            "time": F.col(time_col),
            "step": step,
            "begin": begin,
            "end": end,
            "asks": query_sign,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    # The step breaks timestamp ties, so a zero-length stay is counted in both running totals or in neither.
    events = F.array(
        build_event("end_date", F.when(has_duration, 0).otherwise(2), end=row_count),
        build_event("end_date", 1, query_sign=1),
        build_event(
            "admission_date", F.when(has_duration, 3).otherwise(1), query_sign=-1
        ),
        build_event(
            "admission_date", F.when(has_duration, 4).otherwise(2), begin=row_count
        ),
    )
    distinct_df = (
        drop_incomplete(stays_df, "resident_id")
        .groupBy(*stay_keys)
        .agg(F.count("*").alias(COPIES_COLUMN))
    )
    running_totals_df = with_running_totals(
        distinct_df.select(*stay_keys, F.inline(events)),
        ["resident_id"],
        ["time", "step"],
        {"begun": "begin", "ended": "end"},
    )
    overlap_count = F.sum(
        F.when(F.col("asks") == 1, F.col("begun")).otherwise(-F.col("ended"))
    )
    counts_df = (
        running_totals_df.filter(F.col("asks") != 0)
        .groupBy(*stay_keys)
        .agg(overlap_count.alias("under_way"))
    )
    return counts_df.filter(F.col("under_way") > has_duration.cast("int")).drop(
        "under_way"
    )
