"""Daily and weekly features from activities of daily living (ADL) assessments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.naming import disambiguate_names
from panelrisk.functions.numbers import to_indicator
from panelrisk.functions.text import full_match_pattern
from panelrisk.operators.pivoting import collect_pivot_values, spread
from panelrisk.operators.selection import filter_by_values, drop_incomplete, top_k

METRICS = (
    "response_mean",
    "adl_change_mean",
    "status_complete_rate",
    "status_non_complete_flag",
)
STANDARD_ACTIVITIES = ("dressing", "eating", "mobility", "toileting", "transfer")
STANDARD_CATEGORIES = ("self", "support")

_ITEM_KEYS = ["activity", "category"]


class PivotColumn(NamedTuple):
    """One column of a wide assessment table."""

    metric: str
    activity: str
    category: str


def compute_daily_metrics(assessments_df: DataFrame) -> DataFrame:
    """Compute ``METRICS`` per resident, day, activity and category. A null status counts as incomplete."""
    is_complete = F.col("complete")
    return (
        drop_incomplete(assessments_df, "resident_id", "assessment_date", *_ITEM_KEYS)
        .withColumn(
            "complete",
            F.col("response_status")
            .rlike(full_match_pattern("(?i)complete"))
            .eqNullSafe(True),
        )
        .groupBy(
            "resident_id",
            calendar.day("assessment_date").alias("assessment_day"),
            *_ITEM_KEYS,
        )
        .agg(
            F.avg("response").alias("response_mean"),
            F.avg("adl_change").alias("adl_change_mean"),
            F.avg(to_indicator(is_complete)).alias("status_complete_rate"),
            F.max(to_indicator(~is_complete)).alias("status_non_complete_flag"),
        )
    )


def compute_weekly_metrics(daily_df: DataFrame) -> DataFrame:
    """Average the daily metrics by week. Assessed days are weighted equally, regardless of assessment count."""
    week_start = calendar.week_start("assessment_day")
    return daily_df.groupBy(
        "resident_id",
        week_start.alias("week_start"),
        calendar.week_end(week_start).alias("week_end"),
        *_ITEM_KEYS,
    ).agg(*[F.avg(metric).alias(metric) for metric in METRICS])


def build_pivot_columns(
    activities: Sequence[str] = STANDARD_ACTIVITIES,
    categories: Sequence[str] = STANDARD_CATEGORIES,
) -> list[PivotColumn]:
    """Return every metric, activity and category combination, giving a schema that is independent of the data."""
    return [
        PivotColumn(*combination)
        for combination in product(METRICS, activities, categories)
    ]


def find_pivot_columns(metrics_df: DataFrame) -> list[PivotColumn]:
    """Return the pivot columns that have at least one non-null value in the daily or weekly metrics."""
    items = collect_pivot_values(
        metrics_df, _ITEM_KEYS, *[F.count(metric).alias(metric) for metric in METRICS]
    )
    return [
        PivotColumn(metric, item.activity, item.category)
        for metric in METRICS
        for item in items
        if item[metric]
    ]


def pivot_metrics(
    metrics_df: DataFrame,
    keys: Sequence[str],
    pivot_cols: Sequence[PivotColumn] | None = None,
) -> DataFrame:
    """Pivot daily or weekly metrics to one row per ``keys``, with columns named ``metric__activity__category``."""
    if pivot_cols is None:
        pivot_cols = find_pivot_columns(metrics_df)
    suffixes = disambiguate_names(
        {col[1:]: f"{col.activity}__{col.category}" for col in pivot_cols}
    )
    # The length prefix prevents collisions between activity/category pairs that concatenate to the same string.
    pivot_key = F.concat_ws(":", F.length("activity"), *_ITEM_KEYS)
    output_cols = {
        f"{metric}__{suffixes[activity, category]}": (
            f"{len(activity)}:{activity}:{category}",
            metric,
        )
        for metric, activity, category in pivot_cols
    }
    return spread(metrics_df, keys, pivot_key, METRICS, output_cols)


def get_drilldown_items(
    items_df: DataFrame,
    resident_id: object | None = None,
    day: date | None = None,
    rows: int = 20,
) -> DataFrame:
    """Return the latest raw items for one resident and day, for spot-checking the aggregates.

    If the resident or day is omitted, use the one with the most items.
    """
    items_df = drop_incomplete(items_df, "resident_id", "assessment_date")
    if resident_id is None or day is None:
        largest_group = (
            _filter_by_resident_and_day(items_df, resident_id, day)
            .groupBy("resident_id", calendar.day("assessment_date").alias("day"))
            .count()
            .orderBy(F.desc("count"), "resident_id", "day")
            .first()
        )
        if largest_group is not None:
            resident_id = largest_group.resident_id
            day = largest_group.day
    detail_cols = [*_ITEM_KEYS, "adl_response_id", "response"]
    sort_order = [F.desc("assessment_date"), *map(F.asc_nulls_last, detail_cols)]
    latest_df = top_k(
        _filter_by_resident_and_day(items_df, resident_id, day),
        sort_order,
        rows,
        "row_position",
    )
    return latest_df.select(
        "row_position", "resident_id", "assessment_date", *detail_cols
    )


def _filter_by_resident_and_day(
    items_df: DataFrame, resident_id: object | None, day: date | None
) -> DataFrame:
    if resident_id is not None:
        items_df = filter_by_values(items_df, resident_id=resident_id)
    if day is not None:
        day_start = calendar.timestamp_ntz_literal(day)
        next_day_start = calendar.timestamp_ntz_literal(day + timedelta(days=1))
        items_df = items_df.filter(
            (F.col("assessment_date") >= day_start)
            & (F.col("assessment_date") < next_day_start)
        )
    return items_df
