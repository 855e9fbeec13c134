"""Build the resident-week panel and its next-week labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.calendar import Period
from panelrisk.functions.naming import column
from panelrisk.functions.numbers import to_indicator
from panelrisk.names import CLAIM_TARGET, NO_CLAIM, RESIDENT_WEEK_KEYS, TYPE_TARGET
from panelrisk.operators import claims
from panelrisk.operators.selection import drop_incomplete, join_skewed_lookup
from panelrisk.operators.stays import SPINE_COLUMNS, expand_weeks, build_week_spans
from panelrisk.operators.vitals import find_vital_types, weekly_wide

MODELLING_PERIOD = Period(date(2023, 10, 1), date(2024, 12, 30))

_UNSALTED_BUCKET = -1
_STAY_END_KEYS = ["resident_id", "last_week"]


def assemble(
    spine: DataFrame, weekly_vitals: DataFrame, weekly_outcomes: DataFrame
) -> DataFrame:
    """Join weekly vitals and claim outcomes to the spine. Events outside the spine's weeks are dropped."""
    no_claim_defaults = {
        "claim_count": 0,
        "is_claim_week": 0,
        "incident_type_list": NO_CLAIM,
        "incident_type_primary": NO_CLAIM,
    }
    events = weekly_vitals.join(
        weekly_outcomes.drop("week_end"), RESIDENT_WEEK_KEYS, "full"
    )
    return join_skewed_lookup(spine, events, RESIDENT_WEEK_KEYS).fillna(
        no_claim_defaults
    )


def label_weeks(stays: DataFrame, period: Period, strict: bool = False) -> DataFrame:
    """Return the spine rows that can be labelled, each with the ``label_week`` that its targets describe.

    By default this is the week of the resident's next row, ordered by week, facility and age with nulls last.
    After a gap it is the week the resident returns, and where stays overlap it is the current week for all rows but
    the last. With ``strict`` it is always the next calendar week, and rows without one are dropped.
    """
    spans = build_week_spans(drop_incomplete(stays, "resident_id"), period)
    if strict:
        return _weeks_with_consecutive_label_week(spans)

    # Among stays with the same span, only the last can be a week's last row. Selecting it per input partition first
    # keeps the unsalted bucket small, even when stays are heavily skewed towards one resident.
    reverse_order = [
        F.desc_nulls_first("facility_id"),
        F.asc_nulls_first("date_of_birth"),
    ]
    span_window = Window.partitionBy(
        "resident_id", "first_week", "last_week", "lane"
    ).orderBy(*reverse_order)
    week_window = Window.partitionBy(*RESIDENT_WEEK_KEYS, "lane").orderBy(
        *reverse_order
    )
    salt = F.col("lane")
    salted = join_skewed_lookup(
        spans.withColumn("lane", F.spark_partition_id()),
        _find_resumption_weeks(spans),
        _STAY_END_KEYS,
    )
    salted = salted.withColumn(
        "lane",
        F.when(F.row_number().over(span_window) == 1, _UNSALTED_BUCKET).otherwise(salt),
    )
    is_last_in_week = (salt == _UNSALTED_BUCKET) & (
        F.row_number().over(week_window) == 1
    )
    label_week = F.when(is_last_in_week, _next_week_present()).otherwise(
        F.col("week_start")
    )
    eligible_weeks = expand_weeks(salted).filter(_next_week_present().isNotNull())
    return eligible_weeks.select(*SPINE_COLUMNS, label_week.alias("label_week"))


def _weeks_with_consecutive_label_week(spans: DataFrame) -> DataFrame:
    next_week = calendar.next_week("week_start")
    weeks = expand_weeks(
        join_skewed_lookup(spans, _find_resumption_weeks(spans), _STAY_END_KEYS)
    )
    return weeks.filter(_next_week_present() == next_week).select(
        *SPINE_COLUMNS, next_week.alias("label_week")
    )


def _next_week_present() -> Column:
    within_stay = F.col("week_start") < F.col("last_week")
    return F.when(within_stay, calendar.next_week("week_start")).otherwise(
        F.col("resumes")
    )


def _find_resumption_weeks(spans: DataFrame) -> DataFrame:
    """Find the next week a resident is present (``resumes``) after each ``last_week`` other than their latest.

    Each window partition has one row per distinct last week, so its size is bounded by the number of weeks.
    """
    latest_first_window = Window.partitionBy("resident_id").orderBy(F.desc("last_week"))
    later_stays_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        spans.groupBy(*_STAY_END_KEYS)
        .agg(F.min("first_week").alias("first_week"))
        .withColumn("earliest", F.min("first_week").over(later_stays_window))
        .filter(F.col("earliest").isNotNull())
        .select(
            *_STAY_END_KEYS,
            F.greatest("earliest", calendar.next_week("last_week")).alias("resumes"),
        )
    )


def attach_targets(spine: DataFrame, reports: DataFrame) -> DataFrame:
    """Add both targets: whether the resident has an incident in ``label_week``, and its primary type."""
    outcomes = claims.compute_primary_types(reports).withColumnRenamed(
        "week_start", "label_week"
    )
    primary_type = F.col("incident_type_primary")
    return (
        join_skewed_lookup(spine, outcomes, ["resident_id", "label_week"])
        .withColumns(
            {
                CLAIM_TARGET: to_indicator(primary_type.isNotNull()),
                TYPE_TARGET: F.coalesce(primary_type, F.lit(NO_CLAIM)),
            }
        )
        .drop("incident_type_primary")
    )


def build_labelled_spine(
    stays: DataFrame, incidents: DataFrame, period: Period, strict: bool = False
) -> DataFrame:
    """Return the rows of :func:`label_weeks` with their targets."""
    reports = claims.clean_reports(incidents.filter(period.covers("occurred_at")))
    return attach_targets(label_weeks(stays, period, strict), reports).drop(
        "label_week"
    )


def build_calendar_labels(
    stays: DataFrame, incidents: DataFrame, period: Period
) -> DataFrame:
    """Build next-calendar-week targets, deduplicated to one row per resident and week across overlapping stays."""
    spans = build_week_spans(
        drop_incomplete(stays, "resident_id"), period
    ).dropDuplicates([*_STAY_END_KEYS, "first_week"])
    weeks = (
        _weeks_with_consecutive_label_week(spans)
        .select(*RESIDENT_WEEK_KEYS, "label_week")
        .distinct()
    )
    reports = claims.clean_reports(incidents.filter(period.covers("occurred_at")))
    return attach_targets(weeks, reports).drop("label_week")


def attach_features(spine: DataFrame, weekly_vitals: DataFrame) -> DataFrame:
    """Join weekly vitals to the spine, placing them after ``SPINE_COLUMNS`` and before any other columns."""
    joined = join_skewed_lookup(spine, weekly_vitals, RESIDENT_WEEK_KEYS)
    extra_cols = spine.drop(*SPINE_COLUMNS).columns
    return joined.select(*map(column, joined.drop(*extra_cols).columns), *extra_cols)


def weekly_dataset(
    stays: DataFrame,
    vitals: DataFrame,
    incidents: DataFrame,
    period: Period = MODELLING_PERIOD,
    vital_types: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the training table: one row per stay and week, with that week's vitals and the next week's targets.

    Incidents are used only for the targets, so outcomes from a row's own week can't leak into its features.
    """
    if vital_types is None:
        vital_types = find_vital_types(vitals)
    features = weekly_wide(vitals.filter(period.covers("measured_at")), vital_types)
    return attach_features(
        build_labelled_spine(stays, incidents, period, strict), features
    )
