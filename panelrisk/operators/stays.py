"""Derive stays from enrolments and expand them into the calendar weeks they overlap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.calendar import Period
from panelrisk.operators.selection import drop_incomplete

SPINE_COLUMNS = ["resident_id", "facility_id", "week_start", "week_end", "resident_age"]


def get_latest_date(residents: DataFrame) -> date:
    """Return the latest timestamp of any admitted enrolment, including those that end before they begin."""
    latest = F.max(F.greatest("admission_date", "discharge_date", "deceased_date"))
    return (
        drop_incomplete(residents, "admission_date").agg(latest).first()[0] or date.min
    )


def resolve_stays(
    residents: DataFrame, cutoff: date | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive an ``end_date`` for each admitted enrolment: the earlier of discharge and death.

    A stay with neither is marked ``is_open`` and ends at ``cutoff``, which defaults to :func:`get_latest_date`.
    Stays that end before they begin are dropped. ``keep`` lists additional columns to pass through.
    """
    cutoff = cutoff or get_latest_date(residents)
    known_end = F.least("discharge_date", "deceased_date")
    return (
        drop_incomplete(residents, "admission_date")
        .select(
            "resident_id",
            "facility_id",
            "date_of_birth",
            "admission_date",
            F.coalesce(known_end, calendar.timestamp_ntz_literal(cutoff)).alias(
                "end_date"
            ),
            known_end.isNull().alias("is_open"),
            *keep,
        )
        .filter(F.col("end_date") >= F.col("admission_date"))
    )


def age_at_admission_days() -> Column:
    """Return the number of whole days from birth to admission."""
    return calendar.elapsed_days(F.col("date_of_birth"), F.col("admission_date"))


def stay_days() -> Column:
    """Return whole days from admission to discharge: negative if the dates are swapped, null if not discharged."""
    return calendar.elapsed_days(F.col("admission_date"), F.col("discharge_date"))


def compute_stay_durations(residents: DataFrame) -> DataFrame:
    """Compute age at admission in years and length of stay in days for every enrolment."""
    return residents.select(
        "resident_id",
        "facility_id",
        "admission_date",
        (age_at_admission_days() / calendar.DAYS_PER_YEAR).alias("age_at_admission"),
        stay_days().alias("stay_days"),
    )


def build_week_spans(
    stays: DataFrame, period: Period | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each stay with the Mondays of its ``first_week`` and ``last_week``, clipped to ``period``."""
    first_week = calendar.week_start("admission_date")
    last_week = calendar.week_start("end_date")
    if period is not None:
        first_week = F.greatest(first_week, F.lit(period.first_monday))
        last_week = F.least(last_week, F.lit(period.last_monday))
    return stays.select(
        "resident_id",
        "facility_id",
        "date_of_birth",
        first_week.alias("first_week"),
        last_week.alias("last_week"),
        *keep,
    ).filter(F.col("first_week") <= F.col("last_week"))


def expand_weeks(spans: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_week_spans` into one row per week, with the resident's age as of Monday."""
    offsets = F.sequence(F.lit(0), F.datediff("last_week", "first_week"), F.lit(7))
    week_start_ts = F.col("week_start").cast("timestamp_ntz")
    return (
        spans.withColumn("offset", F.explode(offsets))
        .withColumn("week_start", F.date_add("first_week", "offset"))
        .withColumns(
            {
                "week_end": calendar.week_end("week_start"),
                "resident_age": calendar.elapsed_years(
                    F.col("date_of_birth"), week_start_ts
                ),
            }
        )
        .drop("offset")
    )


def build_week_spine(stays: DataFrame, period: Period | None = None) -> DataFrame:
    """Build a spine with one row per stay and overlapping week, including partial first and last weeks."""
    return expand_weeks(build_week_spans(stays, period)).select(*SPINE_COLUMNS)
