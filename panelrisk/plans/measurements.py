"""Queries for vital signs and activities of daily living (ADL) assessments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs import features
from panelrisk.operators import assessments, vitals
from panelrisk.sources.schemas import ASSESSMENTS, VITALS
from panelrisk.sources.storage import new_work_dir
from panelrisk.sources.tables import read_table, table_path


def ingest_vitals_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the string-typed legacy feed into a typed vitals table. Unparseable values become null."""
    return features.ingest_feed(
        spark, table_path(data_dir, "vitals_feed"), new_work_dir(spark, "vitals-feed")
    )


def vitals_per_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the standard vital types to one row per resident and timestamp."""
    return vitals.pivot_by_timestamp(
        VITALS.read(spark, data_dir), vitals.STANDARD_VITAL_TYPES
    )


def weekly_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mean and standard deviation per resident and observed vital type; also write the wide table."""
    return features.write_weekly_vitals(
        spark, data_dir, new_work_dir(spark, "weekly-vitals")
    )["long"]


def weekly_vitals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resident and week, with mean and standard deviation columns for each observed vital type."""
    return vitals.weekly_wide(VITALS.read(spark, data_dir))


def daily_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean response, mean change and completion rate per resident, day, activity and category."""
    return assessments.compute_daily_metrics(ASSESSMENTS.read(spark, data_dir))


def daily_assessments_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metrics to one row per resident and assessment day, with a fixed schema for the standard activities."""
    group_keys = ["resident_id", "assessment_day"]
    return assessments.pivot_metrics(
        daily_assessments(spark, data_dir),
        group_keys,
        assessments.build_pivot_columns(),
    )


def weekly_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly assessment metrics per resident, activity and category; also write the wide table."""
    return features.write_weekly_assessments(
        spark, data_dir, new_work_dir(spark, "weekly-assessments")
    )["long"]


def weekly_assessments_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resident and week, with a column for each metric, activity and category that has values."""
    return features.write_weekly_assessments(
        spark, data_dir, new_work_dir(spark, "weekly-assessments")
    )["wide"]


def assessment_drilldown(
    spark: SparkSession,
    data_dir: str,
    resident_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the 20 latest assessment items for a resident and day, defaulting to the pair with the most items."""
    return assessments.get_drilldown_items(
        read_table(spark, data_dir, ASSESSMENTS.name), resident_id, day
    )
