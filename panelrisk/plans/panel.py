"""Queries for the resident-week panel over the modelling period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.jobs.features import build_dataset
from panelrisk.jobs.refresh import IncrementalDataset
from panelrisk.operators import (
    assessments,
    claims,
    panel,
    pricing,
    screening,
    stays,
    vitals,
)
from panelrisk.operators.panel import MODELLING_PERIOD
from panelrisk.operators.vitals import STANDARD_VITAL_TYPES
from panelrisk.sources.schemas import (
    ASSESSMENTS,
    INCIDENTS,
    INJURIES,
    RESIDENTS,
    VITALS,
    read_hospital_episodes,
)
from panelrisk.sources.storage import new_work_dir

FIRST_BUILD_DAY = date(2024, 10, 1)


def build_weekly_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: one row per stay and week, with vitals and next-week claim labels."""
    return build_dataset(
        spark,
        data_dir,
        new_work_dir(spark, "weekly-dataset"),
        vital_types=STANDARD_VITAL_TYPES,
    )


def refresh_weekly_dataset(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_BUILD_DAY
) -> DataFrame:
    """Build the training table from records created before ``cutoff_date``, then incrementally merge the rest."""
    readings = VITALS.read(spark, data_dir)
    incidents = INCIDENTS.read(spark, data_dir)
    before_cutoff = (
        F.col("created_at") < calendar.timestamp_ntz_literal(cutoff_date)
    ).eqNullSafe(True)
    dataset = IncrementalDataset(spark, new_work_dir(spark, "refreshed-dataset"))
    residents = RESIDENTS.read(spark, data_dir)
    dataset.build(
        residents,
        readings.filter(before_cutoff),
        incidents.filter(before_cutoff),
        vital_types=STANDARD_VITAL_TYPES,
    )
    dataset.merge(1, readings.filter(~before_cutoff), incidents.filter(~before_cutoff))
    return dataset.read()


def assemble_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stay and week with same-week vitals and claim outcomes. For analysis only, not training."""
    readings = VITALS.read(spark, data_dir).filter(
        MODELLING_PERIOD.covers("measured_at")
    )
    # Filter to the period after enrichment, because a report outside it can add links to one inside it.
    claim_records = claims.enrich_reports(
        claims.clean_reports(INCIDENTS.read(spark, data_dir)),
        INJURIES.read(spark, data_dir),
        read_hospital_episodes(spark, data_dir),
    )
    return panel.assemble(
        stays.build_week_spine(_load_stays(spark, data_dir), MODELLING_PERIOD),
        vitals.weekly_wide(readings, STANDARD_VITAL_TYPES),
        claims.aggregate_weekly_outcomes(
            claim_records.filter(MODELLING_PERIOD.covers("incident_at"))
        ),
    )


def next_week_labels_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels from the next calendar week only, unaffected by gaps or overlaps between stays."""
    return panel.build_calendar_labels(
        _load_stays(spark, data_dir), INCIDENTS.read(spark, data_dir), MODELLING_PERIOD
    )


def next_week_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly fraction of stays with a next-week claim directly from enrolments and incidents."""
    labelled_spine = panel.build_labelled_spine(
        _load_stays(spark, data_dir), INCIDENTS.read(spark, data_dir), MODELLING_PERIOD
    )
    return screening.compute_claim_rates(labelled_spine, "week_start")


def facility_claim_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency and cost per resident-week of exposure for each facility and month."""
    reports = claims.clean_reports(
        INCIDENTS.read(spark, data_dir).filter(MODELLING_PERIOD.covers("occurred_at"))
    )
    spine = stays.build_week_spine(_load_stays(spark, data_dir), MODELLING_PERIOD)
    return pricing.compute_facility_costs(
        spine, claims.aggregate_weekly_incidents(reports)
    )


def assessment_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weekly assessment metrics with next-week claim labels to screen them as candidate features."""
    assessment_items = ASSESSMENTS.read(spark, data_dir).filter(
        MODELLING_PERIOD.covers("assessment_date")
    )
    weekly_metrics = assessments.compute_weekly_metrics(
        assessments.compute_daily_metrics(assessment_items)
    )
    return screening.compute_assessment_correlations(
        weekly_metrics, next_week_labels_strict(spark, data_dir)
    )


def _load_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.resolve_stays(RESIDENTS.read(spark, data_dir))
