"""Data profiling jobs. Each report is a directory of small tables: a one-row ``summary`` and one table per chart.

A section is skipped if the input table is missing any of its required columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions import calendar
from panelrisk.operators import profiling, screening
from panelrisk.sources import storage
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS, VITALS, read_weekly_dataset
from panelrisk.sources.tables import write_tables

Report = dict[str, DataFrame]
Section = tuple[Sequence[str], Callable[[DataFrame], DataFrame]]

_DISTINCT_COUNT_COLUMNS = {
    "unique_residents": "resident_id",
    "unique_facilities": "facility_id",
}


def profile_residents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    time_formats: Sequence[str] = (),
) -> Report:
    """Profile resident counts, date ranges, age at admission, monthly admissions and length of stay."""
    time_cols = {
        name: f"{name}_date" for name in ("admission", "discharge", "deceased")
    }
    sections = {
        "summary": (
            [],
            partial(
                profiling.table_summary, ids=_DISTINCT_COUNT_COLUMNS, times=time_cols
            ),
        ),
        "admission_ages": (
            ["date_of_birth", "admission_date"],
            profiling.admission_age_histogram,
        ),
        "monthly_volume": _monthly_volume_section("admission_date"),
        "stay_lengths": (
            ["admission_date", "discharge_date"],
            profiling.stay_length_distribution,
        ),
    }
    return _write_report(
        RESIDENTS.read(spark, data_dir, time_formats, only_present=True),
        sections,
        output_dir,
    )


def profile_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    time_formats: Sequence[str] = (),
) -> Report:
    """Profile distinct counts, time range, monthly volume, top types and locations, and counts by weekday and hour."""
    id_cols = {"unique_incidents": "incident_id", **_DISTINCT_COUNT_COLUMNS}
    sections = {
        "summary": (
            [],
            partial(
                profiling.table_summary, ids=id_cols, times={"occurred": "occurred_at"}
            ),
        ),
        "monthly_volume": _monthly_volume_section("occurred_at"),
        "top_types": _top_labels_section("incident_type"),
        "top_locations": _top_labels_section("incident_location"),
        "weekday_and_hour": (
            ["occurred_at"],
            partial(profiling.weekday_and_hour, time="occurred_at"),
        ),
    }
    return _write_report(
        INCIDENTS.read(spark, data_dir, time_formats, only_present=True),
        sections,
        output_dir,
    )


def profile_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    time_formats: Sequence[str] = (),
) -> Report:
    """Profile distinct counts, time range, monthly volume, top types, value histograms and readings per resident.

    The table is scanned twice: once to pre-aggregate it for all sections, and once to compute histogram bin counts.
    """
    vitals = VITALS.read(spark, data_dir, time_formats, only_present=True)
    group_cols = [
        name
        for name in ("resident_id", "facility_id", "vital_type")
        if name in vitals.columns
    ]
    range_cols = [
        name
        for name in ("measured_at", *profiling.READING_COLUMNS)
        if name in vitals.columns
    ]
    month_cols = (
        [calendar.month_start("measured_at").alias("month")]
        if "measured_at" in range_cols
        else []
    )
    aggregated_df = storage.checkpoint(
        profiling.pre_aggregate(vitals, [*group_cols, *month_cols], range_cols)
    )
    id_cols = {**_DISTINCT_COUNT_COLUMNS, "unique_vital_types": "vital_type"}
    sections = {
        "summary": (
            [],
            partial(
                profiling.table_summary, ids=id_cols, times={"measured": "measured_at"}
            ),
        ),
        "monthly_volume": _monthly_volume_section("measured_at"),
        "top_types": _top_labels_section("vital_type"),
        "value_histograms": (
            [],
            lambda df: profiling.compute_reading_histograms(vitals, extremes=df),
        ),
        "monitoring_intensity": (
            ["resident_id"],
            profiling.rows_per_resident_distribution,
        ),
    }
    return _write_report(aggregated_df, sections, output_dir)


def profile_dataset(spark: SparkSession, dataset: str, output_dir: str) -> Report:
    """Profile a training table's size, label prevalence, missingness, claim rates and types, and target correlations."""
    sections = {
        "summary": ([], screening.target_summary),
        "missingness": ([], profiling.missingness),
        "weekly_claim_rate": (
            [],
            lambda df: screening.compute_claim_rates(df, "week_start"),
        ),
        "top_claim_types": ([], screening.top_claim_types),
        "target_correlations": ([], screening.target_correlations),
    }
    return _write_report(read_weekly_dataset(spark, dataset), sections, output_dir)


def _monthly_volume_section(time: str) -> Section:
    return [time], partial(profiling.monthly_volume, time=time)


def _top_labels_section(labels: str) -> Section:
    return [labels], partial(profiling.top_labels, labels=labels)


def _write_report(
    df: DataFrame, sections: Mapping[str, Section], output_dir: str
) -> Report:
    tables = {
        name: build(df)
        for name, (required_cols, build) in sections.items()
        if set(required_cols) <= set(df.columns)
    }
    return write_tables(df.sparkSession, tables, output_dir)
