"""Profiling queries on the raw clinical tables, before any cleaning or filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs import audit, profiles
from panelrisk.operators import profiling
from panelrisk.operators.distributions import approximate_quantiles
from panelrisk.operators.selection import drop_incomplete
from panelrisk.sources.schemas import (
    ADMISSIONS,
    ASSESSMENTS,
    INCIDENTS,
    RESIDENTS,
    TRANSFERS,
    VITALS,
)
from panelrisk.sources.storage import new_work_dir
from panelrisk.sources.tables import read_table, union_tables

CLINICAL_TABLES = tuple(
    table.name
    for table in (RESIDENTS, VITALS, ASSESSMENTS, INCIDENTS, ADMISSIONS, TRANSFERS)
)


def profile_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile report for the residents table and return its summary."""
    return profiles.profile_residents(
        spark, data_dir, new_work_dir(spark, "residents-profile")
    )["summary"]


def profile_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile report for the incidents table and return its summary."""
    return profiles.profile_incidents(
        spark, data_dir, new_work_dir(spark, "incidents-profile")
    )["summary"]


def profile_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile report for the vitals table and return its summary."""
    return profiles.profile_vitals(
        spark, data_dir, new_work_dir(spark, "vitals-profile")
    )["summary"]


def audit_clinical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grain and referential integrity violations per clinical table and rule. Save failing rows for review."""
    return audit.audit_tables(spark, data_dir, new_work_dir(spark, "audit"))


def resident_coverage(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = CLINICAL_TABLES
) -> DataFrame:
    """Return the exact number of distinct residents in each clinical table."""
    return union_tables(
        {
            name: profiling.resident_count(read_table(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )


def approx_resident_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly row count and approximate distinct resident count for each event table."""
    time_cols = {
        VITALS: "measured_at",
        ASSESSMENTS: "assessment_date",
        INCIDENTS: "occurred_at",
    }
    estimates = {
        table.name: profiling.estimate_monthly_residents(
            table.read(spark, data_dir), time_col
        )
        for table, time_col in time_cols.items()
    }
    return union_tables(estimates, "table_name")


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, incidents and measurements per calendar month."""
    time_cols = {
        RESIDENTS: "admission_date",
        INCIDENTS: "occurred_at",
        VITALS: "measured_at",
    }
    volumes = {
        table.name: profiling.monthly_volume(table.read(spark, data_dir), time_col)
        for table, time_col in time_cols.items()
    }
    return union_tables(volumes, "table_name")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent incident types, incident locations and vital types."""
    incidents = INCIDENTS.read(spark, data_dir)
    sources = {
        "incident_type": incidents,
        "incident_location": incidents,
        "vital_type": VITALS.read(spark, data_dir),
    }
    return union_tables(
        {name: profiling.top_labels(df, name) for name, df in sources.items()},
        "column_name",
    )


def incident_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weekday and by hour of day."""
    counts = profiling.weekday_and_hour(INCIDENTS.read(spark, data_dir), "occurred_at")
    return counts.withColumnRenamed("row_count", "incident_count")


def admission_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of age at admission with 40 equal-width bins."""
    return profiling.admission_age_histogram(RESIDENTS.read(spark, data_dir))


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram, median and 90th percentile of length of stay for completed stays."""
    return profiling.stay_length_distribution(RESIDENTS.read(spark, data_dir))


def vital_value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of measured values and diastolic blood pressure, each with 50 equal-width bins."""
    return profiling.compute_reading_histograms(VITALS.read(spark, data_dir))


def monitoring_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram, median and 90th percentile of the number of measurements per resident."""
    return profiling.rows_per_resident_distribution(VITALS.read(spark, data_dir))


def approx_vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles per vital type, to reveal outliers and unit errors."""
    readings = drop_incomplete(VITALS.read(spark, data_dir), "vital_type")
    return approximate_quantiles(
        readings,
        ["vital_type"],
        "value",
        {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
