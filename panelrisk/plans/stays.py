"""Queries on resident stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import census, stays
from panelrisk.sources.schemas import RESIDENTS


def resolve_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid stays with a resolved end date. Open stays end at the latest date in the table."""
    return stays.resolve_stays(RESIDENTS.read(spark, data_dir)).drop("date_of_birth")


def stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age at admission and the duration in days for each stay."""
    return stays.compute_stay_durations(RESIDENTS.read(spark, data_dir))


def resident_week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stay and week over the full date range, with the resident's age."""
    return stays.build_week_spine(stays.resolve_stays(RESIDENTS.read(spark, data_dir)))


def facility_census_flow(
    spark: SparkSession, data_dir: str, baseline_weeks: int = 8
) -> DataFrame:
    """Compute weekly admissions, discharges, deaths, census, mean age and turnover spike ratio per facility."""
    return census.compute_census_flow(RESIDENTS.read(spark, data_dir), baseline_weeks)
