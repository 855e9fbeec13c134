"""Queries for incidents and their claim outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs.register import IncidentRegister
from panelrisk.operators import claims, linking, pricing
from panelrisk.sources.replay import split_by_arrival_date
from panelrisk.sources.schemas import INCIDENTS, INJURIES, read_hospital_episodes
from panelrisk.sources.storage import new_work_dir


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incident reports with normalized incident types and calendar columns."""
    return claims.with_calendar_columns(_reports(spark, data_dir))


def price_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's free-text incident type to a claim group and standard cost."""
    reports = INCIDENTS.read(spark, data_dir).select("incident_id", "incident_type")
    return pricing.price_claims(reports, "incident_type")


def conform_hospital_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union hospital admissions and transfers into one interval table with a common schema."""
    return read_hospital_episodes(spark, data_dir)


def injuries_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct injuries per incident."""
    return claims.count_injuries(INJURIES.read(spark, data_dir))


def link_hospital_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each incident to admissions and transfers that were ongoing or started within the next seven days."""
    return linking.link_episodes(
        _reports(spark, data_dir), read_hospital_episodes(spark, data_dir)
    )


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build claim records by enriching incident reports with injury and hospital episode counts."""
    return _load_claim_records(spark, data_dir).drop("week_start", "created_at")


def weekly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, claim types, injuries and hospital episodes per resident and week."""
    return claims.aggregate_weekly_outcomes(_load_claim_records(spark, data_dir))


def upsert_weekly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all reports into an incident register in batches and return weekly counts of the latest records."""
    register = IncidentRegister(spark, new_work_dir(spark, "incident-register"))
    for batch in split_by_arrival_date(INCIDENTS.read(spark, data_dir), "created_at"):
        register.apply(batch)
    return register.weekly_claims()


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.clean_reports(INCIDENTS.read(spark, data_dir))


def _load_claim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    injuries = INJURIES.read(spark, data_dir)
    episodes = read_hospital_episodes(spark, data_dir)
    return claims.enrich_reports(_reports(spark, data_dir), injuries, episodes)
