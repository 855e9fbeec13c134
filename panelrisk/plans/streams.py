"""Queries that replay stored tables through the streaming jobs and return the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs.training import train_model
from panelrisk.sources.replay import replay_as_stream
from panelrisk.sources.schemas import (
    ADMISSIONS,
    HISTORY_TABLE,
    INCIDENTS,
    STRATEGY_PREDICTIONS_TABLE,
    VITALS,
)
from panelrisk.sources.storage import new_work_dir
from panelrisk.sources.tables import read_table, table_path
from panelrisk.streaming.links import ADMISSIONS_SCHEMA, HospitalLinks
from panelrisk.streaming.rollups import (
    INCIDENTS_SCHEMA,
    VITALS_SCHEMA,
    WeeklyClaims,
    WeeklyVitals,
)
from panelrisk.streaming.savings import DECISIONS_SCHEMA, StrategySavings
from panelrisk.streaming.scoring import LiveScoring


def stream_weekly_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the vitals stream into weekly statistics per resident and vital type."""
    job = WeeklyVitals(spark, new_work_dir(spark, "vitals-stream"))
    return job.catch_up(
        _replay_table(spark, data_dir, VITALS.name, VITALS_SCHEMA, "created_at")
    )


def stream_weekly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly claim counts and types per resident, handling late and duplicate reports."""
    job = WeeklyClaims(spark, new_work_dir(spark, "claims-stream"))
    return job.catch_up(
        _replay_table(spark, data_dir, INCIDENTS.name, INCIDENTS_SCHEMA, "created_at")
    )


def stream_hospital_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the incident and admission streams to find incidents that involve a hospital stay."""
    return HospitalLinks(spark, new_work_dir(spark, "links-stream")).catch_up(
        _replay_table(spark, data_dir, INCIDENTS.name, INCIDENTS_SCHEMA, "created_at"),
        _replay_table(
            spark, data_dir, ADMISSIONS.name, ADMISSIONS_SCHEMA, "created_at"
        ),
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of resident-weeks with one saved model and return expected claims per week and facility."""
    model_dir = new_work_dir(spark, "model")
    train_model(spark, table_path(data_dir, HISTORY_TABLE), model_dir)
    job = LiveScoring(spark, new_work_dir(spark, "scoring-stream"), model_dir)
    return job.catch_up(
        _replay_table(spark, data_dir, HISTORY_TABLE, job.schema, "week_start")
    )


def stream_strategy_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the stream of decisions and outcomes into weekly cost and savings per strategy."""
    job = StrategySavings(spark, new_work_dir(spark, "savings-stream"))
    return job.catch_up(
        _replay_table(
            spark, data_dir, STRATEGY_PREDICTIONS_TABLE, DECISIONS_SCHEMA, "week_start"
        )
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, schema: str, arrival_col: str
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table),
        schema,
        arrival_col,
        new_work_dir(spark, f"{table}-landing"),
    )
