"""Streaming rollups of weekly vitals and claims per resident."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions import calendar
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import claims, vitals
from panelrisk.operators.selection import drop_incomplete
from panelrisk.sources.clustering import BY_RESIDENT_WEEK
from panelrisk.sources.ledger import KeyedTable, Ledger
from panelrisk.sources.schemas import INCIDENTS, VITALS
from panelrisk.streaming.job import StreamJob

VITALS_SCHEMA = (
    "resident_id string, vital_type string, value double, measured_at timestamp_ntz"
)
INCIDENTS_SCHEMA = "incident_id string, resident_id string, facility_id string, incident_type string, occurred_at timestamp_ntz"


class WeeklyRollup(StreamJob):
    """Recomputes the resident-weeks affected by each micro-batch, using the same operator as the batch job.

    These are two-level aggregations and late data can change either level, so every event must be retained. That is
    too much for a state store, so events are written to Parquet and only the affected resident-weeks are read back.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._events = Ledger(spark, self.path("events"), clustering=BY_RESIDENT_WEEK)
        self._weeks = KeyedTable(spark, self.path("weeks"), RESIDENT_WEEK_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(batch_df, batch_id)
        self._weeks.upsert(self.roll_up(self._events.touched_by(batch_id)), batch_id)
        self._events.clean_up()

    def result(self) -> DataFrame:
        return self._weeks.read()

    @abstractmethod
    def roll_up(self, events_df: DataFrame) -> DataFrame:
        """Aggregate the full event history of a set of resident-weeks into result rows."""


class WeeklyVitals(WeeklyRollup):
    """Timestamp count, mean and standard deviation per resident, week and vital type.

    The input stream uses :data:`VITALS_SCHEMA`.
    """

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return drop_incomplete(
            vitals.filter_valid_readings(VITALS.conform(readings_df)), "value"
        ).select(
            "resident_id",
            calendar.week_start("measured_at").alias("week_start"),
            "measured_at",
            "vital_type",
            "value",
        )

    def roll_up(self, events_df: DataFrame) -> DataFrame:
        return vitals.weekly_by_type(events_df)


class WeeklyClaims(WeeklyRollup):
    """Distinct incidents and their types per resident and week, from a stream of :data:`INCIDENTS_SCHEMA`."""

    def transform(self, incidents_df: DataFrame) -> DataFrame:
        return claims.clean_reports(INCIDENTS.conform(incidents_df)).select(
            *RESIDENT_WEEK_KEYS, "incident_id", "incident_type"
        )

    def roll_up(self, events_df: DataFrame) -> DataFrame:
        return claims.aggregate_weekly_incidents(events_df)
