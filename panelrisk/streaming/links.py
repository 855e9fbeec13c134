"""Link streaming incidents to streaming hospital admissions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.operators import linking
from panelrisk.operators.claims import clean_reports
from panelrisk.operators.selection import drop_incomplete, join_skewed_lookup
from panelrisk.session import run_concurrently
from panelrisk.sources.clustering import BY_RESIDENT
from panelrisk.sources.ledger import Ledger
from panelrisk.sources.schemas import ADMISSIONS, INCIDENTS
from panelrisk.streaming.job import StreamJob

ADMISSIONS_SCHEMA = (
    "admission_id string, resident_id string, facility_id string, "
    "effective_date timestamp_ntz, ineffective_date timestamp_ntz"
)


class HospitalLinks(StreamJob):
    """Maintains one row per linked incident-admission pair, regardless of arrival order.

    Late data is never dropped, so both inputs must be retained indefinitely, which is too much for a state store.
    Instead, rows are deduplicated into Parquet, and each micro-batch is joined to the stored rows for its residents.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._points, self._reaches = (
            Ledger(spark, self.path(name), clustering=BY_RESIDENT)
            for name in ("incidents", "admissions")
        )
        self._links = Ledger(spark, self.path("links"), fold=_deduplicate_links)

    def transform(self, incidents_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
        points_df = linking.build_incident_points(
            clean_reports(INCIDENTS.conform(incidents_df))
        )
        episodes_df = drop_incomplete(
            ADMISSIONS.conform(admissions_df), "episode_id", "resident_id", "start_at"
        )
        intervals_df = linking.build_episode_intervals(episodes_df).select(
            F.struct("*").alias("reach")
        )
        return points_df.select(F.struct("*").alias("point")).unionByName(
            intervals_df, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_new_rows(ledger: Ledger, struct_col: str) -> DataFrame:
            df = (
                drop_incomplete(batch_df, struct_col)
                .select(f"{struct_col}.*")
                .distinct()
            )
            new_df = (
                join_skewed_lookup(df, ledger.read(among=df), df.columns, "anti")
                if batch_id > 0
                else df
            )
            return ledger.append(new_df, batch_id)

        join_sides = {self._points: "point", self._reaches: "reach"}
        points_df, intervals_df = run_concurrently(
            self.spark, [partial(append_new_rows, *side) for side in join_sides.items()]
        )
        pairs_df = linking.range_join_pairs(
            (points_df, self._reaches.read(among=points_df)),
            (self._points.read(among=intervals_df), intervals_df),
        )
        self._links.append(_add_link_attributes(pairs_df), batch_id)
        for ledger in join_sides:
            ledger.clean_up()

    def result(self) -> DataFrame:
        return self._links.read()


def _add_link_attributes(pairs_df: DataFrame) -> DataFrame:
    incident_time = F.col("at")
    start, end = (calendar.epoch_micros(F.col(name)) for name in ("start_at", "end_at"))
    return pairs_df.select(
        "incident_id",
        F.col("episode_id").alias("admission_id"),
        F.col("start_at").alias("admitted_at"),
        incident_time.between(start, F.coalesce(end, incident_time)).alias("under_way"),
        (incident_time <= start).alias("followed"),
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return links.groupBy("incident_id", "admission_id").agg(
        F.min("admitted_at").alias("admitted_at"),
        F.bool_or("under_way").alias("under_way"),
        F.bool_or("followed").alias("followed"),
    )
