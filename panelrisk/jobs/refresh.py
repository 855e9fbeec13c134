"""Incremental refresh of the weekly dataset for late-arriving measurements and incidents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.calendar import Period
from panelrisk.functions.naming import column
from panelrisk.names import CLAIM_TARGET, RESIDENT_WEEK_KEYS, TYPE_TARGET
from panelrisk.operators import panel
from panelrisk.operators.claims import clean_reports
from panelrisk.operators.stays import resolve_stays
from panelrisk.operators.vitals import (
    find_vital_types,
    filter_valid_readings,
    weekly_wide,
)
from panelrisk.session import run_concurrently
from panelrisk.sources import storage
from panelrisk.sources.clustering import BY_RESIDENT_WEEK, Clustering
from panelrisk.sources.ledger import KeyedTable, Ledger

_LABEL_WEEK_CLUSTERING = Clustering("resident_id", "label_week")


class IncrementalDataset:
    """A weekly training table that matches a full rebuild while recomputing only the affected rows.

    The initial build is batch 0 and freezes the stays, period and vital types. Incremental batches are numbered
    from 1. Reapplying a completed batch is a no-op, and rerunning an interrupted batch completes it.
    A merge looks up the affected resident-weeks without a full scan of any stored table.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._settings_file = storage.join(base_dir, "settings.json")
        self._spine, self._readings, self._reports = (
            Ledger(spark, storage.join(base_dir, name), clustering=BY_RESIDENT_WEEK)
            for name in ("spine", "readings", "reports")
        )
        self._labelled_by = Ledger(
            spark,
            storage.join(base_dir, "label_weeks"),
            clustering=_LABEL_WEEK_CLUSTERING,
        )
        self._rows = KeyedTable(
            spark, storage.join(base_dir, "dataset"), RESIDENT_WEEK_KEYS
        )

    def build(
        self,
        residents: DataFrame,
        vitals: DataFrame,
        incidents: DataFrame,
        period: Period = panel.MODELLING_PERIOD,
        vital_types: Sequence[str] | None = None,
    ) -> None:
        """Build and write the dataset from the initial batch."""
        if self._rows.version >= 0:
            return
        vital_types = (
            find_vital_types(vitals) if vital_types is None else list(vital_types)
        )
        settings = {
            "start": period.start.isoformat(),
            "end": period.end.isoformat(),
            "vital_types": vital_types,
        }
        storage.write_json(self._spark, self._settings_file, settings)

        readings, reports = self._record(0, vitals, incidents, period)
        labelled_df = panel.attach_targets(
            panel.label_weeks(resolve_stays(residents), period), reports
        )
        labelled_df = storage.checkpoint(
            labelled_df.withColumn("first_target_claim", F.col(CLAIM_TARGET))
        )
        # Most rows take their label from the next week, so only rows at a gap or overlap need to be indexed.
        irregular_weeks = labelled_df.filter(
            F.col("label_week") != calendar.next_week("week_start")
        )
        label_weeks = irregular_weeks.select(
            *RESIDENT_WEEK_KEYS, "label_week"
        ).distinct()
        self._append(
            {
                self._spine: labelled_df.drop(CLAIM_TARGET, TYPE_TARGET),
                self._labelled_by: label_weeks,
            },
            0,
        )
        self._rows.upsert(
            panel.attach_features(labelled_df, weekly_wide(readings, vital_types)), 0
        )

    def merge(self, batch_id: int, vitals: DataFrame, incidents: DataFrame) -> None:
        """Merge an incremental batch, accepting arbitrarily late records."""
        last_batch_id = self._rows.version
        if batch_id <= last_batch_id:
            return
        if batch_id != last_batch_id + 1 or last_batch_id < 0:
            raise ValueError(
                f"Delivery {batch_id} can't be merged before delivery {last_batch_id + 1} is complete"
            )
        settings = storage.read_json(self._spark, self._settings_file)
        period = Period(
            date.fromisoformat(settings["start"]), date.fromisoformat(settings["end"])
        )
        new_readings, new_reports = self._record(batch_id, vitals, incidents, period)

        affected_keys = self._spine.search_for(
            new_readings.select(*RESIDENT_WEEK_KEYS).union(
                self._relabelled(new_reports)
            )
        )
        stale_df = storage.checkpoint(self._spine.read(among=affected_keys))

        reports = self._reports.read(
            among=stale_df.select(
                "resident_id", F.col("label_week").alias("week_start")
            )
        )
        features = weekly_wide(
            self._readings.touched_by(batch_id, affected_keys), settings["vital_types"]
        )
        self._rows.upsert(
            panel.attach_features(panel.attach_targets(stale_df, reports), features),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current dataset. ``first_target_claim`` holds each row's claim label from the initial build."""
        df = self._rows.read()
        return df.select(
            *map(column, df.drop("label_week", "first_target_claim").columns),
            "first_target_claim",
        )

    def _relabelled(self, reports: DataFrame) -> DataFrame:
        """Return the resident-week keys whose targets may be affected by ``reports``."""
        previous_weeks = reports.select(
            "resident_id", F.date_sub("week_start", 7).alias("week_start")
        )
        irregular_weeks = self._labelled_by.read(
            among=reports.withColumnRenamed("week_start", "label_week")
        )
        return previous_weeks.union(irregular_weeks.select(*RESIDENT_WEEK_KEYS))

    def _record(
        self, batch_id: int, vitals: DataFrame, incidents: DataFrame, period: Period
    ) -> list[DataFrame]:
        """Write the batch's cleaned readings and reports for use in later merges."""
        readings = filter_valid_readings(
            vitals.filter(period.covers("measured_at"))
        ).select(
            "resident_id",
            calendar.week_start("measured_at").alias("week_start"),
            "measured_at",
            "vital_type",
            "value",
            "dystolic_value",
        )
        reports = clean_reports(incidents.filter(period.covers("occurred_at"))).select(
            *RESIDENT_WEEK_KEYS, "incident_type"
        )
        return self._append(
            {self._readings: readings, self._reports: reports}, batch_id
        )

    def _append(
        self, entries: Mapping[Ledger, DataFrame], batch_id: int
    ) -> list[DataFrame]:
        return run_concurrently(
            self._spark,
            [partial(ledger.append, df, batch_id) for ledger, df in entries.items()],
        )
