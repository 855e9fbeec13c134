"""A register of current incidents and their weekly counts, updated incrementally as reports are amended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import claims
from panelrisk.operators.selection import drop_incomplete
from panelrisk.sources import storage
from panelrisk.sources.clustering import BY_RESIDENT_WEEK, Clustering
from panelrisk.sources.ledger import KeyedTable, Ledger

# Sort key that orders an incident's reports from oldest to latest. A null created_at sorts first.
_VERSION_ORDER_COLUMNS = [
    "created_at",
    "incident_at",
    "resident_id",
    "incident_type",
    "week_start",
    "facility_id",
]
_REPORT_COUNT_KEYS = [*RESIDENT_WEEK_KEYS, "incident_type", "created_at"]


class IncidentRegister:
    """Maintains the latest version of each incident and the derived claims per resident-week.

    The latest version depends only on report contents, so batches can arrive out of order or be replayed.
    Each batch looks up incidents by ID and weekly counts by resident, without a full scan of either table.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        id_clustering = Clustering("incident_id")
        self._incidents = KeyedTable(
            spark,
            storage.join(base_dir, "incidents"),
            id_clustering.columns,
            clustering=id_clustering,
        )
        self._tallies = Ledger(
            spark,
            storage.join(base_dir, "tallies"),
            _sum_count_deltas,
            clustering=BY_RESIDENT_WEEK,
        )
        self._weekly = KeyedTable(
            spark, storage.join(base_dir, "weekly_claims"), RESIDENT_WEEK_KEYS
        )

    def apply(self, incidents: DataFrame) -> None:
        """Upsert a batch of reports and refresh the weekly counts. Also completes a previously interrupted call."""
        self._upsert_incidents(claims.clean_reports(incidents))
        self._update_weeks()

    def incidents(self) -> DataFrame:
        """Return the latest record for each incident ID."""
        return self._incidents.read().drop("replaced")

    def weekly_claims(self) -> DataFrame:
        """Return one row per resident-week that currently has incidents."""
        return self._weekly.read()

    def _upsert_incidents(self, reports: DataFrame) -> None:
        version = self._incidents.version
        new_report = F.col("report")
        old_report = F.col("replaced")
        latest_df = reports.groupBy("incident_id").agg(
            F.max(F.struct(*_VERSION_ORDER_COLUMNS)).alias("report")
        )
        existing_df = (
            self._incidents.read(among=reports) if version >= 0 else reports.limit(0)
        )
        changes = (
            latest_df.join(
                existing_df.select(
                    "incident_id", F.struct(*_VERSION_ORDER_COLUMNS).alias("replaced")
                ),
                "incident_id",
                "left",
            )
            .filter(old_report.isNull() | (new_report > old_report))
            .select("incident_id", "report.*", "replaced")
        )
        self._incidents.upsert(storage.checkpoint(changes), version + 1)

    def _update_weeks(self) -> None:
        """Recompute the resident-weeks affected by incident changes since the weekly table was last written."""
        version = self._incidents.version
        self._tallies.append(self._moves_after(self._tallies.version), version)
        affected_keys = (
            self._moves_after(self._weekly.version)
            .select(*RESIDENT_WEEK_KEYS)
            .distinct()
        )
        weekly_counts = (
            self._tallies.read(among=affected_keys)
            .groupBy(*RESIDENT_WEEK_KEYS, "incident_type")
            .agg(
                F.sum("reports").alias("reports"),
                F.max("created_at").alias("created_at"),
            )
            .groupBy(*RESIDENT_WEEK_KEYS)
            .agg(
                F.sum("reports").alias("claim_count"),
                claims.most_frequent_type().alias("incident_type_primary"),
                F.max("created_at").alias("last_created_at"),
            )
        )
        self._weekly.upsert(weekly_counts, version, covering=affected_keys)

    def _moves_after(self, version: int) -> DataFrame:
        """Return ``reports`` deltas for each change after ``version``: +1 for the new record, -1 for the old one."""
        increment = F.struct(*_REPORT_COUNT_KEYS, F.lit(1).alias("reports"))
        decrement = F.struct(
            *[f"replaced.{name}" for name in _REPORT_COUNT_KEYS],
            F.lit(-1).alias("reports"),
        )
        deltas = self._incidents.entries_after(version).select(
            F.inline(F.array(increment, decrement))
        )
        return drop_incomplete(deltas, *RESIDENT_WEEK_KEYS)


def _sum_count_deltas(moves: DataFrame) -> DataFrame:
    return (
        moves.groupBy(*_REPORT_COUNT_KEYS)
        .agg(F.sum("reports").alias("reports"))
        .filter(F.col("reports") != 0)
    )
