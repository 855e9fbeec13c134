"""Transform incident reports into claim records and weekly claim outcomes. Every incident counts as a claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.numbers import to_indicator
from panelrisk.functions.text import clean_label
from panelrisk.names import RESIDENT_WEEK_KEYS, UNKNOWN
from panelrisk.operators.linking import EPISODE_KINDS, link_episodes
from panelrisk.operators.selection import drop_incomplete, join_skewed_lookup

OUTCOME_KINDS = ("injury", *EPISODE_KINDS)


def clean_reports(incidents_df: DataFrame) -> DataFrame:
    """Drop reports missing an id, resident or timestamp, normalize the incident type and add ``week_start``."""
    return drop_incomplete(
        incidents_df, "incident_id", "resident_id", "occurred_at"
    ).select(
        "incident_id",
        "resident_id",
        "facility_id",
        F.col("occurred_at").alias("incident_at"),
        clean_label("incident_type").alias("incident_type"),
        calendar.week_start("occurred_at").alias("week_start"),
        "created_at",
    )


def with_calendar_columns(reports_df: DataFrame) -> DataFrame:
    """Add the incident's day, week, month, weekday and hour to cleaned reports."""
    day = calendar.day("incident_at")
    return reports_df.select(
        "incident_id",
        "resident_id",
        "facility_id",
        "incident_at",
        "incident_type",
        day.alias("incident_day"),
        "week_start",
        calendar.week_end("week_start").alias("week_end"),
        calendar.month_start(day).alias("month_start"),
        calendar.weekday_name(F.weekday(day)).alias("weekday_name"),
        F.hour("incident_at").alias("hour_of_day"),
    )


def count_injuries(injuries_df: DataFrame) -> DataFrame:
    """Count distinct injuries per incident id."""
    return (
        drop_incomplete(injuries_df, "incident_id")
        .groupBy("incident_id")
        .agg(F.count_distinct("injury_id").alias("injury_count"))
    )


def enrich_reports(
    reports_df: DataFrame, injuries_df: DataFrame, episodes_df: DataFrame
) -> DataFrame:
    """Build claim records by joining cleaned reports to their injuries and hospital episodes on incident id.

    Both are pre-aggregated to one row per id, so a single join is enough and it never fans out.
    """

    def max_for_kind(kind: str, value_col: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(value_col)))

    injury_counts_df = (
        count_injuries(injuries_df)
        .withColumnRenamed("injury_count", "count")
        .withColumn("kind", F.lit("injury"))
    )
    outcomes_df = (
        link_episodes(reports_df, episodes_df)
        .withColumnRenamed("episode_count", "count")
        .unionByName(injury_counts_df, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(
            *[
                max_for_kind(kind, "count").alias(f"{kind}_count")
                for kind in OUTCOME_KINDS
            ],
            *[
                max_for_kind(kind, "first_episode_at").alias(f"first_{kind}_at")
                for kind in EPISODE_KINDS
            ],
        )
    )
    return (
        join_skewed_lookup(reports_df, outcomes_df, ["incident_id"])
        .fillna({f"{kind}_count": 0 for kind in OUTCOME_KINDS})
        .withColumns(
            {
                f"had_{kind}": to_indicator(F.col(f"{kind}_count") > 0)
                for kind in OUTCOME_KINDS
            }
        )
        .withColumn("is_claim", to_indicator(F.lit(True)))
    )


def compute_primary_types(reports_df: DataFrame) -> DataFrame:
    """Compute ``incident_type_primary`` for each resident-week with incidents. This is sufficient for labeling."""
    return (
        reports_df.groupBy(*RESIDENT_WEEK_KEYS, "incident_type")
        .agg(F.count("*").alias("reports"))
        .groupBy(*RESIDENT_WEEK_KEYS)
        .agg(most_frequent_type().alias("incident_type_primary"))
    )


def most_frequent_type() -> Column:
    """Aggregate per-type counts to the ``incident_type`` with the most ``reports``, breaking ties lexicographically."""
    incident_type = F.col("incident_type")
    return F.min(
        F.when(incident_type.isNotNull(), F.struct(-F.col("reports"), incident_type))
    )["incident_type"]


def aggregate_weekly_incidents(
    reports_df: DataFrame, summed: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct incident count, list of types and most frequent type per resident-week.

    Each ``summed`` column is summed over the reports as ``NAME_sum``. Grouping sets count reports by id and by
    type in one pass, so each group collects only its distinct types, regardless of the number of reports.
    """
    incident_type = F.col("incident_type")
    counts_df = reports_df.groupingSets(
        [[*RESIDENT_WEEK_KEYS, "incident_id"], [*RESIDENT_WEEK_KEYS, "incident_type"]],
        *RESIDENT_WEEK_KEYS,
        "incident_id",
        "incident_type",
    ).agg(F.count("*").alias("reports"), *[F.sum(name).alias(name) for name in summed])
    # Exclude "nan", which is a missing value serialized as a string during export.
    type_list = F.array_join(
        F.sort_array(
            F.collect_list(F.when(F.lower(incident_type) != "nan", incident_type))
        ),
        "|",
    )
    return counts_df.groupBy(*RESIDENT_WEEK_KEYS).agg(
        F.count("incident_id").alias("claim_count"),
        F.when(type_list == "", UNKNOWN)
        .otherwise(type_list)
        .alias("incident_type_list"),
        most_frequent_type().alias("incident_type_primary"),
        *[
            F.sum(F.when(incident_type.isNotNull(), F.col(name))).alias(f"{name}_sum")
            for name in summed
        ],
    )


def aggregate_weekly_outcomes(claims_df: DataFrame) -> DataFrame:
    """Aggregate the claim records from :func:`enrich_reports` per resident and week."""
    count_cols = [f"{kind}_count" for kind in OUTCOME_KINDS]
    return aggregate_weekly_incidents(claims_df, summed=count_cols).select(
        *RESIDENT_WEEK_KEYS,
        calendar.week_end("week_start").alias("week_end"),
        "claim_count",
        "incident_type_list",
        "incident_type_primary",
        *[f"{count_col}_sum" for count_col in count_cols],
        *[
            to_indicator(F.col(f"{kind}_count_sum") > 0).alias(f"had_{kind}_week")
            for kind in OUTCOME_KINDS
        ],
        to_indicator(F.lit(True)).alias("is_claim_week"),
    )
