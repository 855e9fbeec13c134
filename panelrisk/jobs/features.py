"""Jobs that build feature tables from raw clinical tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.calendar import Period
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import assessments, panel, vitals
from panelrisk.operators.stays import resolve_stays
from panelrisk.sources.schemas import ASSESSMENTS, INCIDENTS, RESIDENTS, VITALS
from panelrisk.sources.tables import read_parquet, table_path, write_table


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period = panel.MODELLING_PERIOD,
    vital_types: Sequence[str] | None = None,
    cutoff: date | None = None,
    strict: bool = False,
    by_week: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Build and write the weekly training table from ``residents``, ``vitals`` and ``incidents``.

    ``vital_types`` defaults to all types in the data. ``cutoff`` sets the end date of open stays, which defaults
    to the latest known date. ``strict`` takes labels from the next calendar week only. ``by_week`` partitions the
    output by week, which adds a shuffle but lets training prune partitions for each split.
    ``time_formats`` lists datetime patterns for timestamp strings that are not in year-first format.
    """
    stays = resolve_stays(RESIDENTS.read(spark, data_dir, time_formats), cutoff)
    readings, incidents = (
        table.read(spark, data_dir, time_formats) for table in (VITALS, INCIDENTS)
    )
    dataset = panel.weekly_dataset(
        stays, readings, incidents, period, vital_types, strict
    )
    return write_table(dataset, output, partition_by=["week_start"] if by_week else ())


def ingest_feed(
    spark: SparkSession, feed: str, output: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform a measurement feed's column names and types to the vitals schema and write the valid readings."""
    readings = VITALS.conform(
        read_parquet(spark, feed), time_formats=time_formats
    ).drop("created_at")
    return write_table(vitals.filter_valid_readings(readings), output)


def write_weekly_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    time_formats: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write weekly statistics for every vital type in the data to the ``long`` and ``wide`` tables."""
    weekly_df = vitals.weekly_long(VITALS.read(spark, data_dir, time_formats))
    long_df = write_table(weekly_df, table_path(output_dir, "long"))
    return {
        "long": long_df,
        "wide": write_table(
            vitals.pivot_weekly(long_df), table_path(output_dir, "wide")
        ),
    }


def write_weekly_assessments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    time_formats: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write weekly metrics for every activity and category in the data to the ``long`` and ``wide`` tables."""
    weekly_df = assessments.compute_weekly_metrics(
        assessments.compute_daily_metrics(
            ASSESSMENTS.read(spark, data_dir, time_formats)
        )
    )
    long_df = write_table(weekly_df, table_path(output_dir, "long"))
    wide_df = assessments.pivot_metrics(long_df, [*RESIDENT_WEEK_KEYS, "week_end"])
    return {
        "long": long_df,
        "wide": write_table(wide_df, table_path(output_dir, "wide")),
    }
