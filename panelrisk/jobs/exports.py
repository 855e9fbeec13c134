"""Load clinical exports whose timestamps are strings in source-specific formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.sources.schemas import (
    ADMISSIONS,
    ASSESSMENTS,
    INCIDENTS,
    RESIDENTS,
    TRANSFERS,
    VITALS,
    LogicalType,
    coerce_column,
)
from panelrisk.sources.tables import read_table, union_tables, write_tables

UNREADABLE = "unreadable"

_TABLES = (RESIDENTS, VITALS, INCIDENTS, ADMISSIONS, TRANSFERS, ASSESSMENTS)
EXPORTED_TABLES = tuple(table.name for table in _TABLES)
TIME_COLUMNS = frozenset(
    name
    for table in _TABLES
    for field in table.fields
    if field.kind is LogicalType.TIME
    for name in field.candidates
)


def load_exports(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str,
    time_formats: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Parse the timestamps of each table in ``time_formats`` and write it to ``output_dir``.

    All rows and other columns are preserved. Timestamps that match none of the table's formats become null.
    Returns the union of :func:`summarize_timestamps_by_month` over all tables.
    """
    parsed = {
        name: _parse_time_columns(read_table(spark, exports_dir, name), formats)
        for name, formats in time_formats.items()
    }
    written = write_tables(spark, parsed, output_dir)
    return union_tables(
        {name: summarize_timestamps_by_month(df) for name, df in written.items()},
        "table_name",
    )


def summarize_timestamps_by_month(df: DataFrame) -> DataFrame:
    """Return the row count and min/max per timestamp column and month. Nulls are grouped under ``unreadable``."""
    timestamps = df.unpivot(
        [], [name for name in df.columns if name in TIME_COLUMNS], "column_name", "time"
    )
    month = F.coalesce(
        F.substring(F.col("month").cast("string"), 1, len("YYYY-MM")), F.lit(UNREADABLE)
    )
    return (
        timestamps.groupBy("column_name", calendar.month_start("time").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
        .withColumn("month", month)
    )


def _parse_time_columns(df: DataFrame, formats: Sequence[str]) -> DataFrame:
    time_fields = [field for field in df.schema if field.name in TIME_COLUMNS]
    return df.withColumns(
        {
            f.name: coerce_column(F.col(f.name), f.dataType, LogicalType.TIME, formats)
            for f in time_fields
        }
    )
