"""Weekly statistics of vital signs.

Readings with the same type and timestamp count as one measurement, so every rollup has two levels: the mean per
timestamp, then the mean and standard deviation per week. In long format, the first level is nearly as large as the
input, so readings are repartitioned once by resident and week and both levels run without another shuffle. Including
the week in the partition key also reduces skew when one resident has a large share of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.naming import column, disambiguate_names
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators.pivoting import collect_pivot_values, spread
from panelrisk.operators.selection import drop_incomplete
from panelrisk.sources.storage import estimate_input_bytes

STANDARD_VITAL_TYPES = (
    "bp",
    "glucose",
    "oxygen",
    "pain",
    "pulse",
    "temperature",
    "weight",
)

# A reading takes about 10 bytes on disk and 30 in a shuffle, but 800 in the downstream aggregations. Partitions that
# Spark sizes by shuffle bytes therefore spill at every level, so the partition count is based on file size instead.
FILE_BYTES_PER_TASK = 4_500_000


def filter_valid_readings(vitals: DataFrame) -> DataFrame:
    """Keep readings with a resident, timestamp and type. Rows with a null value may still have a diastolic value."""
    return drop_incomplete(vitals, "resident_id", "measured_at", "vital_type")


def find_vital_types(vitals: DataFrame) -> list[str]:
    """Return the sorted vital types to pivot on: those with at least one valid, non-null reading."""
    return _collect_vital_types(drop_incomplete(filter_valid_readings(vitals), "value"))


def pivot_by_timestamp(vitals: DataFrame, vital_types: Sequence[str]) -> DataFrame:
    """Pivot to one row per resident and timestamp, with the mean of each listed type and of diastolic pressure.

    A timestamp is kept if it has a non-null value for any type, even one not in ``vital_types``.
    """
    means = [
        F.avg(F.when(F.col("vital_type") == vital_type, F.col("value"))).alias(name)
        for vital_type, name in _column_prefixes(vital_types).items()
    ]
    return (
        filter_valid_readings(vitals)
        .groupBy("resident_id", "measured_at")
        .agg(
            *means,
            F.avg("dystolic_value").alias("dystolic_value"),
            F.count("value").alias("value_count"),
        )
        .filter(F.col("value_count") > 0)
        .drop("value_count")
    )


def weekly_wide(
    vitals: DataFrame, vital_types: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate to one row per resident and week, with ``TYPE_mean``, ``TYPE_std`` and ``dystolic_value_mean``.

    If ``vital_types`` is omitted, an extra pass infers it. Passing the list keeps the schema stable between runs.
    """
    if vital_types is None:
        vital_types = find_vital_types(vitals)
    if not set(vital_types) <= set(STANDARD_VITAL_TYPES):
        return pivot_weekly(weekly_long(vitals), vital_types)
    # The standard types are measured together, so pivoting first shuffles only one row per resident and timestamp.
    statistics = [
        agg_func(column(prefix)).alias(f"{prefix}_{suffix}")
        for prefix in _column_prefixes(vital_types).values()
        for suffix, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
    ]
    return (
        pivot_by_timestamp(vitals, vital_types)
        .groupBy("resident_id", calendar.week_start("measured_at").alias("week_start"))
        .agg(*statistics, F.avg("dystolic_value").alias("dystolic_value_mean"))
    )


def weekly_by_type(vitals: DataFrame) -> DataFrame:
    """Compute the measurement count, latest timestamp, mean and standard deviation per resident, week and type."""
    return (
        _repartition_by_resident_week(
            drop_incomplete(filter_valid_readings(vitals), "value")
        )
        .groupBy(*RESIDENT_WEEK_KEYS, "measured_at", "vital_type")
        .agg(F.avg("value").alias("value"))
        .groupBy(*RESIDENT_WEEK_KEYS, "vital_type")
        .agg(
            F.count("*").alias("instants"),
            F.max("measured_at").alias("last_measured_at"),
            F.avg("value").alias("value_mean"),
            F.stddev_samp("value").alias("value_std"),
        )
    )


def weekly_long(vitals: DataFrame) -> DataFrame:
    """Compute ``value_mean`` and ``value_std`` per resident, week and type, plus the week's ``dystolic_value_mean``.

    No list of types is needed, and the cost doesn't depend on their number. To scan the readings only once, a null
    ``vital_type`` marks a subtotal row across all types at a timestamp, which holds the diastolic pressure.
    """
    is_subtotal = F.col("vital_type").isNull()
    diastolic_mean = F.max(F.when(is_subtotal, F.col("value_mean"))).over(
        Window.partitionBy(*RESIDENT_WEEK_KEYS)
    )
    return (
        _repartition_by_resident_week(filter_valid_readings(vitals))
        # Grouping sets would give the same result, but shuffle the readings again.
        .withColumn("vital_type", F.explode(F.array("vital_type", F.lit(None))))
        .groupBy(*RESIDENT_WEEK_KEYS, "measured_at", "vital_type")
        .agg(
            F.avg("value").alias("value"),
            F.avg("dystolic_value").alias("dystolic_value"),
        )
        .filter(F.col("value").isNotNull())
        .withColumn(
            "value",
            F.when(is_subtotal, F.col("dystolic_value")).otherwise(F.col("value")),
        )
        .groupBy(*RESIDENT_WEEK_KEYS, "vital_type")
        .agg(
            F.avg("value").alias("value_mean"),
            F.stddev_samp("value").alias("value_std"),
        )
        .withColumn("dystolic_value_mean", diastolic_mean)
        .filter(~is_subtotal)
    )


def pivot_weekly(
    long: DataFrame, vital_types: Sequence[str] | None = None
) -> DataFrame:
    """Pivot a :func:`weekly_long` table to the :func:`weekly_wide` schema, using all its types by default."""
    prefixes = _column_prefixes(
        _collect_vital_types(long) if vital_types is None else vital_types
    )
    columns = {
        f"{prefix}_{stat}": (vital_type, f"value_{stat}")
        for vital_type, prefix in prefixes.items()
        for stat in ("mean", "std")
    }
    value_columns = ["value_mean", "value_std"]
    return spread(
        long,
        RESIDENT_WEEK_KEYS,
        F.col("vital_type"),
        value_columns,
        columns,
        shared=["dystolic_value_mean"],
    )


def _repartition_by_resident_week(readings: DataFrame) -> DataFrame:
    """Add ``week_start`` and repartition so that aggregations within a resident-week need no further shuffle."""
    readings_with_week = readings.withColumn(
        "week_start", calendar.week_start("measured_at")
    )
    num_partitions = estimate_input_bytes(readings) // FILE_BYTES_PER_TASK
    if num_partitions <= readings.sparkSession.sparkContext.defaultParallelism:
        return readings_with_week.repartition(*RESIDENT_WEEK_KEYS)
    return readings_with_week.repartition(num_partitions, *RESIDENT_WEEK_KEYS)


def _collect_vital_types(rows: DataFrame) -> list[str]:
    return [row.vital_type for row in collect_pivot_values(rows, ["vital_type"])]


def _column_prefixes(vital_types: Sequence[str]) -> dict[str, str]:
    reserved = ["resident_id", "measured_at", "dystolic_value", "value_count"]
    return disambiguate_names(
        {vital_type: vital_type for vital_type in vital_types}, reserved
    )
