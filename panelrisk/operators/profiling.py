"""Profile raw tables: row counts, coverage, volume over time, frequent labels and missing values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from panelrisk.functions import calendar
from panelrisk.functions.naming import column
from panelrisk.names import UNKNOWN
from panelrisk.operators import stays
from panelrisk.operators.distributions import (
    compute_count_distribution,
    compute_histograms,
)
from panelrisk.operators.selection import drop_incomplete, top_k
from panelrisk.sources.tables import literal_table

# A theta sketch of 2^14 hashes is exact up to that many IDs and has a standard error of 0.8% beyond that.
SKETCH_SIZE_BITS = 14
# In a pre-aggregated table, this column holds the number of source rows that each row represents.
WEIGHT_COLUMN = "_stands_for"
READING_COLUMNS = ("value", "dystolic_value")


def pre_aggregate(
    df: DataFrame, keys: Sequence[Column | str], range_columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate ``df`` by ``keys``, preserving row counts and the min and max of ``range_columns``.

    Each group yields two rows: its minimums with the row count in ``WEIGHT_COLUMN``, and its maximums with weight 0.
    """

    def build_bound(agg_func: Callable[[str], Column], weight: Column) -> Column:
        return F.struct(
            *[agg_func(name).alias(name) for name in range_columns],
            weight.cast("bigint").alias(WEIGHT_COLUMN),
        )

    groups = df.groupBy(*keys).agg(
        F.array(build_bound(F.min, F.count("*")), build_bound(F.max, F.lit(0))).alias(
            "_ends"
        )
    )
    return groups.select("*", F.inline("_ends")).drop("_ends")


def table_summary(
    df: DataFrame, ids: Mapping[str, str], times: Mapping[str, str]
) -> DataFrame:
    """Return one row with ``row_count``, exact distinct ID counts, and ``NAME_min`` and ``NAME_max`` per time column.

    ``ids`` and ``times`` map output names to source columns. A missing source column yields null.
    """

    def aggregate_or_null(aggregate: Column, source: str, data_type: str) -> Column:
        return aggregate if source in df.columns else F.lit(None).cast(data_type)

    return df.agg(
        _row_count(df).alias("row_count"),
        *[
            aggregate_or_null(F.count_distinct(source), source, "bigint").alias(name)
            for name, source in ids.items()
        ],
        *[
            aggregate_or_null(agg_func(source), source, "timestamp_ntz").alias(
                f"{name}_{suffix}"
            )
            for name, source in times.items()
            for suffix, agg_func in (("min", F.min), ("max", F.max))
        ],
    )


def resident_count(df: DataFrame) -> DataFrame:
    """Return one row with the exact number of distinct residents."""
    return df.agg(F.count_distinct("resident_id").alias("unique_residents"))


def monthly_volume(df: DataFrame, time: str) -> DataFrame:
    """Count rows per calendar month, omitting null timestamps and empty months."""
    by_month = drop_incomplete(df, time).groupBy(
        calendar.month_start(time).alias("month_start")
    )
    return by_month.agg(_row_count(df).alias("row_count"))


def estimate_monthly_residents(df: DataFrame, time: str) -> DataFrame:
    """Count rows and estimate distinct residents per month. Duplicates and row order don't affect the estimate."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("resident_id"), SKETCH_SIZE_BITS)
    return (
        drop_incomplete(df, time, "resident_id")
        .groupBy(calendar.month_start(time).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_estimate(sketch).alias("residents_estimate"),
        )
    )


def top_labels(df: DataFrame, labels: str, k: int = 15) -> DataFrame:
    """Return a column's ``k`` most frequent raw labels, with ties in ascending order. Null counts as ``Unknown``."""
    counts = df.groupBy(F.coalesce(labels, F.lit(UNKNOWN)).alias("label")).agg(
        _row_count(df).alias("row_count")
    )
    return top_k(counts, [F.desc("row_count"), "label"], k, "label_rank").select(
        "label_rank", "label", "row_count"
    )


def weekday_and_hour(df: DataFrame, time: str) -> DataFrame:
    """Count rows per weekday and, separately, per hour. The count is null for empty weekdays and 0 for empty hours."""
    slots = [
        {"dimension": "weekday", "slot": slot, "label": name}
        for slot, name in enumerate(calendar.WEEKDAY_NAMES)
    ]
    slots += [
        {"dimension": "hour", "slot": hour, "label": str(hour), "if_empty": 0}
        for hour in range(24)
    ]
    counts = (
        drop_incomplete(df, time)
        .unpivot(
            [],
            [
                F.weekday(calendar.day(time)).alias("weekday"),
                F.hour(time).alias("hour"),
            ],
            "dimension",
            "slot",
        )
        .groupBy("dimension", "slot")
        .count()
    )
    return (
        literal_table(
            df.sparkSession,
            slots,
            "dimension string, slot int, label string, if_empty bigint",
        )
        .join(counts, ["dimension", "slot"], "left")
        .select(
            "dimension",
            "slot",
            "label",
            F.coalesce("count", "if_empty").alias("row_count"),
        )
    )


def admission_age_histogram(residents: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of age at admission in whole days, with bin edges converted to years."""
    return compute_histograms(
        residents, {"age": stays.age_at_admission_days()}, bins
    ).select(
        "bin",
        *[
            (F.col(edge) / calendar.DAYS_PER_YEAR).alias(edge)
            for edge in ("bin_lo", "bin_hi")
        ],
        "row_count",
    )


def stay_length_distribution(residents: DataFrame, bins: int = 40) -> DataFrame:
    """Compute the histogram, median and 90th percentile of days from admission to discharge."""
    renames = {"row_count": "stay_count", "median": "median_days", "p90": "p90_days"}
    return compute_count_distribution(
        residents, stays.stay_days(), bins
    ).withColumnsRenamed(renames)


def rows_per_resident_distribution(df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute the histogram, median and 90th percentile of the row count per resident."""
    counts = (
        drop_incomplete(df, "resident_id")
        .groupBy("resident_id")
        .agg(_row_count(df).alias("rows"))
    )
    renames = {
        "row_count": "resident_count",
        "median": "median_rows",
        "p90": "p90_rows",
    }
    return compute_count_distribution(counts, F.col("rows"), bins).withColumnsRenamed(
        renames
    )


def compute_reading_histograms(
    vitals: DataFrame, bins: int = 50, extremes: DataFrame | None = None
) -> DataFrame:
    """Compute histograms of ``value`` and ``dystolic_value`` across all vital types, skipping missing columns."""
    series = {name: F.col(name) for name in READING_COLUMNS if name in vitals.columns}
    return compute_histograms(
        vitals, series, bins, extremes=extremes
    ).withColumnRenamed("series", "column_name")


def missingness(df: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` columns with the most null or NaN values, counted in a single pass."""
    counts = []
    for field in df.schema:
        values = column(field.name)
        can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
        missing_count = F.count_if(
            values.isNull() | F.isnan(values) if can_be_nan else values.isNull()
        )
        counts.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                missing_count.alias("missing_rows"),
            )
        )
    per_column = (
        df.agg(F.count("*").alias("rows"), F.array(*counts).alias("counts"))
        .select(F.inline("counts"), "rows")
        .select(
            "column_name",
            "missing_rows",
            F.try_divide(100.0 * F.col("missing_rows"), "rows").alias("missing_pct"),
        )
    )
    return top_k(per_column, [F.desc("missing_rows"), "column_name"], k, "missing_rank")


def _row_count(df: DataFrame) -> Column:
    return (
        F.coalesce(F.sum(WEIGHT_COLUMN), F.lit(0))
        if WEIGHT_COLUMN in df.columns
        else F.count("*")
    )
