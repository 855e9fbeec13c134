"""Weekly admissions, discharges, deaths and census per facility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.operators import stays
from panelrisk.operators.selection import drop_incomplete

FLOW_COLUMNS = ("admissions", "discharges", "deaths")

_FACILITY_WEEK_KEYS = ["facility_id", "week_start"]


def compute_census_flow(residents_df: DataFrame, baseline_weeks: int = 8) -> DataFrame:
    """Compute weekly ``FLOW_COLUMNS``, census and mean age for each facility, starting at its first admission.

    All metrics use distinct residents, so duplicate and overlapping stays are not double-counted. ``spike_ratio``
    is the total flow divided by its mean over the preceding ``baseline_weeks``. It is null if there are too few
    preceding weeks or their mean is zero.
    """
    cutoff = stays.get_latest_date(residents_df)
    stays_df = drop_incomplete(
        stays.resolve_stays(residents_df, cutoff, ["deceased_date"]),
        "resident_id",
        "facility_id",
    )
    daily_census = [F.sum(F.getbit("days", F.lit(weekday))) for weekday in range(7)]
    weekly_df = (
        _aggregate_resident_weeks(stays_df)
        .groupBy(*_FACILITY_WEEK_KEYS)
        .agg(
            *[F.count_if(flow).alias(flow) for flow in FLOW_COLUMNS],
            sum(daily_census).alias("resident_days"),
            F.greatest(*daily_census).alias("peak_census"),
            F.avg("resident_age").alias("mean_age"),
        )
    )

    facility_window = Window.partitionBy("facility_id").orderBy("week_start")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("week_start").over(facility_window), 1),
        calendar.day(calendar.timestamp_ntz_literal(cutoff)),
    )
    is_occupied = F.col("offset") == 0
    gap_filled_df = (
        weekly_df.withColumn("gap", F.datediff(fill_end_date, "week_start"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap", F.lit(7))))
        .select(
            "facility_id",
            F.date_add("week_start", "offset").alias("week_start"),
            *[
                F.when(is_occupied, F.col(c)).otherwise(0).alias(c)
                for c in (*FLOW_COLUMNS, "resident_days", "peak_census")
            ],
            F.when(is_occupied, F.col("mean_age")).alias("mean_age"),
        )
    )
    baseline_window = facility_window.rowsBetween(-baseline_weeks, -1)
    turnover = sum(map(F.col, FLOW_COLUMNS))
    spike_ratio = F.when(
        F.count("*").over(baseline_window) == baseline_weeks,
        F.try_divide(turnover, F.avg(turnover).over(baseline_window)),
    )
    return gap_filled_df.withColumn("spike_ratio", spike_ratio)


def _aggregate_resident_weeks(stays_df: DataFrame) -> DataFrame:
    """Aggregate stays per facility, week and resident into flow flags and a 7-bit mask of ``days`` present."""

    def day_offset(time_col: str) -> Column:
        return F.datediff(calendar.day(time_col), "week_start")

    def mask_from_day(offset: Column) -> Column:
        return F.get(
            F.lit([127 >> day << day for day in range(8)]),
            F.least(F.greatest(offset, F.lit(0)), F.lit(7)),
        )

    ends_this_week = ~F.col("is_open") & (F.col("week_start") == F.col("last_week"))
    ends_in_death = F.col("end_date").eqNullSafe(F.col("deceased_date"))
    spans_df = stays.build_week_spans(
        stays_df, keep=["admission_date", "end_date", "deceased_date", "is_open"]
    )
    presence_mask = mask_from_day(day_offset("admission_date")) - mask_from_day(
        day_offset("end_date") + 1
    )
    return (
        stays.expand_weeks(spans_df)
        .groupBy(*_FACILITY_WEEK_KEYS, "resident_id")
        .agg(
            F.bool_or(F.col("week_start") == F.col("first_week")).alias("admissions"),
            F.bool_or(ends_this_week & ~ends_in_death).alias("discharges"),
            F.bool_or(ends_this_week & ends_in_death).alias("deaths"),
            F.bit_or(presence_mask).alias("days"),
            F.max("resident_age").alias("resident_age"),
        )
    )
