"""Histograms and quantiles of several numeric series at once."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.sources.tables import literal_table

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
NARROWING_BUCKETS = 65_536


def melt(
    df: DataFrame, series: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named series to long format (the ``keep`` columns, ``series`` and ``x``), dropping null values."""
    if not series:
        return melt(df.limit(0), {"none": F.lit(None)}, keep)
    value_cols = [expr.cast("double").alias(name) for name, expr in series.items()]
    return df.unpivot(list(keep), value_cols, "series", "x").filter(
        F.col("x").isNotNull()
    )


def compute_histograms(
    df: DataFrame,
    series: Mapping[str, Column],
    num_bins: int,
    split_by: Column | None = None,
    weight: str | None = None,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum of each series.

    Returns ``series``, ``bin``, ``bin_lo``, ``bin_hi`` and ``row_count``. Empty bins are included, and the last
    bin includes its upper edge. If ``split_by`` is given, matching and non-matching rows are binned separately
    and identified by the boolean ``part`` column. ``extremes`` is an optional smaller DataFrame with the same
    minimum and maximum values, used to avoid an extra scan of ``df``.
    """
    keys = ["series", "part"]
    split_flag = F.lit(True) if split_by is None else split_by.eqNullSafe(True)
    weighted_df = df.withColumns(
        {"part": split_flag, "row_count": F.lit(1) if weight is None else F.col(weight)}
    )
    values_df = melt(weighted_df, series, keep=["part", "row_count"])
    range_source_df = (
        values_df
        if extremes is None
        else melt(extremes.withColumn("part", split_flag), series, keep=["part"])
    )

    padding = F.when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    ranges_df = range_source_df.groupBy(*keys).agg(
        (F.min("x") - padding).alias("lo"), (F.max("x") + padding).alias("hi")
    )
    lo = F.col("lo")
    range_width = F.col("hi") - F.col("lo")
    bin_index = F.least(
        F.floor(F.try_divide((F.col("x") - lo) * num_bins, range_width)),
        F.lit(num_bins - 1),
    ).cast("int")
    # Safe to broadcast: there are at most two ranges per caller-supplied series.
    return (
        values_df.join(F.broadcast(ranges_df), keys)
        .groupBy(*keys, "lo", "hi", bin_index.alias("bin"))
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "row_count"))).alias(
                "filled_bins"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            *(["series"] if split_by is None else keys),
            "bin",
            (lo + F.col("bin") * range_width / num_bins).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * range_width / num_bins).alias("bin_hi"),
            F.coalesce(F.try_element_at("filled_bins", "bin"), F.lit(0)).alias(
                "row_count"
            ),
        )
    )


def compute_count_distribution(
    df: DataFrame, counts: Column, num_bins: int
) -> DataFrame:
    """Compute the histogram, exact ``median`` and exact ``p90`` of integers such as days or rows per resident.

    Negative values are clamped to 0 in the histogram but not in the quantiles. All three are derived from the
    frequency table, which stays small: grouping n rows yields at most about sqrt(2n) distinct counts.
    """
    x = F.col("number")
    frequencies_df = df.groupBy(counts.alias("number")).count().filter(x.isNotNull())
    quantiles = frequencies_df.agg(F.percentile(x, [0.5, 0.9], F.col("count"))).scalar()
    return (
        compute_histograms(
            frequencies_df,
            {"number": F.greatest(x, F.lit(0))},
            num_bins,
            weight="count",
        )
        .withColumn("quantiles", quantiles)
        .withColumns({"median": F.col("quantiles")[0], "p90": F.col("quantiles")[1]})
        .drop("series", "quantiles")
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute a column's exact count, min and max per group, plus approximate quantiles at the named levels."""
    quantiles = F.percentile_approx(value_col, list(levels.values()), SKETCH_ACCURACY)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value_col).alias("min_value"),
            *[quantiles[i].alias(name) for i, name in enumerate(levels)],
            F.max(value_col).alias("max_value"),
        )
    )


class _QuantileBracket(NamedTuple):
    """A value range known to contain a target rank of one series, with the count of values below the range."""

    series: str
    low: float
    high: float
    below: int


def exact_quantiles(
    df: DataFrame,
    series: Mapping[str, Column],
    levels: Sequence[Fraction],
    nearest_rank: bool = False,
) -> dict[str, list[float]]:
    """Compute exact quantiles of finite-valued series, interpolating linearly at position ``level * (n - 1)``.

    With ``nearest_rank``, return the smallest value whose cumulative proportion is at least ``level`` instead.

    Spark's ``percentile`` collects all distinct values in one task. Here each pass only counts values per bucket
    and narrows the search to the bucket containing the target rank, until it has one distinct value. The data is
    never sorted, and a trillion distinct values take about three passes. Empty series are omitted from the result.
    """
    values_df = melt(df, series)
    series_stats = (
        values_df.groupBy("series").agg(F.count("*"), F.min("x"), F.max("x")).collect()
    )
    positions = {
        name: [
            (
                max(math.ceil(level * count) - 1, 0)
                if nearest_rank
                else level * (count - 1)
            )
            for level in levels
        ]
        for name, count, _, _ in series_stats
    }
    brackets = {
        (name, rank): _QuantileBracket(name, low, high, 0)
        for name, _, low, high in series_stats
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {target: b for target, b in brackets.items() if b.low < b.high}:
        brackets |= _narrow_brackets(values_df, unresolved)

    def interpolate(name: str, position: Fraction) -> float:
        lower = brackets[name, math.floor(position)].low
        upper = brackets[name, math.ceil(position)].low
        return float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1)
        )

    return {
        name: [interpolate(name, position) for position in positions[name]]
        for name in series
        if name in positions
    }


def _narrow_brackets(
    values_df: DataFrame, targets: Mapping[tuple[str, int], _QuantileBracket]
) -> dict[tuple[str, int], _QuantileBracket]:
    ranks_by_bracket = defaultdict(list)
    for (_, rank), bracket in targets.items():
        ranks_by_bracket[bracket].append(rank)
    brackets_df = F.broadcast(
        literal_table(
            values_df.sparkSession,
            [
                {"bracket": i, **bracket._asdict(), "ranks": ranks_by_bracket[bracket]}
                for i, bracket in enumerate(ranks_by_bracket)
            ],
            "bracket int, series string, low double, high double, below bigint, ranks array<bigint>",
        )
    )
    x = F.col("x")
    low = F.col("low")
    high = F.col("high")
    # Halve the operands to avoid overflow. The maximum gets its own bucket, so every pass narrows the range.
    scaled = F.floor(
        F.try_divide(x / 2 - low / 2, high / 2 - low / 2) * NARROWING_BUCKETS
    )
    bucket = F.when(x == high, NARROWING_BUCKETS).otherwise(
        F.least(scaled, F.lit(NARROWING_BUCKETS - 1))
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("bracket").orderBy("bucket")
    )
    matched_buckets = (
        values_df.join(brackets_df, "series")
        .filter(x.between(low, high))
        .groupBy("bracket", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min(x).alias("least"),
            F.max(x).alias("greatest"),
        )
        .withColumn("before", cumulative_count - F.col("size"))
        .join(brackets_df, "bracket")
        .withColumns(
            {"below": F.col("below") + F.col("before"), "rank": F.explode("ranks")}
        )
        .filter((F.col("rank") - F.col("below")).between(0, F.col("size") - 1))
        .select("series", "rank", "least", "greatest", "below")
        .collect()
    )
    if len(matched_buckets) != len(targets):
        raise RuntimeError("The input changed while its quantiles were being computed")
    return {
        (row.series, row.rank): _QuantileBracket(
            row.series, row.least, row.greatest, row.below
        )
        for row in matched_buckets
    }
