"""Feature screening for a labelled weekly dataset: claim prevalence and feature-target associations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from panelrisk.functions.naming import column
from panelrisk.functions.numbers import (
    round_for_ranking,
    bin_index,
    finite_or_null,
    to_indicator,
)
from panelrisk.names import CLAIM_TARGET, RESIDENT_WEEK_KEYS, TYPE_TARGET, UNKNOWN
from panelrisk.operators import assessments
from panelrisk.operators.distributions import (
    SKETCH_ACCURACY,
    exact_quantiles,
    compute_histograms,
    melt,
)
from panelrisk.operators.profiling import top_labels
from panelrisk.operators.selection import top_k_per_group
from panelrisk.sources.tables import literal_table

DECILES = 10

# Means of identical values can differ by floating-point error. Variation within this tolerance counts as constant.
_ROUNDING_TOLERANCE = 1e-13


def is_positive() -> Column:
    """Return a predicate that is true when a claim follows the row's week."""
    return F.col(CLAIM_TARGET) == 1


def numeric_features(dataset: DataFrame) -> dict[str, Column]:
    """Return the numeric columns by name, excluding the key and target, with non-finite values set to null."""
    return {
        field.name: finite_or_null(column(field.name))
        for field in dataset.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in ("resident_id", CLAIM_TARGET)
    }


def target_summary(dataset: DataFrame) -> DataFrame:
    """Return one row with the dataset's size, coverage, claim prevalence and number of type classes."""
    return dataset.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("resident_id").alias("unique_residents"),
        F.count_distinct("week_start").alias("weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_if(is_positive()).alias("positive_rows"),
        F.avg(to_indicator(is_positive())).alias("prevalence"),
        F.count_distinct(TYPE_TARGET).alias("type_classes"),
    )


def compute_claim_rates(dataset: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``row_count``, ``positive_rows`` and ``claim_rate`` for each group."""
    counts = dataset.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_positive()).alias("positive_rows"),
    )
    return counts.withColumn("claim_rate", F.try_divide("positive_rows", "row_count"))


def top_claim_types(dataset: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent claim types among the positive rows."""
    return top_labels(dataset.filter(is_positive()), TYPE_TARGET, k).select(
        F.col("label").alias("claim_type"),
        "row_count",
        F.col("label_rank").alias("type_rank"),
    )


def compute_one_vs_rest_correlations(
    values: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Compute the Pearson correlation of ``x`` with each label's indicator per group; null if either is constant.

    Correlations are derived from each label's count, mean and variance, so one pass covers all labels. Also returns
    the group's ``pair_count`` and the label's ``mean``. Label cardinality per group should be low.
    """
    moments = values.groupBy(*keys, label).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.var_pop("x").alias("variance"),
        F.min("x").alias("least"),
        F.max("x").alias("greatest"),
    )
    group_window = Window.partitionBy(*keys)
    n = F.col("n")
    total = F.col("pair_count")
    mean_diff = F.col("shift")
    x_sum_squares = F.sum(n * (F.col("variance") + mean_diff * mean_diff)).over(
        group_window
    )
    label_sum_squares = n * ((total - n) / total)
    min_x = F.min("least").over(group_window)
    max_x = F.max("greatest").over(group_window)
    has_variance = max_x - min_x > _ROUNDING_TOLERANCE * F.abs(max_x)
    correlation = F.when(
        has_variance,
        F.try_divide(n * mean_diff, F.sqrt(x_sum_squares * label_sum_squares)),
    )
    return (
        moments.withColumn("pair_count", F.sum(n).over(group_window))
        .withColumn(
            "shift", F.col("mean") - F.sum(n * F.col("mean")).over(group_window) / total
        )
        .select(*keys, label, "pair_count", "mean", correlation.alias("correlation"))
    )


def _compute_claim_correlations(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        compute_one_vs_rest_correlations(values, keys, CLAIM_TARGET)
        .groupBy(*keys)
        .agg(
            F.max("pair_count").alias("pair_count"),
            F.max(F.when(is_positive(), F.col("correlation"))).alias("correlation"),
            F.max(F.when(is_positive(), F.col("mean"))).alias("mean_if_claim"),
            F.max(F.when(~is_positive(), F.col("mean"))).alias("mean_if_no_claim"),
        )
    )


def target_correlations(dataset: DataFrame) -> DataFrame:
    """Correlate each numeric feature's finite values with the claim flag, and rank by signed and absolute value."""
    features = numeric_features(dataset)
    correlations = _compute_claim_correlations(
        melt(dataset, features, keep=[CLAIM_TARGET]), ["series"]
    )
    feature_names = literal_table(
        dataset.sparkSession, [{"series": name} for name in features], "series string"
    )

    def rank_by(score: Column) -> Column:
        return F.row_number().over(
            Window.orderBy(round_for_ranking(score).desc_nulls_last(), "series")
        )

    return feature_names.join(correlations, "series", "left").select(
        F.col("series").alias("feature"),
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        "correlation",
        rank_by(F.col("correlation")).alias("signed_rank"),
        rank_by(F.abs("correlation")).alias("magnitude_rank"),
    )


def select_top_features(dataset: DataFrame, k: int) -> list[str]:
    """Return the ``k`` numeric features with the highest absolute correlation with the claim flag."""
    return [
        row.feature
        for row in target_correlations(dataset)
        .orderBy("magnitude_rank")
        .limit(k)
        .collect()
    ]


def compute_class_histograms(
    dataset: DataFrame, features: Sequence[str], bins: int = 40
) -> DataFrame:
    """Compute feature histograms for each value of the claim flag, with separate bin edges per class."""
    series = {name: finite_or_null(column(name)) for name in features}
    return compute_histograms(dataset, series, bins, split_by=is_positive()).select(
        F.col("series").alias("feature"),
        to_indicator(F.col("part")).alias("target"),
        "bin",
        "bin_lo",
        "bin_hi",
        "row_count",
    )


def compute_decile_lift(dataset: DataFrame, feature: str) -> DataFrame:
    """Compute the claim rate per exact decile of a feature; empty if it has ten or fewer distinct values.

    Duplicate edges are merged and bins are right-closed, so equal values always share a bin.
    """
    x = F.col("x")
    values = melt(
        dataset, {feature: finite_or_null(column(feature))}, keep=[CLAIM_TARGET]
    )
    edges = []
    if values.select(x).distinct().limit(DECILES + 1).count() > DECILES:
        quantile_levels = [Fraction(step, DECILES) for step in range(DECILES + 1)]
        edges = sorted(
            set(exact_quantiles(values, {feature: x}, quantile_levels)[feature])
        )
    bins = literal_table(
        dataset.sparkSession,
        [
            {"feature": feature, "bin": i, "bin_lo": lo, "bin_hi": hi}
            for i, (lo, hi) in enumerate(pairwise(edges))
        ],
        "feature string, bin int, bin_lo double, bin_hi double",
    )
    rates = compute_claim_rates(values, bin_index(x, edges[1:-1]).alias("bin"))
    return (
        bins.join(rates, "bin", "left")
        .fillna({"row_count": 0})
        .select(*bins.columns, "row_count", "claim_rate")
    )


def approximate_decile_lift(dataset: DataFrame) -> DataFrame:
    """Compute claim rates per decile, with approximate edges and exact counts.

    Returns ten rows for each numeric feature with more than ten distinct values.
    """
    spark = dataset.sparkSession
    features = numeric_features(dataset)
    percentiles = [step / 100 for step in range(100)]
    approx_quantiles = {
        name: [*estimates, max_value]
        for name, estimates, max_value in melt(dataset, features)
        .groupBy("series")
        .agg(F.percentile_approx("x", percentiles, SKETCH_ACCURACY), F.max("x"))
        .collect()
    }
    # Approximate quantiles are actual data values, so they give a lower bound on cardinality.
    # Only features where that bound is too low need an exact distinct count.
    eligible_features = [
        name
        for name, estimates in approx_quantiles.items()
        if len(set(estimates)) > DECILES
    ]
    if features_to_count := {
        name: features[name]
        for name in approx_quantiles
        if name not in eligible_features
    }:
        distinct_counts = (
            melt(dataset, features_to_count).distinct().groupBy("series").count()
        )
        eligible_features += [
            row.series
            for row in distinct_counts.filter(F.col("count") > DECILES).collect()
        ]

    edges = literal_table(
        spark,
        [
            {"series": name, "edges": approx_quantiles[name][10::10]}
            for name in eligible_features
        ],
        "series string, edges array<double>",
    )
    decile = sum(
        ((F.col("x") > F.col("edges")[i]).cast("int") for i in range(DECILES - 1)),
        F.lit(1),
    )
    values = melt(dataset, features, keep=[CLAIM_TARGET]).join(
        F.broadcast(edges), "series"
    )
    return (
        edges.select("series", F.posexplode("edges").alias("position", "upper_edge"))
        .select("series", (F.col("position") + 1).alias("decile"), "upper_edge")
        .join(
            compute_claim_rates(values, "series", decile.alias("decile")),
            ["series", "decile"],
            "left",
        )
        .fillna({"row_count": 0, "positive_rows": 0})
        .withColumnRenamed("series", "feature")
    )


def compute_category_rates(dataset: DataFrame, max_levels: int = 25) -> DataFrame:
    """Compute claim rates per level of each low-cardinality string column, and rank the columns by rate range.

    Null is reported as ``Unknown`` and doesn't count towards ``max_levels``.
    """
    string_columns = [
        f.name
        for f in dataset.schema
        if isinstance(f.dataType, StringType) and f.name != TYPE_TARGET
    ]
    candidates = [column(name) for name in string_columns] or [
        F.lit(None).cast("string").alias("none")
    ]
    counts = compute_claim_rates(
        dataset.unpivot(CLAIM_TARGET, candidates, "feature", "level"),
        "feature",
        "level",
    )
    # Bound the window partition size: max_levels plus null and one extra level is enough to detect high cardinality.
    capped_levels = top_k_per_group(
        counts, ["feature"], ["level"], max_levels + 2, "position"
    )
    feature_window = Window.partitionBy("feature")
    return (
        capped_levels.withColumn("named_levels", F.count("level").over(feature_window))
        .filter(F.col("named_levels") <= max_levels)
        .groupBy("feature", F.coalesce("level", F.lit(UNKNOWN)).alias("level"))
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("positive_rows") / F.sum("row_count")).alias("claim_rate"),
        )
        .withColumns(
            {
                "levels": F.count("*").over(feature_window),
                "level_rank": F.row_number().over(
                    feature_window.orderBy(F.desc("claim_rate"), "level")
                ),
                "rate_span": F.max("claim_rate").over(feature_window)
                - F.min("claim_rate").over(feature_window),
            }
        )
        .filter(F.col("levels") > 1)
        .drop("levels")
        .withColumn(
            "span_rank",
            F.dense_rank().over(
                Window.orderBy(round_for_ranking("rate_span").desc(), "feature")
            ),
        )
    )


def compute_type_correlations(
    dataset: DataFrame, num_types: int = 5, k: int = 10, min_values: int = 21
) -> DataFrame:
    """Return the top ``k`` features by absolute one-vs-rest correlation for each of the most frequent claim types.

    Only positive rows are used.
    """
    top_types = [
        row.claim_type for row in top_claim_types(dataset, num_types).collect()
    ]
    claim_type = F.col(TYPE_TARGET)
    positives = dataset.filter(is_positive()).withColumn(
        "claim_type", F.when(claim_type.isin(top_types), claim_type)
    )
    correlations = (
        compute_one_vs_rest_correlations(
            melt(positives, numeric_features(dataset), keep=["claim_type"]),
            ["series"],
            "claim_type",
        )
        .filter(F.col("pair_count") >= min_values)
        .select("claim_type", F.col("series").alias("feature"), "correlation")
        .dropna()
    )
    order_by = [round_for_ranking(F.abs("correlation")).desc(), "feature"]
    return top_k_per_group(correlations, ["claim_type"], order_by, k, "feature_rank")


def compute_assessment_correlations(
    weekly_assessments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Correlate each weekly assessment metric with the claim flag. ``labels`` must be unique per resident-week."""
    labelled = weekly_assessments.join(labels, RESIDENT_WEEK_KEYS)
    metrics = {name: F.col(name) for name in assessments.METRICS}
    values = melt(labelled, metrics, keep=["activity", "category", CLAIM_TARGET])
    return _compute_claim_correlations(
        values, ["activity", "category", "series"]
    ).withColumnRenamed("series", "metric")
