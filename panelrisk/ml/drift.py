"""Feature drift monitoring of new data against a model's training data."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.ml.features import category, feature_columns, numbers
from panelrisk.operators.distributions import exact_quantiles
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources.storage import checkpoint

DECILES = [Fraction(step, 10) for step in range(1, 10)]
# A value must exceed a bin edge by more than floating-point error, and proportions are floored to handle empty bins.
CUT_TOLERANCE = 1e-9
MIN_PROPORTION = 1e-4


def monthly_drift(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) and missing rates per ``current_df`` month and training feature.

    Numeric features are binned by training decile. Categorical features get one bin per training level, plus one for
    all unseen levels. Missing values get a separate bin.
    """
    numeric_cols, categorical_cols = feature_columns(train_df)
    edges = exact_quantiles(
        train_df, numbers(train_df, numeric_cols), DECILES, nearest_rank=True
    )

    def compute_bin_proportions(df: DataFrame, *keys: str) -> DataFrame:
        bins = [
            _decile(values, edges.get(name, [])).alias(name)
            for name, values in numbers(df, numeric_cols).items()
        ]
        bins += [category(df, name).alias(name) for name in categorical_cols]
        counts_df = (
            df.unpivot(list(keys), bins, "feature", "bin")
            .groupBy(*keys, "feature", "bin")
            .count()
        )
        counts_df = counts_df.withColumn(
            "row_count", F.sum("count").over(Window.partitionBy(*keys, "feature"))
        )
        return counts_df.withColumn("share", F.col("count") / F.col("row_count"))

    observed = F.col("share")
    expected = F.col("expected")
    is_missing = F.col("bin").isNull()
    expected_df = checkpoint(
        compute_bin_proportions(train_df).select(
            "feature", "bin", observed.alias("expected")
        )
    )
    # Start from the PSI with every bin empty, then substitute the actual term for each bin observed in the month.
    empty_psi_df = expected_df.groupBy("feature").agg(
        F.sum(_psi_term(F.lit(0), expected)).alias("psi_if_empty"),
        F.sum(F.when(is_missing, expected).otherwise(0)).alias("train_missing_share"),
    )
    group_keys = ["month_start", "feature", "row_count"]
    observed_df = compute_bin_proportions(
        current_df.withColumn("month_start", calendar.month_start("week_start")),
        "month_start",
    )
    return (
        join_skewed_lookup(observed_df, expected_df, ["feature", "bin"])
        .groupBy(
            *group_keys,
            is_missing.alias("is_missing"),
            F.when(expected.isNotNull(), F.col("bin")),
        )
        .agg(
            F.sum(observed).alias("share"),
            F.coalesce(F.max(expected), F.lit(0)).alias("expected"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(F.col("is_missing"), observed).otherwise(0)).alias(
                "missing_share"
            ),
            F.sum(_psi_term(observed, expected) - _psi_term(F.lit(0), expected)).alias(
                "change"
            ),
        )
        .join(empty_psi_df, "feature")
        .select(
            *group_keys,
            "missing_share",
            "train_missing_share",
            (F.col("psi_if_empty") + F.col("change")).alias("psi"),
        )
    )


def _decile(values: Column, edges: Sequence[float]) -> Column:
    bin_index = sum(
        ((values - edge > CUT_TOLERANCE).cast("int") for edge in edges), F.lit(0)
    )
    return F.when(values.isNotNull(), bin_index).cast("string")


def _psi_term(observed: Column, expected: Column) -> Column:
    observed, expected = (
        F.greatest(proportion, F.lit(MIN_PROPORTION))
        for proportion in (observed, expected)
    )
    return (observed - expected) * F.log(observed / expected)
