"""Feature screening queries on the labelled history, run before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs.profiles import profile_dataset
from panelrisk.operators import profiling, screening
from panelrisk.sources.schemas import HISTORY_TABLE, read_history
from panelrisk.sources.storage import new_work_dir
from panelrisk.sources.tables import table_path


def profile_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile report for the labelled history and return its summary."""
    return profile_dataset(
        spark,
        table_path(data_dir, HISTORY_TABLE),
        new_work_dir(spark, "history-profile"),
    )["summary"]


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 columns with the most missing values."""
    return profiling.missingness(read_history(spark, data_dir))


def weekly_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each week, the fraction of rows with a claim in the following week."""
    return screening.compute_claim_rates(read_history(spark, data_dir), "week_start")


def top_claim_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent next-week claim types."""
    return screening.top_claim_types(read_history(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the next-week claim flag."""
    return screening.target_correlations(read_history(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the six features most correlated with the next-week claim flag."""
    history = read_history(spark, data_dir)
    return screening.compute_class_histograms(
        history, screening.select_top_features(history, 6)
    )


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim rate in each exact decile of the feature most correlated with the target."""
    history = read_history(spark, data_dir)
    [top_feature] = screening.select_top_features(history, 1)
    return screening.compute_decile_lift(history, top_feature)


def approx_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim rate in each approximate decile of every numeric feature."""
    return screening.approximate_decile_lift(read_history(spark, data_dir))


def category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim rate for each level of the low-cardinality categorical features."""
    return screening.compute_category_rates(read_history(spark, data_dir))


def type_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by absolute one-vs-rest correlation for each of the five most frequent claim types."""
    return screening.compute_type_correlations(read_history(spark, data_dir))
