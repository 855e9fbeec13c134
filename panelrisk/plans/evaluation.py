"""Queries that evaluate stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.names import VAL
from panelrisk.operators import occurrence_metrics, type_metrics
from panelrisk.operators.selection import filter_by_values
from panelrisk.sources.schemas import CLAIM_PREDICTIONS_TABLE, TYPE_PREDICTIONS_TABLE
from panelrisk.sources.tables import read_table

_GROUP_KEYS = ["split", "model"]


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation F1 at every candidate threshold and flag the best threshold."""
    val_predictions = filter_by_values(
        read_table(spark, data_dir, CLAIM_PREDICTIONS_TABLE), split=VAL
    )
    return occurrence_metrics.search_thresholds(val_predictions, ["model"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for each model at its own decision threshold."""
    predictions = read_table(spark, data_dir, CLAIM_PREDICTIONS_TABLE)
    return occurrence_metrics.compute_binary_metrics(
        predictions, _GROUP_KEYS, F.col("threshold_used")
    )


def occurrence_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank occurrence models within each split by exact average precision and report exact ROC-AUC."""
    metrics = occurrence_metrics.compute_ranking_metrics(
        read_table(spark, data_dir, CLAIM_PREDICTIONS_TABLE), _GROUP_KEYS
    )
    return occurrence_metrics.rank_models(metrics, "pr_auc")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.005 and average precision within 0.01, without sorting the predictions."""
    metrics = occurrence_metrics.approximate_ranking_metrics(
        read_table(spark, data_dir, CLAIM_PREDICTIONS_TABLE), _GROUP_KEYS
    )
    return metrics.withColumnsRenamed(
        {"roc_auc": "roc_auc_estimate", "pr_auc": "pr_auc_estimate"}
    )


def weekly_triage_list(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Return the highest-risk residents per model and week, limited to the ``share`` that staff can follow up."""
    predictions = read_table(spark, data_dir, CLAIM_PREDICTIONS_TABLE)
    return occurrence_metrics.build_triage_list(
        predictions, ["model", "week_start"], share
    )


def type_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each claim type model."""
    return type_metrics.compute_class_metrics(
        read_table(spark, data_dir, TYPE_PREDICTIONS_TABLE), _GROUP_KEYS
    )


def type_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claim type models within each split by macro F1 and report accuracy and log loss."""
    predictions = type_metrics.with_true_probability(
        read_table(spark, data_dir, TYPE_PREDICTIONS_TABLE)
    )
    return occurrence_metrics.rank_models(
        type_metrics.compute_summary_metrics(predictions, _GROUP_KEYS), "f1_macro"
    )
