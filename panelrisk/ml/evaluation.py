"""Score held-out data with multiple models, and build exports and metrics from the combined predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import occurrence_metrics, type_metrics
from panelrisk.sources.tables import union_tables

CLAIM_METRICS = (
    "threshold",
    "prevalence",
    "roc_auc",
    "pr_auc",
    "f1",
    "precision",
    "recall",
    "balanced_accuracy",
    "mcc",
    "accuracy",
)
TYPE_METRICS = ("accuracy", "balanced_accuracy", "f1_macro", "f1_weighted", "log_loss")

_GROUP_KEYS = ["split", "model"]
_CLAIM_COLUMNS = ["y_claim_true", "p_claim_pred", "y_claim_pred", "threshold_used"]
_TYPE_COLUMNS = ["y_type_true", "y_type_pred", "likeliest_type", "p_type_max", "p_type"]


def predict_all(
    held_out_df: DataFrame, models: Mapping[str, TwoStageModel]
) -> DataFrame:
    """Return one prediction per model and held-out row. ``p_type_true`` is null except for claims of a known type."""

    def predict(model: TwoStageModel) -> DataFrame:
        position = F.array_position(
            F.lit(model.claim_type.classes), F.col("y_type_true")
        ).cast("int")
        true_class_prob = F.when(
            F.col("y_claim_true") == 1, F.get("p_type", position - 1)
        )
        return model.predict(held_out_df).select(
            *RESIDENT_WEEK_KEYS,
            "split",
            *_CLAIM_COLUMNS,
            *_TYPE_COLUMNS,
            true_class_prob.alias("p_type_true"),
        )

    return union_tables(
        {name: predict(model) for name, model in models.items()}, "model"
    )


def claim_export(predictions: DataFrame) -> DataFrame:
    """Select each row's claim score, predicted label, threshold and true label."""
    return predictions.select(*RESIDENT_WEEK_KEYS, *_GROUP_KEYS, *_CLAIM_COLUMNS)


def type_export(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Select the most likely type and class probabilities for actual claims, whether or not a claim was predicted."""
    return predictions.filter(F.col("y_claim_true") == 1).select(
        *RESIDENT_WEEK_KEYS,
        *_GROUP_KEYS,
        "y_type_true",
        F.col("likeliest_type").alias("y_type_pred"),
        "p_type_max",
        *type_metrics.probability_columns(F.col("p_type"), classes),
    )


def build_strategy_export(predictions: DataFrame) -> DataFrame:
    """Format each model's predictions as a strategy for cost evaluation."""
    return predictions.select(
        *RESIDENT_WEEK_KEYS,
        "split",
        F.col("model").alias("strategy"),
        "y_claim_true",
        "y_claim_pred",
        "y_type_true",
        "y_type_pred",
    )


def claim_leaderboard(predictions: DataFrame) -> DataFrame:
    """Compute :data:`CLAIM_METRICS` per split and model, ranked by average precision."""
    binary_metrics = occurrence_metrics.compute_binary_metrics(
        predictions, [*_GROUP_KEYS, "threshold_used"], F.col("threshold_used")
    )
    metrics = occurrence_metrics.compute_ranking_metrics(predictions, _GROUP_KEYS).join(
        binary_metrics, _GROUP_KEYS
    )
    metrics = metrics.withColumnRenamed("threshold_used", "threshold").select(
        *_GROUP_KEYS, *CLAIM_METRICS
    )
    return occurrence_metrics.rank_models(metrics, "pr_auc")


def type_leaderboard(predictions: DataFrame) -> DataFrame:
    """Compute :data:`TYPE_METRICS` per split and model over claims of known types, ranked by macro F1."""
    metrics = type_metrics.compute_summary_metrics(
        predictions.filter(F.col("p_type_true").isNotNull()).withColumn(
            "y_type_pred", F.col("likeliest_type")
        ),
        _GROUP_KEYS,
    )
    return occurrence_metrics.rank_models(
        metrics.select(*_GROUP_KEYS, *TYPE_METRICS), "f1_macro"
    )
