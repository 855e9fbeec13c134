"""Multiclass classification metrics for claim types, computed from ``y_type_true`` and ``y_type_pred``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.naming import column, disambiguate_names
from panelrisk.functions.numbers import ratio_or_zero, sum_if

PROBABILITY_PREFIX = "p_type__"


def probability_columns(probabilities: Column, classes: Sequence[str]) -> list[Column]:
    """Split an array of class probabilities into one column per class, such as ``p_type__medication_error``.

    Colliding names are disambiguated, and each column's metadata records its original class label.
    """
    names = disambiguate_names({label: label.replace(" ", "_") for label in classes})
    return [
        probabilities[index].alias(
            PROBABILITY_PREFIX + names[label].lower(), metadata={"class": label}
        )
        for index, label in enumerate(classes)
    ]


def with_true_probability(predictions: DataFrame) -> DataFrame:
    """Add ``p_type_true`` from the true type's ``p_type__`` column, defaulting to 0 if there is none."""
    true_label = F.col("y_type_true")
    true_slug = F.col("true_slug")
    candidates = [
        F.when(
            (
                true_label == field.metadata["class"]
                if "class" in field.metadata
                else true_slug == field.name.removeprefix(PROBABILITY_PREFIX)
            ),
            column(field.name),
        )
        for field in predictions.schema
        if field.name.startswith(PROBABILITY_PREFIX)
    ]
    return (
        predictions.withColumn("true_slug", F.translate(F.lower(true_label), " ", "_"))
        .withColumn("p_type_true", F.coalesce(*candidates, F.lit(0.0)))
        .drop("true_slug")
    )


def compute_class_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for every true or predicted type in each group."""
    return _aggregate_per_class(predictions, keys, loss=F.lit(0.0)).drop("loss")


def compute_summary_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, balanced accuracy, macro and weighted F1 and log loss per group. Requires ``p_type_true``."""
    eps = sys.float_info.epsilon
    loss = -F.log(F.least(F.greatest("p_type_true", F.lit(eps)), F.lit(1 - eps)))
    row_count = F.sum("true_rows")
    return (
        _aggregate_per_class(predictions, keys, loss)
        .groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            (F.sum("correct_rows") / row_count).alias("accuracy"),
            F.avg(F.when(F.col("true_rows") > 0, F.col("recall"))).alias(
                "balanced_accuracy"
            ),
            F.avg("f1").alias("f1_macro"),
            (F.sum(F.col("f1") * F.col("true_rows")) / row_count).alias("f1_weighted"),
            (F.sum("loss") / row_count).alias("log_loss"),
        )
    )


def _aggregate_per_class(
    predictions: DataFrame, keys: Sequence[str], loss: Column
) -> DataFrame:
    """Build the confusion matrix, then sum its cells by true and by predicted type to get per-class metrics."""
    confusion_matrix = predictions.groupBy(*keys, "y_type_true", "y_type_pred").agg(
        F.count("*").alias("rows"), F.sum(loss).alias("loss")
    )
    exploded_labels = F.posexplode(F.array("y_type_true", "y_type_pred")).alias(
        "side", "claim_type"
    )
    is_true_label = F.col("side") == 0
    row_count = F.col("rows")
    true_positives = F.col("correct_rows")
    return (
        confusion_matrix.select("*", exploded_labels)
        .groupBy(*keys, "claim_type")
        .agg(
            sum_if(is_true_label, row_count).alias("true_rows"),
            sum_if(~is_true_label, row_count).alias("predicted_rows"),
            sum_if(
                is_true_label & (F.col("y_type_true") == F.col("y_type_pred")),
                row_count,
            ).alias("correct_rows"),
            sum_if(is_true_label, F.col("loss")).alias("loss"),
        )
        .withColumns(
            {
                "precision": ratio_or_zero(true_positives, "predicted_rows"),
                "recall": ratio_or_zero(true_positives, "true_rows"),
                "f1": ratio_or_zero(
                    2 * true_positives, F.col("true_rows") + F.col("predicted_rows")
                ),
            }
        )
    )
