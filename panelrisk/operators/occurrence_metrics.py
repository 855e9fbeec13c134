"""Evaluation metrics for claim occurrence predictions.

Metrics are computed from rows with ``y_claim_true`` (0 or 1), ``p_claim_pred`` and grouping columns such as
split and model. The fitted model is not required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.numbers import (
    round_for_ranking,
    bin_index,
    ratio_or_zero,
    sum_if,
)
from panelrisk.operators.ordering import with_running_totals, top_fraction_per_group
from panelrisk.sources.storage import checkpoint

# The candidate decision thresholds 0.05, 0.075, ..., 0.95.
THRESHOLDS = tuple((step + 2) / 40 for step in range(37))
SCORE_BINS = 8_192

_CLASS_LABELS = {"claims": 1, "others": 0}


def threshold_bucket(thresholds: Sequence[float]) -> Column:
    """Count the ascending thresholds that a row's score meets. Rows in the same bucket can be aggregated together."""
    return bin_index(F.col("p_claim_pred"), thresholds, or_equal=True).alias("reached")


def expand_by_threshold(
    bucket_totals: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Explode totals grouped by :func:`threshold_bucket` into one row per threshold, with a ``flagged`` column."""
    grid = F.posexplode(F.lit(list(thresholds))).alias("grid_step", "threshold")
    return bucket_totals.select("*", grid).withColumn(
        "flagged", F.col("grid_step") < F.col("reached")
    )


def search_thresholds(
    predictions: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute F1 at every threshold in one pass. ``is_best`` marks the highest; ties go to the lowest threshold."""
    flagged = F.col("flagged")
    positives = F.col("claims")
    negatives = F.col("others")
    bucket_totals = predictions.groupBy(*keys, threshold_bucket(thresholds)).agg(
        *_class_counts()
    )
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("f1"), "grid_step")
    return (
        expand_by_threshold(bucket_totals, thresholds)
        .groupBy(*keys, "grid_step", "threshold")
        .agg(
            sum_if(flagged, positives).alias("tp"),
            sum_if(flagged, negatives).alias("fp"),
            sum_if(~flagged, positives).alias("fn"),
        )
        .withColumn("f1", _f1())
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def compute_binary_metrics(
    predictions: DataFrame, keys: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute the confusion matrix and derived metrics at a threshold. A zero denominator gives 0."""
    flagged = F.col("p_claim_pred") >= threshold
    is_positive = F.col("y_claim_true") == 1
    counts = predictions.groupBy(*keys).agg(
        F.count_if(flagged & is_positive).alias("tp"),
        F.count_if(flagged & ~is_positive).alias("fp"),
        F.count_if(~flagged & is_positive).alias("fn"),
        F.count_if(~flagged & ~is_positive).alias("tn"),
    )
    # Cast to double because the product of four counts overflows 64 bits at about 100,000 rows.
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    row_count = tp + fp + fn + tn
    recall = F.try_divide(tp, tp + fn)
    specificity = F.try_divide(tn, tn + fp)
    return counts.withColumns(
        {
            "prevalence": ratio_or_zero(tp + fn, row_count),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": _f1(),
            "accuracy": ratio_or_zero(tp + tn, row_count),
            "balanced_accuracy": F.coalesce(
                (recall + specificity) / 2, recall, specificity
            ),
            "mcc": ratio_or_zero(
                tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
            ),
        }
    )


def compute_ranking_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half, null with only one class) and ``pr_auc`` (average precision)."""
    with_sort_key = predictions.withColumn("descending", -F.col("p_claim_pred"))
    cumulative_counts = with_running_totals(
        with_sort_key.groupBy(*keys, "descending").agg(*_class_counts()),
        keys,
        ["descending"],
        sums={f"{name}_so_far": name for name in _CLASS_LABELS},
        sample_from=with_sort_key,
    )
    return cumulative_counts.groupBy(*keys).agg(*_auc_aggregates())


def approximate_ranking_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Approximate :func:`compute_ranking_metrics` within the given absolute tolerances, usually in a single scan.

    Scores are grouped into fixed bins and treated as ties within each bin. The bin counts also bound the error
    this introduces. Groups whose error bounds exceed the tolerances fall back to the exact computation.
    """
    score = F.col("p_claim_pred")
    score_bin = F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * SCORE_BINS)
    cumulative_window = Window.partitionBy(*keys).orderBy(F.desc("bin"))
    bins = (
        predictions.groupBy(*keys, score_bin.alias("bin"))
        .agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(cumulative_window)
                for name in _CLASS_LABELS
            }
        )
    )
    positives = F.col("claims").cast("double")
    negatives = F.col("others")
    has_mixed_scores = F.col("mixed")
    tp = F.col("claims_so_far")
    fp = F.col("others_so_far")
    best_precision = F.try_divide(tp, tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    roc_error = ratio_or_zero(
        sum_if(has_mixed_scores, positives * negatives / 2),
        F.sum(positives) * F.sum(negatives),
    )
    pr_error = ratio_or_zero(
        sum_if(has_mixed_scores, positives * (best_precision - worst_precision)),
        F.sum(positives),
    )
    within_tolerance = (roc_error <= roc_tolerance) & (pr_error <= pr_tolerance)
    estimates = checkpoint(
        bins.groupBy(*keys).agg(*_auc_aggregates(), within_tolerance.alias("close"))
    )

    accepted = estimates.filter("close").drop("close")
    to_recompute = estimates.filter(~F.col("close"))
    if to_recompute.isEmpty():
        return accepted
    return accepted.unionByName(
        compute_ranking_metrics(
            predictions.join(to_recompute, list(keys), "left_semi"), keys
        )
    )


def rank_models(metrics: DataFrame, metric_col: str) -> DataFrame:
    """Add ``model_rank`` by descending ``metric_col``, breaking ties by name. Expects one row per split and model."""
    rank_window = Window.partitionBy("split").orderBy(
        round_for_ranking(metric_col).desc(), "model"
    )
    return metrics.withColumn("model_rank", F.row_number().over(rank_window))


def build_triage_list(
    predictions: DataFrame, keys: Sequence[str], fraction: float = 0.05
) -> DataFrame:
    """Return the top ``fraction`` of each group's distinct residents, rounded up and ranked by their highest score."""
    with_sort_key = predictions.withColumn("descending", -F.col("p_claim_pred"))
    residents = with_sort_key.groupBy(*keys, "resident_id").agg(
        F.min("descending").alias("descending")
    )
    return top_fraction_per_group(
        residents,
        keys,
        ["descending", "resident_id"],
        fraction,
        sample_from=with_sort_key,
    ).select(
        *keys,
        F.col("rank").alias("risk_rank"),
        "resident_id",
        (-F.col("descending")).alias("p_claim_pred"),
        F.col("group_size").alias("scored_residents"),
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("y_claim_true") == label).alias(name)
        for name, label in _CLASS_LABELS.items()
    ]


def _f1() -> Column:
    return ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def _auc_aggregates() -> list[Column]:
    """Build AUC aggregates from per-score class counts and their running totals in descending score order."""
    positives = F.col("claims").cast("double")
    negatives = F.col("others").cast("double")
    tp = F.col("claims_so_far")
    fp = F.col("others_so_far")
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    return [
        (F.sum("claims") + F.sum("others")).alias("row_count"),
        F.sum("claims").alias("positive_rows"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        ratio_or_zero(F.sum(positives * (tp / (tp + fp))), F.sum(positives)).alias(
            "pr_auc"
        ),
    ]
