import math
import random

import pytest
from pyspark.sql import functions as F

from panelrisk.operators import occurrence_metrics, type_metrics
from panelrisk.plans import evaluation
from tests.comparison import assert_rows_equal
from tests.rows import table

SCORES_SCHEMA = "model string, y_claim_true int, p_claim_pred double"


@pytest.fixture
def scored(spark):
    return table(
        spark,
        SCORES_SCHEMA,
        ("m", 0, 0.1),
        ("m", 0, 0.4),
        ("m", 1, 0.35),
        ("m", 1, 0.8),
    )


def brute_force_aucs(rows):
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    precisions = [
        sum(p >= pos for p in positives) / sum(score >= pos for _, score in rows)
        for pos in positives
    ]
    return u_statistic / (len(positives) * len(negatives)), sum(precisions) / len(
        positives
    )


def test_ranking_metrics(spark, scored):
    edge_cases = table(
        spark,
        SCORES_SCHEMA,
        ("tied", 1, 0.3),
        *[("tied", 0, 0.3)] * 3,
        ("none", 0, 0.2),
        ("all", 1, 0.0),
    )
    assert_rows_equal(
        occurrence_metrics.compute_ranking_metrics(scored.union(edge_cases), ["model"]),
        [
            ("m", 4, 2, 0.75, 5 / 6),
            ("tied", 4, 1, 0.5, 0.25),
            ("none", 1, 0, None, 0),
            ("all", 1, 1, None, 1),
        ],
    )


def test_binary_metrics(scored):
    actual = occurrence_metrics.compute_binary_metrics(scored, ["model"], 0.5)
    assert_rows_equal(
        actual, [("m", 1, 0, 1, 2, 0.5, 1, 0.5, 2 / 3, 0.75, 0.75, 1 / math.sqrt(3))]
    )


def test_binary_metrics_with_single_class(spark):
    actual = occurrence_metrics.compute_binary_metrics(
        table(spark, SCORES_SCHEMA, ("m", 0, 0.1)), ["model"], 0.5
    )
    assert_rows_equal(
        actual.select("precision", "recall", "f1", "balanced_accuracy", "mcc"),
        [(0, 0, 0, 1, 0)],
    )


def test_matthews_correlation_does_not_overflow(spark):
    perfect_df = spark.range(400_000).withColumns(
        {"y_claim_true": F.col("id") % 2, "p_claim_pred": F.col("id") % 2}
    )
    assert (
        occurrence_metrics.compute_binary_metrics(perfect_df, [], 0.5).first().mcc == 1
    )


def test_threshold_search_breaks_ties_by_lowest_threshold(scored):
    best_df = occurrence_metrics.search_thresholds(scored, ["model"]).filter("is_best")
    assert_rows_equal(best_df.select("threshold", "f1"), [(0.125, 0.8)])


def test_approximate_metrics_are_within_tolerance_across_score_distributions(spark):
    rng = random.Random(3)
    samples = [
        (label, min(1.0, rng.random() * (1 + label)))
        for label in (int(rng.random() < 0.2) for _ in range(900))
    ]
    groups = {
        "spread": samples,
        "crowded": [(label, 0.3 + score * 1e-9) for label, score in samples],
        "coarse": [(label, round(score, 1)) for label, score in samples],
        "two rows": [(1, 0.500001), (0, 0.5)],
    }
    scored = table(
        spark,
        SCORES_SCHEMA,
        *[(name, *row) for name, rows in groups.items() for row in rows],
    )
    actual = occurrence_metrics.approximate_ranking_metrics(scored, ["model"]).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(rows)) for name, rows in groups.items()
    )
    for row in actual:
        roc_auc, average_precision = brute_force_aucs(groups[row.model])
        assert row.roc_auc == pytest.approx(roc_auc, abs=0.005)
        assert row.pr_auc == pytest.approx(average_precision, abs=0.01)


def test_approximate_metrics_are_within_tolerance_on_supplied_predictions(
    spark, data_dir
):
    estimates = sorted(evaluation.approx_ranking_metrics(spark, data_dir).collect())
    exact = sorted(evaluation.occurrence_leaderboard(spark, data_dir).collect())
    assert [row[:4] for row in estimates] == [row[:4] for row in exact]
    assert [row.roc_auc_estimate for row in estimates] == pytest.approx(
        [row.roc_auc for row in exact], abs=0.005
    )
    assert [row.pr_auc_estimate for row in estimates] == pytest.approx(
        [row.pr_auc for row in exact], abs=0.01
    )


def test_type_metrics(spark):
    predictions = table(
        spark,
        "y_type_true string, y_type_pred string, p_type__a double, p_type__b double",
        ("a", "a", 0.7, 0.2),
        ("a", "b", 0.2, 0.7),
        ("b", "b", 0.3, 0.6),
        ("b", "c", 0.1, 0.3),
    )
    actual = type_metrics.compute_summary_metrics(
        type_metrics.with_true_probability(predictions), []
    )
    assert_rows_equal(
        actual, [(4, 0.5, 0.5, 7 / 18, 7 / 12, -math.log(0.7 * 0.2 * 0.6 * 0.3) / 4)]
    )


def test_exported_probabilities_round_trip_with_colliding_class_names(spark):
    class_probs = {"Fall": 0.1, "fall": 0.2, "Medication Error": 0.3, "a.b": 0.4}
    df = table(
        spark, "y_type_true string", *[(label,) for label in [*class_probs, "unseen"]]
    )
    export_df = df.select(
        "*",
        *type_metrics.probability_columns(
            F.lit(list(class_probs.values())), list(class_probs)
        ),
    )
    assert {"p_type__fall", "p_type__medication_error"} <= set(export_df.columns)
    actual = type_metrics.with_true_probability(export_df).select(
        "y_type_true", "p_type_true"
    )
    assert dict(actual.collect()) == {**class_probs, "unseen": 0}
