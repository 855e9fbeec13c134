"""Jobs that backtest retraining schedules and intervention policies on historical weeks and estimate savings."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.ml import policy
from panelrisk.ml.classifiers import Family
from panelrisk.ml.splits import TimeSplit
from panelrisk.ml.training import TrainingData
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import pricing
from panelrisk.operators.occurrence_metrics import compute_ranking_metrics
from panelrisk.operators.pricing import COSTS_WITH_FEE, STANDARD_COSTS, CostModel
from panelrisk.operators.selection import collect_distinct_weeks
from panelrisk.session import run_concurrently
from panelrisk.sources.schemas import read_weekly_dataset
from panelrisk.sources.tables import union_tables, table_path, write_table


def run_walk_forward_backtest(
    spark: SparkSession,
    dataset: str,
    output: str,
    first_weeks: int = 26,
    fold_weeks: int = 13,
    costs: CostModel = STANDARD_COSTS,
) -> DataFrame:
    """Run an expanding-window backtest and return metrics and savings per fold.

    Folds of ``fold_weeks`` start after ``first_weeks``. Each uses a logistic model trained on all earlier weeks, with
    a decision threshold of 0.5. Test predictions are written to ``output`` with their fold and ground truth.
    """
    rows = read_weekly_dataset(spark, dataset)
    fold_starts = collect_distinct_weeks(rows)[first_weeks::fold_weeks]
    if not fold_starts:
        raise ValueError(f"No week is left to test after the first {first_weeks}")
    splits = map(TimeSplit, fold_starts, [*fold_starts[1:], date.max])
    fold_predictions = run_concurrently(
        spark, [partial(_predict_fold, rows, split) for split in splits]
    )
    predictions = write_table(
        union_tables(dict(enumerate(fold_predictions, 1)), "fold"), output
    )

    fold_stats = predictions.groupBy("fold").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.max("train_rows").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.sum("y_claim_true").alias("claim_rows"),
        F.sum("y_claim_pred").alias("flagged_rows"),
        F.avg("p_claim_pred").alias("mean_score"),
    )
    totals = pricing.aggregate_decisions(
        pricing.classify_decisions(predictions, costs.tariff), ["fold"], costs.tariff
    )
    savings = pricing.with_savings(totals, costs.mitigation, costs.intervention_cost)
    metrics = compute_ranking_metrics(predictions, ["fold"]).select(
        "fold", "roc_auc", "pr_auc"
    )
    return fold_stats.join(metrics, "fold").join(
        savings.select("fold", "baseline_cost", "savings"), "fold"
    )


def evaluate_cost_policy(
    spark: SparkSession,
    dataset: str,
    output_dir: str,
    costs: CostModel = COSTS_WITH_FEE,
) -> dict[str, DataFrame]:
    """Evaluate a policy that intervenes only when the expected saving justifies the cost.

    Writes and returns the ``decisions`` and ``savings`` tables for the held-out weeks.
    """
    data = TrainingData.prepare(read_weekly_dataset(spark, dataset), min_weeks=2)
    [model] = data.fit_untuned(Family.logit())
    outcomes = policy.with_outcome_costs(
        policy.decide_interventions(data.held_out, model, costs), costs
    )
    value_columns = [
        "p_claim",
        "expected_cost",
        "expected_saving",
        "intervention",
        "actual_cost",
        "strategy_cost",
    ]
    outcomes = outcomes.select(
        *RESIDENT_WEEK_KEYS, "split", *value_columns, "mitigated"
    )
    decisions = write_table(outcomes, table_path(output_dir, "decisions"))
    savings = write_table(
        policy.savings_by_split(decisions), table_path(output_dir, "savings")
    )
    return {"decisions": decisions, "savings": savings}


def _predict_fold(rows: DataFrame, split: TimeSplit) -> DataFrame:
    data = TrainingData.for_split(
        rows.filter(F.col("week_start") < split.test_start), split
    )
    [model] = data.fit_untuned(Family.logit())
    train_rows = (
        F.lit(sum(data.claim_sizes.values())).cast("bigint").alias("train_rows")
    )
    output_columns = [
        "y_claim_true",
        "y_type_true",
        "p_claim_pred",
        "y_claim_pred",
        "y_type_pred",
    ]
    return model.predict(data.held_out).select(
        *RESIDENT_WEEK_KEYS, *output_columns, train_rows
    )
