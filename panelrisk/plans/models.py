"""Queries for model training and scoring.

Tree ensembles default to 400 to 600 trees and take minutes to train. Pass a smaller ``trees`` value for a faster run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs import backtest, end_to_end, features, scoring, training, validation
from panelrisk.ml import runs
from panelrisk.ml.classifiers import Family
from panelrisk.ml.training import TrainingData
from panelrisk.operators.panel import MODELLING_PERIOD
from panelrisk.operators.pricing import COSTS_WITH_FEE, CostModel
from panelrisk.operators.vitals import STANDARD_VITAL_TYPES
from panelrisk.sources.schemas import (
    HISTORY_TABLE,
    STRATEGY_PREDICTIONS_TABLE,
    read_history,
)
from panelrisk.sources.storage import new_work_dir
from panelrisk.sources.tables import literal_table, table_path


def fit_occurrence_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return held-out claim probabilities."""
    return _load_training_data(spark, data_dir).occurrence_predictions(
        Family.logit().occurrence, tune=False
    )


def fit_type_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced multinomial logistic regression and predict the type of each held-out claim."""
    return (
        _load_training_data(spark, data_dir)
        .type_predictions(Family.logit().claim_type)
        .drop("p_type")
    )


def fit_occurrence_boosted(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Fit boosted trees and return held-out claim probabilities with predictions at the tuned threshold."""
    return _load_training_data(spark, data_dir).occurrence_predictions(
        Family.named("boosted", trees).occurrence
    )


def fit_type_boosted(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Fit boosted trees and return type probabilities for each held-out claim."""
    return _load_training_data(spark, data_dir).type_predictions(
        Family.named("boosted", trees).claim_type, min_types=2
    )


def fit_occurrence_forest(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Fit a class-balanced random forest; return held-out claim probabilities with tuned-threshold predictions."""
    return _load_training_data(spark, data_dir).occurrence_predictions(
        Family.named("forest", trees).occurrence
    )


def fit_type_forest(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Fit a class-balanced random forest and return type probabilities for each held-out claim."""
    return _load_training_data(spark, data_dir).type_predictions(
        Family.named("forest", trees).claim_type
    )


def train_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-stage logistic model on the history table, save it and return its held-out metrics."""
    metrics = training.train_model(
        spark, table_path(data_dir, HISTORY_TABLE), new_work_dir(spark, "model")
    )
    rows = [{"metric": name, "value": value} for name, value in metrics.items()]
    return literal_table(spark, rows, "metric string, value double")


def score_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the two-stage model, then score the full history table with the reloaded model bundle."""
    history_path = table_path(data_dir, HISTORY_TABLE)
    model_dir = new_work_dir(spark, "model")
    training.train_model(spark, history_path, model_dir)
    return scoring.score_table(
        spark, model_dir, history_path, new_work_dir(spark, "predictions")
    )


def score_current_residents(
    spark: SparkSession, data_dir: str, week: date = MODELLING_PERIOD.last_monday
) -> DataFrame:
    """Train on the history table, then rank each facility's residents by risk for ``week`` (the latest by default)."""
    model_dir = new_work_dir(spark, "model")
    training.train_model(spark, table_path(data_dir, HISTORY_TABLE), model_dir)
    ranked_df = scoring.score_week(
        spark,
        model_dir,
        data_dir,
        week,
        new_work_dir(spark, "risk"),
        STANDARD_VITAL_TYPES,
    )
    return ranked_df.select(
        "resident_id",
        "facility_id",
        "week_start",
        "resident_age",
        "pulse_mean",
        "p_claim_pred",
        "threshold_used",
        "y_claim_pred",
        "y_type_pred",
        "risk_rank",
    )


def compare_and_export_models(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Return held-out metrics and ranks for boosted trees and both baselines, and export their predictions."""
    family = Family.named("boosted", trees)
    return training.compare_models(
        spark,
        table_path(data_dir, HISTORY_TABLE),
        new_work_dir(spark, "comparison"),
        family,
    )


def compare_model_savings(
    spark: SparkSession,
    data_dir: str,
    trees: int | None = None,
    costs: CostModel = COSTS_WITH_FEE,
) -> DataFrame:
    """Train the models and compare held-out savings, pricing each as a strategy including false positive costs."""
    output_dir = new_work_dir(spark, "comparison")
    training.compare_models(
        spark,
        table_path(data_dir, HISTORY_TABLE),
        output_dir,
        Family.named("boosted", trees),
    )
    decisions_path = table_path(output_dir, STRATEGY_PREDICTIONS_TABLE)
    return validation.validate_costs(
        spark, table_path(output_dir, "savings"), decisions_path, costs=costs
    )


def raw_to_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw tables through model training and return savings on held-out weeks."""
    return end_to_end.raw_to_savings(
        spark, data_dir, new_work_dir(spark, "run"), vital_types=STANDARD_VITAL_TYPES
    )


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history table, retrain on a newly built dataset and list both runs from the model directory."""
    model_dir = new_work_dir(spark, "model")
    dataset_path = table_path(new_work_dir(spark, "dataset"), "weekly_model_dataset")
    training.train_model(spark, table_path(data_dir, HISTORY_TABLE), model_dir)
    features.build_dataset(
        spark, data_dir, dataset_path, vital_types=STANDARD_VITAL_TYPES
    )
    training.train_model(spark, dataset_path, model_dir)
    return runs.load_run_history(spark, model_dir)


def backtest_retraining(
    spark: SparkSession, data_dir: str, first_weeks: int = 26, fold_weeks: int = 13
) -> DataFrame:
    """Run a walk-forward backtest of ranking metrics and savings, retraining per fold (quarterly by default)."""
    output_dir = new_work_dir(spark, "backtest")
    return backtest.run_walk_forward_backtest(
        spark, table_path(data_dir, HISTORY_TABLE), output_dir, first_weeks, fold_weeks
    )


def expected_cost_policy(
    spark: SparkSession, data_dir: str, costs: CostModel = COSTS_WITH_FEE
) -> DataFrame:
    """Return each held-out week's expected claim cost, intervention chosen by expected savings and actual outcome."""
    outputs = backtest.evaluate_cost_policy(
        spark, table_path(data_dir, HISTORY_TABLE), new_work_dir(spark, "policy"), costs
    )
    return outputs["decisions"].drop("mitigated")


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.prepare(read_history(spark, data_dir), min_weeks=2)
