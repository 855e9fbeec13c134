"""Queries that compute costs and savings from stored predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk.jobs.validation import validate_costs
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import pricing, strategies
from panelrisk.sources.schemas import (
    CLAIM_PREDICTIONS_TABLE,
    STRATEGY_PREDICTIONS_TABLE,
    TYPE_PREDICTIONS_TABLE,
)
from panelrisk.sources.storage import new_work_dir
from panelrisk.sources.tables import read_table, table_path


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the occurrence and type prediction exports into decisions, with one strategy per model."""
    return pricing.join_exports(*_load_predictions(spark, data_dir))


def strategy_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each decision at the full claim cost, or half if both the claim and its type were correctly predicted."""
    return pricing.price_decisions(
        read_table(spark, data_dir, STRATEGY_PREDICTIONS_TABLE)
    ).select(
        *RESIDENT_WEEK_KEYS,
        "split",
        "strategy",
        "y_type_true_norm",
        "y_type_pred_norm",
        "actual_cost",
        "mitigated",
        "strategy_cost",
    )


def rank_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all strategies by ascending total cost on the validation split."""
    return strategies.rank_strategies(_load_decisions(spark, data_dir))


def business_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the savings of the top two strategies relative to the do-nothing baseline."""
    return validate_costs(
        spark,
        new_work_dir(spark, "savings"),
        decisions=table_path(data_dir, STRATEGY_PREDICTIONS_TABLE),
    )


def business_validation_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main model's savings using only its occurrence and type prediction exports."""
    return validate_costs(
        spark,
        new_work_dir(spark, "savings"),
        claim_export=table_path(data_dir, CLAIM_PREDICTIONS_TABLE),
        type_export=table_path(data_dir, TYPE_PREDICTIONS_TABLE),
    )


def intervention_cost_grid(
    spark: SparkSession,
    data_dir: str,
    mitigations: Sequence[float] = (0.25, 0.5, 0.75),
    intervention_costs: Sequence[float] = (0, 50, 150),
) -> DataFrame:
    """Compute each strategy's net savings over a grid of mitigation rates and intervention costs."""
    return strategies.compute_cost_grid(
        _load_decisions(spark, data_dir), mitigations, intervention_costs
    )


def threshold_cost_curve(
    spark: SparkSession, data_dir: str, intervention_cost: float = 150.0
) -> DataFrame:
    """Compute each model's total cost per threshold and flag the threshold with the lowest validation cost."""
    cost_model = pricing.CostModel(intervention_cost=intervention_cost)
    return strategies.compute_threshold_cost_curve(
        *_load_predictions(spark, data_dir), cost_model
    )


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.classify_decisions(
        read_table(spark, data_dir, STRATEGY_PREDICTIONS_TABLE)
    )


def _load_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, CLAIM_PREDICTIONS_TABLE), read_table(
        spark, data_dir, TYPE_PREDICTIONS_TABLE
    )
