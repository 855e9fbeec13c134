"""Job that evaluates the cost impact of stored predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import pricing, strategies
from panelrisk.operators.pricing import STANDARD_COSTS, CostModel
from panelrisk.operators.selection import filter_by_values
from panelrisk.sources import storage
from panelrisk.sources.tables import read_parquet, union_tables, write_table

MAIN_MODEL = "boosted_main"
MAIN_MODEL_ONLY = "main_model_only"

# Either the path to a table with a split column, or a mapping from split name to path.
Predictions = str | Mapping[str, str] | None


def validate_costs(
    spark: SparkSession,
    output: str,
    decisions: Predictions = None,
    claim_export: Predictions = None,
    type_export: Predictions = None,
    main_model: str = MAIN_MODEL,
    costs: CostModel = STANDARD_COSTS,
) -> DataFrame:
    """Write the savings of the top two strategies relative to a no-action baseline.

    Uses per-strategy ``decisions`` if they exist. Otherwise, combines the claim and type exports of ``main_model``
    into a single strategy and compares it with the baseline.
    """
    if _predictions_exist(spark, decisions):
        classified_df = pricing.classify_decisions(
            _read_predictions(spark, decisions), costs.tariff
        )
    elif _predictions_exist(spark, claim_export) and _predictions_exist(
        spark, type_export
    ):
        exports = [
            _filter_by_model(_read_predictions(spark, source), main_model)
            for source in (claim_export, type_export)
        ]
        classified_df = pricing.classify_exports(*exports, costs.tariff).withColumn(
            "strategy", F.lit(MAIN_MODEL_ONLY)
        )
    else:
        raise FileNotFoundError(
            f"No predictions to validate: found neither per-strategy decisions ({decisions}) "
            f"nor both exports of the main model ({claim_export}, {type_export})"
        )
    return write_table(strategies.summarize_savings(classified_df, costs), output)


def _predictions_exist(spark: SparkSession, source: Predictions) -> bool:
    paths = source.values() if isinstance(source, Mapping) else [source]
    return bool(source) and all(storage.exists(spark, path) for path in paths)


def _read_predictions(
    spark: SparkSession, source: str | Mapping[str, str]
) -> DataFrame:
    if isinstance(source, Mapping):
        return union_tables(
            {split: read_parquet(spark, path) for split, path in source.items()},
            "split",
        )
    return read_parquet(spark, source)


def _filter_by_model(df: DataFrame, model: str) -> DataFrame:
    return (
        filter_by_values(df, model=model)
        if "model" in df.columns
        else df.withColumn("model", F.lit(model))
    )
