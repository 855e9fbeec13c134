"""Cost-sensitive policy that selects interventions by expected savings instead of a risk threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.operators.pricing import CostModel, price_claims
from panelrisk.sources.tables import literal_table


def decide_interventions(
    df: DataFrame, model: TwoStageModel, costs: CostModel
) -> DataFrame:
    """Add ``p_claim``, ``expected_cost``, ``expected_saving`` and ``intervention``. Requires a ``features`` column.

    Both stages must be class-balanced; reweighting their probabilities by the training priors undoes the balancing.
    The intervention is the claim group with the highest expected loss (ties go to the first by name), or null if its
    expected benefit does not exceed its cost.
    """
    priors = dict(zip(model.occurrence.classes, model.occurrence.priors))
    weighted_claim_prob = F.col("p_claim_pred") * priors.get("1", 0.0)
    weighted_type_probs = F.zip_with(
        "p_type", F.lit(model.claim_type.priors), lambda prob, prior: prob * prior
    )

    def build_loss_struct(
        group: str, claim_cost: float, class_indices: Sequence[int]
    ) -> Column:
        group_prob = _total(
            F.filter("p_type", lambda _, index: index.isin(class_indices))
        ) / _total(F.col("p_type"))
        return F.struct(
            (-F.col("p_claim") * group_prob * claim_cost).alias("negated"),
            F.lit(group).alias("group"),
        )

    top_loss = F.array_min("losses")
    return (
        model.predict(df)
        .withColumn(
            "p_claim",
            weighted_claim_prob
            / (
                weighted_claim_prob + (1 - F.col("p_claim_pred")) * priors.get("0", 0.0)
            ),
        )
        .withColumn("p_type", weighted_type_probs)
        .withColumn(
            "losses",
            F.array(
                *[
                    build_loss_struct(*group)
                    for group in _get_claim_group_costs(df.sparkSession, model, costs)
                ]
            ),
        )
        .withColumn("expected_cost", -_total(F.col("losses.negated")))
        .withColumn(
            "expected_saving",
            -top_loss["negated"] * costs.mitigation - costs.intervention_cost,
        )
        .withColumn(
            "intervention", F.when(F.col("expected_saving") > 0, top_loss["group"])
        )
        .drop("losses", "p_type")
    )


def with_outcome_costs(decisions: DataFrame, costs: CostModel) -> DataFrame:
    """Add ``mitigated``, ``actual_cost`` and ``strategy_cost`` to decisions that have ground-truth labels."""
    labeled_df = decisions.withColumn(
        "claimed", F.when(F.col("y_claim_true") == 1, F.col("y_type_true"))
    )
    intervention_cost = F.when(
        F.col("intervention").isNotNull(), costs.intervention_cost
    ).otherwise(0.0)
    residual_fraction = F.when(F.col("mitigated"), 1 - costs.mitigation).otherwise(1.0)
    return (
        price_claims(labeled_df, "claimed", costs.tariff)
        .withColumn("mitigated", F.col("intervention").eqNullSafe(F.col("claim_type")))
        .withColumnRenamed("claim_cost", "actual_cost")
        .withColumn(
            "strategy_cost",
            F.col("actual_cost") * residual_fraction + intervention_cost,
        )
        .drop("claimed", "claim_type")
    )


def savings_by_split(outcomes: DataFrame) -> DataFrame:
    """Aggregate intervention counts, mitigated claims and savings against a no-intervention baseline per split."""
    savings = F.sum("actual_cost") - F.sum("strategy_cost")
    return outcomes.groupBy("split").agg(
        F.count("intervention").alias("intervened_rows"),
        F.count_if("mitigated").alias("mitigated_rows"),
        F.sum("actual_cost").alias("baseline_cost"),
        F.sum("strategy_cost").alias("strategy_cost"),
        savings.alias("savings"),
        F.try_divide(savings, F.sum("actual_cost")).alias("savings_rate"),
    )


def _get_claim_group_costs(
    spark: SparkSession, model: TwoStageModel, costs: CostModel
) -> list[tuple[str, float, list[int]]]:
    """Return (claim group, cost, class indices) for each group that the model's claim types map to."""
    claim_types = [
        {"position": index, "label": label}
        for index, label in enumerate(model.claim_type.classes)
    ]
    priced_df = price_claims(
        literal_table(spark, claim_types, "position int, label string"),
        "label",
        costs.tariff,
    )
    return sorted(
        priced_df.groupBy("claim_type", "claim_cost")
        .agg(F.collect_list("position"))
        .collect()
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
