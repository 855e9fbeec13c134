"""Cost calculations for claims and intervention strategy decisions.

A *decision* is a row with ``y_claim_true``, ``y_claim_pred``, ``y_type_true`` and ``y_type_pred``. It is
*mitigated* when an actual claim was flagged and its claim group was also predicted correctly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.numbers import sum_if
from panelrisk.functions.tariff import DEFAULT_COST_SCHEDULE, ClaimCostSchedule
from panelrisk.functions.text import fold
from panelrisk.names import NO_CLAIM, RESIDENT_WEEK_KEYS
from panelrisk.operators.selection import drop_incomplete

PREDICTION_KEY = ["model", "split", *RESIDENT_WEEK_KEYS]

_LABEL_SUFFIXES = ("true", "pred")


@dataclass(frozen=True)
class CostModel:
    """Cost assumptions: claim prices, the fraction saved on a mitigated claim, and the cost per intervention."""

    tariff: ClaimCostSchedule = DEFAULT_COST_SCHEDULE
    mitigation: float = 0.5
    intervention_cost: float = 0.0


STANDARD_COSTS = CostModel()
COSTS_WITH_FEE = CostModel(intervention_cost=150.0)


def price_claims(
    df: DataFrame,
    claim_type_col: str,
    tariff: ClaimCostSchedule = DEFAULT_COST_SCHEDULE,
) -> DataFrame:
    """Map a free-text type to its claim group (``claim_type``) and price (``claim_cost``)."""
    categorized = _with_claim_groups(df, {"claim_type": fold(claim_type_col)}, tariff)
    return categorized.withColumn("claim_cost", tariff.price_of(F.col("claim_type")))


def classify_decisions(
    decisions: DataFrame, tariff: ClaimCostSchedule = DEFAULT_COST_SCHEDULE
) -> DataFrame:
    """Add the actual and predicted claim groups, a ``mitigated`` flag, and a row weight (``copies``) of 1.

    The group is ``NoClaim`` whenever the corresponding claim flag is 0, regardless of the type.
    """
    normalized_types = {
        f"y_type_{suffix}_norm": F.when(
            _is_claim_flag_set(suffix), fold(f"y_type_{suffix}")
        )
        for suffix in _LABEL_SUFFIXES
    }
    return _with_claim_groups(decisions, normalized_types, tariff).withColumns(
        {"mitigated": _is_mitigated(), "copies": F.lit(1)}
    )


def price_decisions(
    decisions: DataFrame, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Classify decisions and add the claim's ``actual_cost`` and the ``strategy_cost`` after any intervention."""
    residual_fraction = F.when(F.col("mitigated"), 1 - costs.mitigation).otherwise(1.0)
    return (
        classify_decisions(decisions, costs.tariff)
        .withColumn("actual_cost", costs.tariff.price_of(F.col("y_type_true_norm")))
        .withColumn(
            "strategy_cost",
            F.col("actual_cost") * residual_fraction
            + F.col("y_claim_pred") * costs.intervention_cost,
        )
        .drop("copies")
    )


def join_exports(
    claim_predictions: DataFrame, type_predictions: DataFrame
) -> DataFrame:
    """Left join claim and type predictions into one decision per matching pair, with the model as ``strategy``."""
    types = type_predictions.select(*PREDICTION_KEY, "y_type_true", "y_type_pred")
    return claim_predictions.join(types, PREDICTION_KEY, "left").select(
        *RESIDENT_WEEK_KEYS,
        "split",
        F.col("model").alias("strategy"),
        "p_claim_pred",
        "y_claim_true",
        "y_claim_pred",
        *[
            F.coalesce(f"y_type_{suffix}", F.lit(NO_CLAIM)).alias(f"y_type_{suffix}")
            for suffix in _LABEL_SUFFIXES
        ],
    )


def classify_exports(
    claim_predictions: DataFrame,
    type_predictions: DataFrame,
    tariff: ClaimCostSchedule = DEFAULT_COST_SCHEDULE,
) -> DataFrame:
    """Like :func:`join_exports` followed by :func:`classify_decisions`, with duplicate pairs counted in ``copies``.

    Pre-aggregation limits join fan-out: even with duplicate keys, a claim row matches at most one row per
    combination of claim groups.
    """
    normalized_types = {
        f"y_type_{suffix}_norm": fold(f"y_type_{suffix}") for suffix in _LABEL_SUFFIXES
    }
    type_counts = (
        _with_claim_groups(type_predictions, normalized_types, tariff)
        .groupBy(*PREDICTION_KEY, *normalized_types)
        .agg(F.count("*").alias("copies"))
    )
    return (
        claim_predictions.join(type_counts, PREDICTION_KEY, "left")
        .withColumns(
            {
                name: F.when(_is_claim_flag_set(suffix), F.col(name))
                for name, suffix in zip(normalized_types, _LABEL_SUFFIXES)
            }
        )
        .fillna({"copies": 1, **dict.fromkeys(normalized_types, NO_CLAIM)})
        .withColumns({"mitigated": _is_mitigated(), "strategy": F.col("model")})
    )


def aggregate_decisions(
    classified: DataFrame,
    keys: Sequence[Column | str],
    tariff: ClaimCostSchedule = DEFAULT_COST_SCHEDULE,
) -> DataFrame:
    """Aggregate classified decisions by ``keys`` into row counts, total claim cost and the cost of mitigated claims.

    All cost metrics can be derived from these, for any mitigation rate and intervention cost. Supports streaming input.
    """
    weight = F.col("copies")
    claim_group = F.col("y_type_true_norm")
    mitigated = F.col("mitigated")
    return classified.groupBy(*keys).agg(
        F.sum(weight).alias("row_count"),
        sum_if(_is_claim_flag_set("true"), weight).alias("claim_rows"),
        sum_if(_is_claim_flag_set("pred"), weight).alias("flagged_rows"),
        sum_if(mitigated, weight).alias("mitigated_rows"),
        _total_price(claim_group, weight, tariff).alias("baseline_cost"),
        _total_price(F.when(mitigated, claim_group), weight, tariff).alias(
            "mitigated_price"
        ),
    )


def with_savings(
    totals: DataFrame, mitigation: Column | float, intervention_cost: Column | float
) -> DataFrame:
    """Add ``strategy_cost`` and net ``savings`` against the no-intervention baseline to aggregated decisions."""
    savings = (
        F.col("mitigated_price") * mitigation
        - F.col("flagged_rows") * intervention_cost
    )
    return totals.withColumns(
        {"strategy_cost": F.col("baseline_cost") - savings, "savings": savings}
    )


def compute_facility_costs(
    spine: DataFrame,
    weekly_incidents: DataFrame,
    tariff: ClaimCostSchedule = DEFAULT_COST_SCHEDULE,
) -> DataFrame:
    """Compute claim counts and costs per facility and month, with rates based on resident-weeks of exposure.

    A week with claims is charged once at its primary type's price, in each facility that housed the resident.
    """
    exposure = (
        drop_incomplete(spine, "resident_id", "facility_id")
        .select(*RESIDENT_WEEK_KEYS, "facility_id")
        .distinct()
    )
    claims = price_claims(weekly_incidents, "incident_type_primary", tariff)
    resident_weeks = F.col("resident_weeks")
    return (
        exposure.join(claims, RESIDENT_WEEK_KEYS, "left")
        .groupBy("facility_id", calendar.month_start("week_start").alias("month_start"))
        .agg(
            F.count("*").alias("resident_weeks"),
            F.count("claim_count").alias("claim_weeks"),
            F.sum(F.coalesce("claim_count", F.lit(0))).alias("claims"),
            _total_price(F.col("claim_type"), F.lit(1), tariff).alias("claim_cost"),
        )
        .withColumns(
            {
                "claims_per_1000_weeks": 1000 * F.col("claims") / resident_weeks,
                "cost_per_week": F.col("claim_cost") / resident_weeks,
            }
        )
    )


def _with_claim_groups(
    df: DataFrame, normalized_types: dict[str, Column], tariff: ClaimCostSchedule
) -> DataFrame:
    # Use two projections so that each string is normalized once rather than once per keyword.
    return df.withColumns(normalized_types).withColumns(
        {name: tariff.group_of(F.col(name)) for name in normalized_types}
    )


def _is_claim_flag_set(suffix: str) -> Column:
    return F.col(f"y_claim_{suffix}") == 1


def _is_mitigated() -> Column:
    return (
        _is_claim_flag_set("true")
        & _is_claim_flag_set("pred")
        & (F.col("y_type_true_norm") == F.col("y_type_pred_norm"))
    )


def _total_price(
    claim_group: Column, weight: Column, tariff: ClaimCostSchedule
) -> Column:
    """Sum claim costs as count times price per claim group, so the total doesn't depend on row order."""
    return sum(
        (
            sum_if(claim_group == name, weight) * price
            for name, price in tariff.prices.items()
        ),
        F.lit(0.0),
    )
