"""Compare and select intervention strategies by cost. Selection uses only the validation split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.numbers import round_for_ranking, sum_if
from panelrisk.functions.tariff import DEFAULT_COST_SCHEDULE, ClaimCostSchedule
from panelrisk.names import RESIDENT_WEEK_KEYS, VAL
from panelrisk.operators import occurrence_metrics, pricing
from panelrisk.operators.pricing import STANDARD_COSTS, CostModel
from panelrisk.operators.selection import filter_by_values, drop_incomplete
from panelrisk.sources.storage import checkpoint
from panelrisk.sources.tables import union_tables

NO_ACTION = "no_action_baseline"
DO_NOTHING = "do_nothing"
ROLES = ["best", "baseline"]

_FLAG_DEPENDENT_COLUMNS = ("flagged_rows", "mitigated_rows", "mitigated_price")


def rank_strategies(
    classified: DataFrame, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Rank non-null strategies by ascending validation cost, adding a no-action baseline if there is only one."""
    totals = pricing.aggregate_decisions(
        _filter_named_validation_strategies(classified),
        ["split", "strategy"],
        costs.tariff,
    )
    split_window = Window.partitionBy("split")
    rank = F.row_number().over(split_window.orderBy(*_cheapest_first()))
    return (
        _apply_cost_model(
            _with_unflagged_copy(
                totals, NO_ACTION, F.count("*").over(split_window) == 1
            ),
            costs,
        )
        .select(
            "strategy",
            "row_count",
            F.col("strategy_cost").alias("total_cost"),
            rank.alias("cost_rank"),
        )
        .withColumn("role", F.get(F.lit(ROLES), F.col("cost_rank") - 1))
    )


def summarize_savings(
    classified: DataFrame, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Summarize savings per split for the cheapest strategy, the runner-up and the do-nothing baseline.

    With fewer than two strategies to compare, a no-action baseline over all rows is added as a candidate.
    """
    totals = checkpoint(
        pricing.aggregate_decisions(classified, ["split", "strategy"], costs.tariff)
    )
    selected_strategies = _get_two_cheapest_strategies(totals, costs)
    if len(selected_strategies) == len(ROLES):
        comparison_df = filter_by_values(classified, strategy=selected_strategies)
    else:
        comparison_df = classified
        totals = totals.unionByName(_aggregate_as_unflagged(totals, NO_ACTION))
        selected_strategies = _get_two_cheapest_strategies(totals, costs)
    if len(set(selected_strategies)) < len(ROLES):
        raise ValueError("There are no validation predictions of a strategy to compare")

    totals_by_role = {
        role: filter_by_values(totals, strategy=name)
        for role, name in zip(ROLES, selected_strategies)
    }
    totals_by_role[DO_NOTHING] = _build_do_nothing_baseline(comparison_df, costs.tariff)
    summary = _apply_cost_model(union_tables(totals_by_role, "role"), costs).select(
        "split",
        "strategy",
        "role",
        F.col("row_count").alias("rows"),
        "claim_rows",
        F.col("flagged_rows").alias("predicted_claim_rows"),
        F.col("mitigated_rows").alias("mitigated_claim_rows"),
        (F.col("claim_rows") - F.col("mitigated_rows")).alias("missed_claim_rows"),
        F.col("baseline_cost").alias("baseline_do_nothing_cost"),
        "strategy_cost",
        F.col("savings").alias("savings_vs_do_nothing"),
        F.try_divide("savings", "baseline_cost").alias("savings_pct_vs_do_nothing"),
    )
    # There are only three rows per split, so use a single sorted partition to get one readable output file.
    return summary.repartition(1).sortWithinPartitions(
        "split", F.array_position(F.lit(list(totals_by_role)), F.col("role"))
    )


def compare_to_no_action(
    classified: DataFrame, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Compute cost and savings per split for a single strategy and for the same rows left unflagged."""
    totals = pricing.aggregate_decisions(
        classified, ["split", "strategy"], costs.tariff
    )
    return _apply_cost_model(
        _with_unflagged_copy(totals, DO_NOTHING, F.lit(True)), costs
    ).select(
        "split",
        "strategy",
        "row_count",
        "claim_rows",
        F.col("flagged_rows").alias("predicted_claim_rows"),
        F.col("mitigated_rows").alias("mitigated_claim_rows"),
        "baseline_cost",
        "strategy_cost",
        "savings",
    )


def compute_cost_grid(
    classified: DataFrame,
    mitigation_rates: Sequence[float],
    intervention_costs: Sequence[float],
    cost_schedule: ClaimCostSchedule = DEFAULT_COST_SCHEDULE,
) -> DataFrame:
    """Compute each strategy's net savings for every mitigation rate and intervention cost pair, in a single pass."""
    scenarios = (
        pricing.aggregate_decisions(
            drop_incomplete(classified, "strategy"),
            ["split", "strategy"],
            cost_schedule,
        )
        .withColumn(
            "mitigation", F.explode(F.lit([float(rate) for rate in mitigation_rates]))
        )
        .withColumn(
            "intervention_cost",
            F.explode(F.lit([float(cost) for cost in intervention_costs])),
        )
    )
    return pricing.with_savings(
        scenarios, F.col("mitigation"), F.col("intervention_cost")
    ).select(
        "split",
        "strategy",
        "mitigation",
        "intervention_cost",
        F.col("flagged_rows").alias("intervened_rows"),
        "mitigated_rows",
        "baseline_cost",
        "strategy_cost",
        "savings",
        F.try_divide("savings", "baseline_cost").alias("savings_rate"),
    )


def compute_threshold_cost_curve(
    claim_predictions: DataFrame,
    type_predictions: DataFrame,
    costs: CostModel,
    thresholds: Sequence[float] = occurrence_metrics.THRESHOLDS,
) -> DataFrame:
    """Compute the total cost of each model at every threshold.

    ``is_chosen`` marks the threshold with the lowest validation cost. Ties go to the lowest threshold.
    """
    all_flagged = pricing.classify_exports(
        claim_predictions.withColumn("y_claim_pred", F.lit(1)),
        type_predictions,
        costs.tariff,
    )
    keys = ["model", "split"]
    totals = pricing.aggregate_decisions(
        all_flagged,
        [*keys, occurrence_metrics.threshold_bucket(thresholds)],
        costs.tariff,
    )
    curve = (
        occurrence_metrics.expand_by_threshold(totals, thresholds)
        .groupBy(*keys, "grid_step", "threshold")
        .agg(
            F.sum("baseline_cost").alias("baseline_cost"),
            *[
                sum_if(F.col("flagged"), F.col(name)).alias(name)
                for name in _FLAG_DEPENDENT_COLUMNS
            ],
        )
    )
    validation_sort_key = F.when(
        F.col("split") == VAL, F.struct(_round_to_cents("strategy_cost"), "grid_step")
    )
    best_step = F.min(validation_sort_key).over(Window.partitionBy("model"))[
        "grid_step"
    ]
    return _apply_cost_model(curve, costs).select(
        *keys,
        "grid_step",
        "threshold",
        "flagged_rows",
        "mitigated_rows",
        F.col("strategy_cost").alias("total_cost"),
        best_step.eqNullSafe(F.col("grid_step")).alias("is_chosen"),
    )


def _filter_named_validation_strategies(df: DataFrame) -> DataFrame:
    return filter_by_values(drop_incomplete(df, "strategy"), split=VAL)


def _apply_cost_model(totals: DataFrame, costs: CostModel) -> DataFrame:
    return pricing.with_savings(totals, costs.mitigation, costs.intervention_cost)


def _round_to_cents(amount: str) -> Column:
    return round_for_ranking(amount, digits=2)


def _cheapest_first() -> list[Column]:
    return [_round_to_cents("strategy_cost"), F.col("strategy")]


def _get_two_cheapest_strategies(totals: DataFrame, costs: CostModel) -> list[str]:
    cheapest = (
        _apply_cost_model(_filter_named_validation_strategies(totals), costs)
        .orderBy(*_cheapest_first())
        .limit(len(ROLES))
    )
    return [row.strategy for row in cheapest.collect()]


def _with_unflagged_copy(
    totals: DataFrame, strategy_name: str, condition: Column
) -> DataFrame:
    """Add an unflagged copy, labelled ``strategy_name``, of each row that matches ``condition``.

    Uses ``explode`` because a union would read the input twice.
    """
    is_copy = F.col("is_copy")
    overrides = {"strategy": strategy_name, **dict.fromkeys(_FLAG_DEPENDENT_COLUMNS, 0)}
    return (
        totals.withColumn("wanted", condition)
        .withColumn("is_copy", F.explode(F.lit([False, True])))
        .filter(F.col("wanted") | ~is_copy)
        .withColumns(
            {
                field: F.when(is_copy, value).otherwise(F.col(field))
                for field, value in overrides.items()
            }
        )
        .drop("wanted", "is_copy")
    )


def _aggregate_as_unflagged(totals: DataFrame, strategy_name: str) -> DataFrame:
    """Aggregate to one row per split, labelled ``strategy_name``, as if no rows had been flagged."""
    return totals.groupBy("split").agg(
        F.lit(strategy_name).alias("strategy"),
        *[
            F.sum(metric).alias(metric)
            for metric in ("row_count", "claim_rows", "baseline_cost")
        ],
        *[F.lit(0).alias(metric) for metric in _FLAG_DEPENDENT_COLUMNS],
    )


def _build_do_nothing_baseline(
    classified: DataFrame, cost_schedule: ClaimCostSchedule
) -> DataFrame:
    """Deduplicate resident-weeks, keeping the highest-cost outcome, and aggregate them as unflagged."""
    resident_weeks = classified.groupBy("split", *RESIDENT_WEEK_KEYS).agg(
        F.lit(1).alias("row_count"),
        F.max("y_claim_true").alias("claim_rows"),
        F.max(cost_schedule.price_of(F.col("y_type_true_norm"))).alias("baseline_cost"),
    )
    return _aggregate_as_unflagged(resident_weeks, DO_NOTHING)
