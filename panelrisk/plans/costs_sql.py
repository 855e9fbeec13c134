"""DuckDB SQL equivalents of the queries in :mod:`panelrisk.plans.costs`."""

from panelrisk.plans.shared_sql import claim_group, price

JOIN_PREDICTIONS_SQL = """
SELECT resident_id, week_start, split, model AS strategy, p_claim_pred, y_claim_true, y_claim_pred,
       coalesce(y_type_true, 'NoClaim') AS y_type_true, coalesce(y_type_pred, 'NoClaim') AS y_type_pred
FROM claim_predictions LEFT JOIN type_predictions USING (model, split, resident_id, week_start)
"""


def _build_pricing_sql(decisions_sql: str) -> str:
    return f"""
    SELECT *, if(mitigated, actual_cost / 2, actual_cost) AS strategy_cost
    FROM (
        SELECT *, {price("y_type_true_norm")} AS actual_cost,
               y_claim_true = 1 AND y_claim_pred = 1 AND y_type_true_norm = y_type_pred_norm AS mitigated
        FROM (
            SELECT *, if(y_claim_true = 0, 'NoClaim', {claim_group("y_type_true")}) AS y_type_true_norm,
                   if(y_claim_pred = 0, 'NoClaim', {claim_group("y_type_pred")}) AS y_type_pred_norm
            FROM ({decisions_sql})
        )
    )
    """


def _with_no_action(decisions_sql: str) -> str:
    return f"""
    SELECT * FROM ({decisions_sql})
    UNION ALL
    SELECT * REPLACE ('no_action_baseline' AS strategy, 0 AS y_claim_pred) FROM ({decisions_sql})
    WHERE (SELECT count(DISTINCT strategy) FROM ({decisions_sql}) WHERE split = 'val') < 2
    """


def _build_ranking_sql(priced_sql: str) -> str:
    return f"""
    SELECT *, ['best', 'baseline'][cost_rank] AS role
    FROM (
        SELECT strategy, count(*) AS row_count, fsum(strategy_cost) AS total_cost,
               row_number() OVER (ORDER BY round(fsum(strategy_cost), 2), strategy)::INT AS cost_rank
        FROM ({priced_sql}) WHERE split = 'val' AND strategy IS NOT NULL GROUP BY strategy
    )
    """


def _build_summary_sql(decisions_sql: str) -> str:
    return f"""
    WITH priced AS ({_build_pricing_sql(_with_no_action(decisions_sql))}),
    chosen AS (SELECT * FROM priced JOIN ({_build_ranking_sql("FROM priced")}) USING (strategy) WHERE role IS NOT NULL),
    compared AS (
        SELECT split, strategy, role, y_claim_true, y_claim_pred, mitigated, actual_cost, strategy_cost FROM chosen
        UNION ALL
        SELECT split, 'do_nothing', 'do_nothing', y_claim_true, 0, false, actual_cost, actual_cost FROM chosen
        QUALIFY row_number() OVER (
            PARTITION BY split, resident_id, week_start ORDER BY actual_cost DESC, y_claim_true DESC
        ) = 1
    )
    SELECT split, strategy, role, count(*) AS "rows", sum(y_claim_true)::BIGINT AS claim_rows,
           sum(y_claim_pred)::BIGINT AS predicted_claim_rows, count(*) FILTER (mitigated) AS mitigated_claim_rows,
           count(*) FILTER (y_claim_true = 1 AND NOT mitigated) AS missed_claim_rows,
           fsum(actual_cost) AS baseline_do_nothing_cost, fsum(strategy_cost) AS strategy_cost,
           fsum(actual_cost - strategy_cost) AS savings_vs_do_nothing,
           fsum(actual_cost - strategy_cost) / nullif(fsum(actual_cost), 0) AS savings_pct_vs_do_nothing
    FROM compared GROUP BY split, strategy, role
    """


PRICED_DECISIONS_SQL = _build_pricing_sql("FROM strategy_predictions")

STRATEGY_COSTS_SQL = f"""
SELECT resident_id, week_start, split, strategy, y_type_true_norm, y_type_pred_norm, actual_cost, mitigated,
       strategy_cost
FROM ({PRICED_DECISIONS_SQL})
"""

RANK_STRATEGIES_SQL = _build_ranking_sql(
    _build_pricing_sql(
        _with_no_action("FROM strategy_predictions WHERE strategy IS NOT NULL")
    )
)

BUSINESS_VALIDATION_SQL = _build_summary_sql("FROM strategy_predictions")

BUSINESS_VALIDATION_FALLBACK_SQL = _build_summary_sql(
    f"SELECT * REPLACE ('main_model_only' AS strategy) FROM ({JOIN_PREDICTIONS_SQL}) WHERE strategy = 'boosted_main'"
)

INTERVENTION_COST_GRID_SQL = f"""
SELECT * EXCLUDE (savings), baseline_cost - savings AS strategy_cost, savings,
       savings / nullif(baseline_cost, 0) AS savings_rate
FROM (
    SELECT split, strategy, mitigation, intervention_cost, sum(y_claim_pred)::BIGINT AS intervened_rows,
           count(*) FILTER (mitigated) AS mitigated_rows, fsum(actual_cost) AS baseline_cost,
           fsum(if(mitigated, mitigation * actual_cost, 0) - intervention_cost * y_claim_pred) AS savings
    FROM (
        SELECT *, unnest([0, 50, 150]::DOUBLE[]) AS intervention_cost
        FROM (SELECT *, unnest([0.25, 0.5, 0.75]::DOUBLE[]) AS mitigation FROM ({PRICED_DECISIONS_SQL}))
    )
    WHERE strategy IS NOT NULL GROUP BY split, strategy, mitigation, intervention_cost
)
"""

_AT_EACH_THRESHOLD = f"""
SELECT * REPLACE ((p_claim_pred >= (grid_step + 2) / 40)::INT AS y_claim_pred)
FROM (SELECT *, unnest(range(37))::INT AS grid_step FROM ({JOIN_PREDICTIONS_SQL}))
"""

THRESHOLD_COST_CURVE_SQL = f"""
WITH curve AS (
    SELECT strategy AS model, split, grid_step, (grid_step + 2) / 40 AS threshold,
           sum(y_claim_pred)::BIGINT AS flagged_rows, count(*) FILTER (mitigated) AS mitigated_rows,
           fsum(strategy_cost + 150 * y_claim_pred) AS total_cost
    FROM ({_build_pricing_sql(_AT_EACH_THRESHOLD)}) GROUP BY strategy, split, grid_step
),
chosen AS (
    SELECT model, first(grid_step ORDER BY round(total_cost, 2), grid_step) AS step
    FROM curve WHERE split = 'val' GROUP BY model
)
SELECT curve.*, coalesce(grid_step = step, false) AS is_chosen FROM curve LEFT JOIN chosen USING (model)
"""
