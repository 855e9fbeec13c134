"""DuckDB SQL for the final results of the non-approximate queries in :mod:`panelrisk.plans.streams`."""

from panelrisk.plans.claims_sql import LINKED_ROWS_SQL, WEEKLY_INCIDENTS_SQL
from panelrisk.plans.costs_sql import PRICED_DECISIONS_SQL
from panelrisk.plans.measurements_sql import WEEKLY_VITALS_BY_TYPE_SQL

STREAM_WEEKLY_VITALS_SQL = WEEKLY_VITALS_BY_TYPE_SQL

STREAM_WEEKLY_CLAIMS_SQL = WEEKLY_INCIDENTS_SQL

STREAM_HOSPITAL_LINKS_SQL = f"""
SELECT incident_id, episode_id AS admission_id, min(start_at) AS admitted_at, bool_or(under_way) AS under_way,
       bool_or(followed) AS followed
FROM ({LINKED_ROWS_SQL}) WHERE kind = 'admission' AND episode_id IS NOT NULL GROUP BY incident_id, episode_id
"""

STREAM_STRATEGY_SAVINGS_SQL = f"""
SELECT strategy, week_start, count(*) AS row_count, sum(y_claim_pred)::BIGINT AS flagged_rows,
       count(*) FILTER (mitigated) AS mitigated_rows, fsum(actual_cost) AS baseline_cost,
       fsum(strategy_cost) AS strategy_cost, fsum(actual_cost - strategy_cost) AS savings
FROM ({PRICED_DECISIONS_SQL}) WHERE strategy IS NOT NULL AND week_start IS NOT NULL GROUP BY strategy, week_start
"""
