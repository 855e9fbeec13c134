"""DuckDB SQL equivalents of the queries in :mod:`panelrisk.plans.panel`."""

from panelrisk.plans.claims_sql import (
    REPORTS_SQL,
    WEEKLY_CLAIMS_SQL,
    WEEKLY_INCIDENTS_SQL,
)
from panelrisk.plans.measurements_sql import (
    ASSESSMENT_METRICS,
    WEEKLY_ASSESSMENTS_SQL,
    WEEKLY_USUAL_VITALS_SQL,
)
from panelrisk.plans.shared_sql import IN_PERIOD, VITAL_FEATURES, claim_group, price
from panelrisk.plans.stays_sql import RESIDENT_WEEK_SPINE_SQL

_SPINE = f"SELECT * FROM ({RESIDENT_WEEK_SPINE_SQL}) WHERE week_start {IN_PERIOD}"
_VITALS = ", ".join(f"v.{name}" for name in VITAL_FEATURES)
_TARGETS = """
(c.claim_count IS NOT NULL)::TINYINT AS target_claim_next_week,
coalesce(c.incident_type_primary, 'NoClaim') AS target_claim_type_next_week
"""

REFRESH_WEEKLY_DATASET_SQL = f"""
WITH ordered AS (
    SELECT *, max(week_start) OVER (PARTITION BY resident_id) AS latest,
           lead(week_start) OVER (PARTITION BY resident_id ORDER BY week_start, facility_id, resident_age)
               AS next_start
    FROM ({_SPINE}) WHERE resident_id IS NOT NULL
)
SELECT s.* EXCLUDE (latest, next_start), {_VITALS}, {_TARGETS},
       (early.resident_id IS NOT NULL)::TINYINT AS first_target_claim
FROM ordered s
LEFT JOIN ({WEEKLY_USUAL_VITALS_SQL}) v ON v.resident_id = s.resident_id AND v.week_start = s.week_start
LEFT JOIN ({WEEKLY_INCIDENTS_SQL}) c ON c.resident_id = s.resident_id AND c.week_start = s.next_start
LEFT JOIN (SELECT DISTINCT resident_id, week_start FROM ({REPORTS_SQL}) WHERE created_at < '2024-10-01') early
    ON early.resident_id = s.resident_id AND early.week_start = s.next_start
WHERE s.week_start < s.latest
"""

BUILD_WEEKLY_DATASET_SQL = (
    f"SELECT * EXCLUDE (first_target_claim) FROM ({REFRESH_WEEKLY_DATASET_SQL})"
)

ASSEMBLE_PANEL_SQL = f"""
SELECT s.*, {_VITALS}, coalesce(claim_count, 0) AS claim_count,
       coalesce(incident_type_list, 'NoClaim') AS incident_type_list,
       coalesce(incident_type_primary, 'NoClaim') AS incident_type_primary,
       injury_count_sum, admission_count_sum, transfer_count_sum,
       had_injury_week, had_admission_week, had_transfer_week, coalesce(is_claim_week, 0)::TINYINT AS is_claim_week
FROM ({_SPINE}) s
LEFT JOIN ({WEEKLY_USUAL_VITALS_SQL}) v ON v.resident_id = s.resident_id AND v.week_start = s.week_start
LEFT JOIN ({WEEKLY_CLAIMS_SQL}) c ON c.resident_id = s.resident_id AND c.week_start = s.week_start
"""

NEXT_WEEK_LABELS_STRICT_SQL = f"""
WITH present AS (SELECT DISTINCT resident_id, week_start FROM ({_SPINE}))
SELECT p.resident_id, p.week_start, {_TARGETS}
FROM present p
JOIN present n ON n.resident_id = p.resident_id AND n.week_start = p.week_start + 7
LEFT JOIN ({WEEKLY_INCIDENTS_SQL}) c ON c.resident_id = n.resident_id AND c.week_start = n.week_start
"""

NEXT_WEEK_CLAIM_RATE_SQL = f"""
SELECT week_start, count(*) AS row_count, sum(target_claim_next_week)::BIGINT AS positive_rows,
       avg(target_claim_next_week) AS claim_rate
FROM ({BUILD_WEEKLY_DATASET_SQL}) GROUP BY week_start
"""

FACILITY_CLAIM_COSTS_SQL = f"""
SELECT *, 1000 * claims / resident_weeks AS claims_per_1000_weeks, claim_cost / resident_weeks AS cost_per_week
FROM (
    SELECT facility_id, date_trunc('month', week_start)::DATE AS month_start, count(*) AS resident_weeks,
           count(claim_count) AS claim_weeks, coalesce(sum(claim_count), 0)::BIGINT AS claims,
           sum({price(claim_group("incident_type_primary"))}) AS claim_cost
    FROM (SELECT DISTINCT resident_id, facility_id, week_start FROM ({_SPINE}))
    LEFT JOIN ({WEEKLY_INCIDENTS_SQL}) USING (resident_id, week_start)
    WHERE resident_id IS NOT NULL AND facility_id IS NOT NULL
    GROUP BY ALL
)
"""

ASSESSMENT_LABEL_CORRELATIONS_SQL = f"""
SELECT activity, category, metric, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       avg(x) FILTER (y = 1) AS mean_if_claim, avg(x) FILTER (y = 0) AS mean_if_no_claim
FROM (UNPIVOT ({WEEKLY_ASSESSMENTS_SQL}) ON {", ".join(ASSESSMENT_METRICS)} INTO NAME metric VALUE x)
JOIN (SELECT *, target_claim_next_week AS y FROM ({NEXT_WEEK_LABELS_STRICT_SQL})) USING (resident_id, week_start)
GROUP BY activity, category, metric
"""
