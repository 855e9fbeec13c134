"""DuckDB SQL equivalents of the queries in :mod:`panelrisk.plans.claims`."""

from panelrisk.plans.shared_sql import claim_group, trunc_to_week, price, strip

REPORTS_SQL = f"""
SELECT incident_id, resident_id, facility_id, occurred_at AS incident_at,
       coalesce(nullif({strip("incident_type")}, ''), 'Unknown') AS incident_type,
       {trunc_to_week("occurred_at")} AS week_start, created_at
FROM incidents WHERE incident_id IS NOT NULL AND resident_id IS NOT NULL AND occurred_at IS NOT NULL
"""

CLEAN_INCIDENTS_SQL = f"""
SELECT incident_id, resident_id, facility_id, incident_at, incident_type, incident_at::DATE AS incident_day,
       week_start, week_start + 6 AS week_end, date_trunc('month', incident_at)::DATE AS month_start,
       dayname(incident_at) AS weekday_name, hour(incident_at)::INT AS hour_of_day
FROM ({REPORTS_SQL})
"""

PRICE_INCIDENTS_SQL = f"""
SELECT *, {price("claim_type")} AS claim_cost
FROM (SELECT incident_id, incident_type, {claim_group("incident_type")} AS claim_type FROM incidents)
"""

CONFORM_HOSPITAL_EPISODES_SQL = """
SELECT * FROM (
    SELECT 'admission' AS kind, admission_id AS episode_id, resident_id, facility_id,
           effective_date AS start_at, ineffective_date AS end_at
    FROM hospital_admissions
    UNION ALL
    SELECT 'transfer', transfer_id, resident_id, facility_id, effective_date, ineffective_date
    FROM hospital_transfers
) WHERE resident_id IS NOT NULL AND start_at IS NOT NULL
"""

INJURIES_PER_INCIDENT_SQL = """
SELECT incident_id, count(DISTINCT injury_id) AS injury_count
FROM injuries WHERE incident_id IS NOT NULL GROUP BY incident_id
"""

LINKED_ROWS_SQL = f"""
SELECT * FROM (
    SELECT incident_id, kind, episode_id, start_at,
           start_at <= incident_at AND (end_at IS NULL OR incident_at <= end_at) AS under_way,
           start_at BETWEEN incident_at AND incident_at + INTERVAL 168 HOUR AS followed
    FROM ({REPORTS_SQL}) r JOIN ({CONFORM_HOSPITAL_EPISODES_SQL}) e USING (resident_id)
    WHERE r.facility_id IS NULL OR e.facility_id IS NULL OR r.facility_id = e.facility_id
) WHERE under_way OR followed
"""

LINK_HOSPITAL_EPISODES_SQL = f"""
SELECT incident_id, kind, count(DISTINCT episode_id) AS episode_count, min(start_at) AS first_episode_at
FROM ({LINKED_ROWS_SQL}) GROUP BY ALL
"""

_CLAIM_RECORDS = f"""
WITH links AS ({LINK_HOSPITAL_EPISODES_SQL})
SELECT r.*, coalesce(j.injury_count, 0) AS injury_count,
       coalesce(a.episode_count, 0) AS admission_count, coalesce(t.episode_count, 0) AS transfer_count,
       a.first_episode_at AS first_admission_at, t.first_episode_at AS first_transfer_at
FROM ({REPORTS_SQL}) r
LEFT JOIN ({INJURIES_PER_INCIDENT_SQL}) j ON j.incident_id = r.incident_id
LEFT JOIN links a ON a.incident_id = r.incident_id AND a.kind = 'admission'
LEFT JOIN links t ON t.incident_id = r.incident_id AND t.kind = 'transfer'
"""

ENRICH_INCIDENTS_SQL = f"""
SELECT * EXCLUDE (week_start, created_at), (injury_count > 0)::TINYINT AS had_injury,
       (admission_count > 0)::TINYINT AS had_admission, (transfer_count > 0)::TINYINT AS had_transfer,
       1::TINYINT AS is_claim
FROM ({_CLAIM_RECORDS})
"""

_WITH_TYPE_COUNT = "SELECT *, count(*) OVER (PARTITION BY resident_id, week_start, incident_type) AS of_type"
_PRIMARY_TYPE = (
    "first(incident_type ORDER BY of_type DESC, incident_type) AS incident_type_primary"
)

WEEKLY_INCIDENTS_SQL = f"""
SELECT resident_id, week_start, count(DISTINCT incident_id) AS claim_count,
       coalesce(
           string_agg(DISTINCT incident_type, '|' ORDER BY incident_type) FILTER (lower(incident_type) <> 'nan'),
           'Unknown'
       ) AS incident_type_list,
       {_PRIMARY_TYPE}
FROM ({_WITH_TYPE_COUNT} FROM ({REPORTS_SQL})) GROUP BY resident_id, week_start
"""

WEEKLY_CLAIMS_SQL = f"""
SELECT resident_id, week_start, week_start + 6 AS week_end, * EXCLUDE (resident_id, week_start)
FROM ({WEEKLY_INCIDENTS_SQL}) JOIN (
    SELECT resident_id, week_start, sum(injury_count)::BIGINT AS injury_count_sum,
           sum(admission_count)::BIGINT AS admission_count_sum, sum(transfer_count)::BIGINT AS transfer_count_sum,
           max(injury_count > 0)::TINYINT AS had_injury_week,
           max(admission_count > 0)::TINYINT AS had_admission_week,
           max(transfer_count > 0)::TINYINT AS had_transfer_week, 1::TINYINT AS is_claim_week
    FROM ({_CLAIM_RECORDS}) GROUP BY resident_id, week_start
) USING (resident_id, week_start)
"""

UPSERT_WEEKLY_CLAIMS_SQL = f"""
WITH latest AS (
    SELECT * FROM ({REPORTS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY incident_id
        ORDER BY created_at DESC NULLS LAST, incident_at DESC, resident_id DESC, incident_type DESC
    ) = 1
)
SELECT resident_id, week_start, count(*) AS claim_count, {_PRIMARY_TYPE}, max(created_at) AS last_created_at
FROM ({_WITH_TYPE_COUNT} FROM latest) GROUP BY resident_id, week_start
"""
