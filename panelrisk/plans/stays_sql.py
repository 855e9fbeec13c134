"""DuckDB SQL equivalents of the queries in :mod:`panelrisk.plans.stays`."""

from panelrisk.plans.shared_sql import days, trunc_to_week

_STAYS = """
WITH admitted AS (SELECT * FROM residents WHERE admission_date IS NOT NULL)
SELECT resident_id, facility_id, date_of_birth, admission_date, deceased_date,
       coalesce(
           least(discharge_date, deceased_date),
           (SELECT max(greatest(admission_date, discharge_date, deceased_date)) FROM admitted)
       ) AS end_date,
       discharge_date IS NULL AND deceased_date IS NULL AS is_open
FROM admitted
"""

RESOLVE_STAYS_SQL = f"SELECT * EXCLUDE (date_of_birth, deceased_date) FROM ({_STAYS}) WHERE end_date >= admission_date"

STAY_DURATIONS_SQL = f"""
SELECT resident_id, facility_id, admission_date,
       {days("date_of_birth", "admission_date")} / 365.25::DOUBLE AS age_at_admission,
       {days("admission_date", "discharge_date")} AS stay_days
FROM residents
"""

RESIDENT_WEEK_SPINE_SQL = f"""
SELECT resident_id, facility_id, week_start, week_start + 6 AS week_end,
       {days("date_of_birth", "week_start")} / 365.25::DOUBLE AS resident_age
FROM (
    SELECT *,
           unnest(generate_series({trunc_to_week("admission_date")}, end_date::DATE, INTERVAL 7 DAY))::DATE AS week_start
    FROM ({_STAYS}) WHERE end_date >= admission_date
)
"""

FACILITY_CENSUS_FLOW_SQL = f"""
WITH stays AS (
    SELECT * FROM ({_STAYS}) WHERE end_date >= admission_date AND resident_id IS NOT NULL AND facility_id IS NOT NULL
),
stay_days AS (
    SELECT *, {trunc_to_week("day")} AS week_start, NOT is_open AND day = end_date::DATE AS ends,
           end_date IS NOT DISTINCT FROM deceased_date AS died
    FROM (SELECT *, unnest(generate_series(admission_date::DATE, end_date::DATE, INTERVAL 1 DAY)) AS day FROM stays)
),
people AS (
    SELECT facility_id, week_start, resident_id, bool_or(day = admission_date::DATE) AS came,
           bool_or(ends AND NOT died) AS went, bool_or(ends AND died) AS died,
           max({days("date_of_birth", "week_start")} / 365.25::DOUBLE) AS age
    FROM stay_days GROUP BY ALL
),
flows AS (
    SELECT facility_id, week_start, count_if(came) AS came, count_if(went) AS went, count_if(died) AS died,
           avg(age) AS mean_age
    FROM people GROUP BY ALL
),
census AS (
    SELECT facility_id, week_start, sum(n) AS total, max(n) AS peak
    FROM (SELECT facility_id, week_start, day, count(DISTINCT resident_id) AS n FROM stay_days GROUP BY ALL)
    GROUP BY ALL
),
weeks AS (
    SELECT facility_id, unnest(generate_series(first_week, cutoff, INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT facility_id, min(week_start) AS first_week FROM flows GROUP BY ALL),
         (SELECT max(greatest(admission_date, discharge_date, deceased_date)) AS cutoff
          FROM residents WHERE admission_date IS NOT NULL)
)
SELECT facility_id, week_start, coalesce(came, 0)::BIGINT AS admissions, coalesce(went, 0)::BIGINT AS discharges,
       coalesce(died, 0)::BIGINT AS deaths, coalesce(total, 0)::BIGINT AS resident_days,
       coalesce(peak, 0) AS peak_census, mean_age,
       CASE WHEN count(*) OVER earlier = 8 THEN
           coalesce(came + went + died, 0) / nullif(avg(coalesce(came + went + died, 0)) OVER earlier, 0)
       END AS spike_ratio
FROM weeks LEFT JOIN flows USING (facility_id, week_start) LEFT JOIN census USING (facility_id, week_start)
WINDOW earlier AS (PARTITION BY facility_id ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
"""
