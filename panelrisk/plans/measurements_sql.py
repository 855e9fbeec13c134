"""DuckDB SQL equivalents of the queries in :mod:`panelrisk.plans.measurements`."""

from panelrisk.plans.shared_sql import VITAL_TYPES, finite, trunc_to_week, number, strip

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
)

INGEST_VITALS_FEED_SQL = f"""
SELECT vital_id, resident_id, facility_id, vital_type, TRY_CAST(written AS TIMESTAMP) AS measured_at,
       {number("value")} AS value, NULL::DOUBLE AS dystolic_value
FROM (SELECT *, {strip("created_at")} AS written FROM vitals_feed)
WHERE resident_id IS NOT NULL AND vital_type IS NOT NULL
  AND regexp_full_match(written, '{_TIMESTAMP_PATTERN}') AND year(TRY_CAST(written AS TIMESTAMP)) > 0
"""

_READINGS = f"""
SELECT resident_id, measured_at, vital_type, {finite("value")} AS value, {finite("dystolic_value")} AS dystolic_value
FROM vitals WHERE resident_id IS NOT NULL AND measured_at IS NOT NULL AND vital_type IS NOT NULL
"""

VITALS_PER_INSTANT_SQL = f"""
SELECT resident_id, measured_at,
       {", ".join(f"avg(value) FILTER (vital_type = '{vital}') AS {vital}" for vital in VITAL_TYPES)},
       avg(dystolic_value) AS dystolic_value
FROM ({_READINGS}) GROUP BY resident_id, measured_at HAVING count(value) > 0
"""

WEEKLY_USUAL_VITALS_SQL = f"""
SELECT resident_id, {trunc_to_week("measured_at")} AS week_start,
       {", ".join(f"avg({vital}) AS {vital}_mean, stddev_samp({vital}) AS {vital}_std" for vital in VITAL_TYPES)},
       avg(dystolic_value) AS dystolic_value_mean
FROM ({VITALS_PER_INSTANT_SQL}) GROUP BY ALL
"""

WEEKLY_VITALS_BY_TYPE_SQL = f"""
SELECT resident_id, {trunc_to_week("measured_at")} AS week_start, vital_type, count(*) AS instants,
       max(measured_at) AS last_measured_at, avg(value) AS value_mean, stddev_samp(value) AS value_std
FROM (SELECT resident_id, measured_at, vital_type, avg(value) AS value FROM ({_READINGS}) GROUP BY ALL)
WHERE value IS NOT NULL GROUP BY ALL
"""

WEEKLY_VITALS_SQL = f"""
SELECT resident_id, week_start, vital_type, value_mean, value_std, dystolic_value_mean
FROM ({WEEKLY_VITALS_BY_TYPE_SQL}) JOIN ({WEEKLY_USUAL_VITALS_SQL}) USING (resident_id, week_start)
"""

DAILY_ASSESSMENTS_SQL = f"""
SELECT resident_id, assessment_date::DATE AS assessment_day, activity, category,
       avg({number("response")}) AS response_mean, avg({finite("adl_change")}) AS adl_change_mean,
       avg(complete) AS status_complete_rate, (1 - min(complete))::TINYINT AS status_non_complete_flag
FROM (SELECT *, if(lower({strip("response_status")}) = 'complete', 1, 0) AS complete FROM adl_responses)
WHERE resident_id IS NOT NULL AND assessment_date IS NOT NULL AND activity IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
"""

ASSESSMENT_METRICS = [
    "response_mean",
    "adl_change_mean",
    "status_complete_rate",
    "status_non_complete_flag",
]

_PIVOT_COLUMNS = ",\n".join(
    f"any_value({metric}::DOUBLE) FILTER (activity = '{activity}' AND category = '{category}')"
    f" AS {metric}__{activity}__{category}"
    for metric in ASSESSMENT_METRICS
    for activity in ("dressing", "eating", "mobility", "toileting", "transfer")
    for category in ("self", "support")
)

DAILY_ASSESSMENTS_WIDE_SQL = f"SELECT resident_id, assessment_day, {_PIVOT_COLUMNS} FROM ({DAILY_ASSESSMENTS_SQL}) GROUP BY ALL"

WEEKLY_ASSESSMENTS_SQL = f"""
SELECT resident_id, {trunc_to_week("assessment_day")} AS week_start, {trunc_to_week("assessment_day")} + 6 AS week_end,
       activity, category, {", ".join(f"avg({metric}) AS {metric}" for metric in ASSESSMENT_METRICS)}
FROM ({DAILY_ASSESSMENTS_SQL}) GROUP BY ALL
"""

ASSESSMENT_DRILLDOWN_SQL = """
WITH items AS (
    SELECT *, assessment_date::DATE AS assessed FROM adl_responses
    WHERE resident_id IS NOT NULL AND assessment_date IS NOT NULL
),
busiest AS (
    SELECT resident_id, assessed FROM items GROUP BY resident_id, assessed
    ORDER BY count(*) DESC, resident_id, assessed LIMIT 1
)
SELECT row_number() OVER (ORDER BY assessment_date DESC, activity, category, adl_response_id, response)::INT
           AS row_position,
       resident_id, assessment_date, activity, category, adl_response_id, response
FROM items JOIN busiest USING (resident_id, assessed)
QUALIFY row_position <= 20
"""
