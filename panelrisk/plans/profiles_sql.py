"""DuckDB SQL equivalents of the non-approximate queries in :mod:`panelrisk.plans.profiles`."""

from panelrisk.plans.shared_sql import days, finite, histogram, trunc_to_week
from panelrisk.plans.stays_sql import RESIDENT_WEEK_SPINE_SQL, RESOLVE_STAYS_SQL

PROFILE_RESIDENTS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT resident_id) AS unique_residents,
       count(DISTINCT facility_id) AS unique_facilities,
       min(admission_date) AS admission_min, max(admission_date) AS admission_max,
       min(discharge_date) AS discharge_min, max(discharge_date) AS discharge_max,
       min(deceased_date) AS deceased_min, max(deceased_date) AS deceased_max
FROM residents
"""

PROFILE_INCIDENTS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT incident_id) AS unique_incidents,
       count(DISTINCT resident_id) AS unique_residents, count(DISTINCT facility_id) AS unique_facilities,
       min(occurred_at) AS occurred_min, max(occurred_at) AS occurred_max
FROM incidents
"""

PROFILE_VITALS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT resident_id) AS unique_residents,
       count(DISTINCT facility_id) AS unique_facilities, count(DISTINCT vital_type) AS unique_vital_types,
       min(measured_at) AS measured_min, max(measured_at) AS measured_max
FROM vitals
"""

RESIDENT_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(DISTINCT resident_id) AS unique_residents FROM {table}"
    for table in (
        "residents",
        "vitals",
        "adl_responses",
        "incidents",
        "hospital_admissions",
        "hospital_transfers",
    )
)

MONTHLY_VOLUME_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, date_trunc('month', {time_col})::DATE AS month_start, count(*) AS row_count
    FROM {table} WHERE {time_col} IS NOT NULL GROUP BY month_start
    """
    for table, time_col in (
        ("residents", "admission_date"),
        ("incidents", "occurred_at"),
        ("vitals", "measured_at"),
    )
)

TOP_CATEGORIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, row_number() OVER (ORDER BY row_count DESC, label)::INT AS label_rank, *
    FROM (SELECT coalesce({name}, 'Unknown') AS label, count(*) AS row_count FROM {table} GROUP BY ALL)
    QUALIFY label_rank <= 15
    """
    for table, name in (
        ("incidents", "incident_type"),
        ("incidents", "incident_location"),
        ("vitals", "vital_type"),
    )
)

INCIDENT_WEEKDAY_HOUR_SQL = """
SELECT 'weekday' AS dimension, slot::INT AS slot, dayname(DATE '2024-01-01' + slot::INT) AS label,
       nullif((SELECT count(*) FROM incidents WHERE isodow(occurred_at) = slot + 1), 0) AS incident_count
FROM range(7) AS weekdays(slot)
UNION ALL
SELECT 'hour', slot::INT, slot::VARCHAR, (SELECT count(*) FROM incidents WHERE hour(occurred_at) = slot)
FROM range(24) AS clock(slot)
"""

_AGES = (
    f"SELECT 1 AS one, {days('date_of_birth', 'admission_date')} AS x FROM residents"
)

ADMISSION_AGE_HISTOGRAM_SQL = f"""
SELECT bin, bin_lo / 365.25 AS bin_lo, bin_hi / 365.25 AS bin_hi, row_count FROM ({histogram(_AGES, "one", 40)})
"""

_STAY_LENGTHS = f"""
SELECT 1 AS one, length, greatest(length, 0) AS x
FROM (SELECT {days("admission_date", "discharge_date")} AS length FROM residents) WHERE length IS NOT NULL
"""

STAY_LENGTH_STATS_SQL = f"""
SELECT bin, bin_lo, bin_hi, row_count AS stay_count,
       (SELECT quantile_cont(length::DOUBLE, 0.5) FROM ({_STAY_LENGTHS})) AS median_days,
       (SELECT quantile_cont(length::DOUBLE, 0.9) FROM ({_STAY_LENGTHS})) AS p90_days
FROM ({histogram(_STAY_LENGTHS, "one", 40)})
"""

_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {finite(name)} AS x FROM vitals"
    for name in ("value", "dystolic_value")
)

VITAL_VALUE_HISTOGRAMS_SQL = histogram(_VALUES, "column_name", 50)

_READINGS_PER_RESIDENT = "SELECT 1 AS one, count(*) AS x FROM vitals WHERE resident_id IS NOT NULL GROUP BY resident_id"

MONITORING_INTENSITY_SQL = f"""
SELECT bin, bin_lo, bin_hi, row_count AS resident_count,
       (SELECT quantile_cont(x::DOUBLE, 0.5) FROM ({_READINGS_PER_RESIDENT})) AS median_rows,
       (SELECT quantile_cont(x::DOUBLE, 0.9) FROM ({_READINGS_PER_RESIDENT})) AS p90_rows
FROM ({histogram(_READINGS_PER_RESIDENT, "one", 50)})
"""


def _build_audit_sql(table: str, key: str, time: str = "", end_cols: str = "") -> str:
    def count_where(condition: str, source: str = table) -> str:
        return f"(SELECT count(*) FROM {source} t WHERE {condition})"

    parent_table, foreign_key = (
        ("incidents", "incident_id")
        if table == "injuries"
        else ("residents", "resident_id")
    )
    has_parent = (
        f"EXISTS (FROM {parent_table} p WHERE p.{foreign_key} = t.{foreign_key})"
    )
    distinct_rows = f"(SELECT DISTINCT * FROM {table})"
    rules = {
        "missing_id": count_where(f"{key} IS NULL"),
        "repeated_row": f"{count_where('true')} - {count_where('true', distinct_rows)}",
    }
    if table == "residents":
        rules["overlapping_stay"] = count_where(
            f"""(SELECT count(*) FROM ({RESOLVE_STAYS_SQL}) o WHERE o.resident_id = t.resident_id
                 AND o.admission_date < t.end_date AND o.end_date > t.admission_date)
                > (t.admission_date < t.end_date)::INT""",
            f"({RESOLVE_STAYS_SQL})",
        )
    else:
        rules["conflicting_id"] = count_where(
            f"{key} IN (SELECT {key} FROM {distinct_rows} GROUP BY 1 HAVING count(*) > 1)"
        )
        rules["orphan"] = count_where(f"NOT {has_parent}")
    if time:
        rules["missing_time"] = count_where(f"{time} IS NULL")
    if end_cols:
        rules["inverted"] = count_where(f"least({end_cols}) < {time}")
    elif time:
        spine_match = f"({RESIDENT_WEEK_SPINE_SQL}) s WHERE s.resident_id = t.resident_id AND s.week_start = {trunc_to_week(time)}"
        rules["outside_stay"] = count_where(
            f"{has_parent} AND {time} IS NOT NULL AND NOT EXISTS (FROM {spine_match})"
        )
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {count_where('true')} AS row_count, {failed_count} AS failed_rows"
        for rule, failed_count in rules.items()
    )


AUDIT_CLINICAL_TABLES_SQL = " UNION ALL ".join(
    [
        _build_audit_sql(
            "residents",
            "resident_id",
            "admission_date",
            "discharge_date, deceased_date",
        ),
        _build_audit_sql("vitals", "vital_id", "measured_at"),
        _build_audit_sql("incidents", "incident_id", "occurred_at"),
        _build_audit_sql("injuries", "injury_id"),
        _build_audit_sql(
            "hospital_admissions", "admission_id", "effective_date", "ineffective_date"
        ),
        _build_audit_sql(
            "hospital_transfers", "transfer_id", "effective_date", "ineffective_date"
        ),
        _build_audit_sql("adl_responses", "adl_response_id", "assessment_date"),
    ]
)
