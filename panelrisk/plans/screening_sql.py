"""DuckDB SQL equivalents of the non-approximate queries in :mod:`panelrisk.plans.screening`."""

from panelrisk.plans.shared_sql import FEATURES, finite, histogram

PROFILE_WEEKLY_HISTORY_SQL = """
SELECT count(*) AS row_count, count(DISTINCT resident_id) AS unique_residents, count(DISTINCT week_start) AS weeks,
       min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) FILTER (target_claim_next_week = 1) AS positive_rows, avg(target_claim_next_week) AS prevalence,
       count(DISTINCT target_claim_type_next_week) AS type_classes
FROM weekly_history
"""

_NON_FEATURE_COLUMNS = [
    "resident_id",
    "facility_id",
    "week_start",
    "week_end",
    "target_claim_next_week",
    "target_claim_type_next_week",
]
_MISSING = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} IS NULL {f'OR isnan({name})' if name in FEATURES else ''} AS missing"
    " FROM weekly_history"
    for name in [*FEATURES, *_NON_FEATURE_COLUMNS]
)

FEATURE_MISSINGNESS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY missing_rows DESC, column_name)::INT AS missing_rank
FROM (
    SELECT column_name, count(*) FILTER (missing) AS missing_rows, 100 * avg(missing::INT) AS missing_pct
    FROM ({_MISSING}) GROUP BY column_name
)
QUALIFY missing_rank <= 25
"""

WEEKLY_TARGET_RATE_SQL = """
SELECT week_start, count(*) AS row_count, sum(target_claim_next_week)::BIGINT AS positive_rows,
       avg(target_claim_next_week) AS claim_rate
FROM weekly_history GROUP BY week_start
"""

TOP_CLAIM_TYPES_SQL = """
SELECT *, row_number() OVER (ORDER BY row_count DESC, claim_type)::INT AS type_rank
FROM (
    SELECT target_claim_type_next_week AS claim_type, count(*) AS row_count
    FROM weekly_history WHERE target_claim_next_week = 1 GROUP BY ALL
)
QUALIFY type_rank <= 20
"""

_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {finite(name)} AS x, target_claim_next_week AS target,
           target_claim_type_next_week AS kind
    FROM weekly_history
    """ for name in FEATURES)

_CORRELATION = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

TARGET_CORRELATIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(correlation, 12) DESC, feature)::INT AS signed_rank,
       row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, feature)::INT AS magnitude_rank
FROM (
    SELECT feature, count(x) AS pair_count, {_CORRELATION} AS correlation
    FROM (SELECT *, if(x IS NULL, NULL, target) AS y FROM ({_VALUES})) GROUP BY feature
)
"""


def _build_top_features_sql(top_n: int) -> str:
    return f"""
    SELECT feature, target, x FROM ({_VALUES})
    WHERE x IS NOT NULL AND feature IN (SELECT feature FROM ({TARGET_CORRELATIONS_SQL}) WHERE magnitude_rank <= {top_n})
    """


CLASS_HISTOGRAMS_SQL = histogram(_build_top_features_sql(6), "feature, target", 40)

DECILE_LIFT_SQL = f"""
WITH points AS (SELECT *, row_number() OVER (ORDER BY x) - 1 AS place FROM ({_build_top_features_sql(1)})),
wanted AS (
    SELECT unnest(range(11)) * (n - 1) AS tenths
    FROM (SELECT count(*) AS n FROM points HAVING count(DISTINCT x) > 10)
),
edges AS (
    SELECT DISTINCT below.feature, below.x + (above.x - below.x) * (tenths % 10) / 10 AS edge
    FROM wanted JOIN points below ON below.place = tenths // 10 JOIN points above ON above.place = (tenths + 9) // 10
),
bins AS (
    SELECT feature, (row_number() OVER (ORDER BY edge) - 1)::INT AS bin, edge AS bin_lo,
           lead(edge) OVER (ORDER BY edge) AS bin_hi
    FROM edges QUALIFY bin_hi IS NOT NULL
)
SELECT bins.feature, bin, bin_lo, bin_hi, count(x) AS row_count, avg(target) AS claim_rate
FROM bins LEFT JOIN points ON (x > bin_lo OR bin = 0) AND x <= bin_hi
GROUP BY ALL
"""

_LEVELS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, coalesce({name}, 'Unknown') AS level, count(*) AS row_count,
           avg(target_claim_next_week) AS claim_rate
    FROM weekly_history WHERE (SELECT count(DISTINCT {name}) FROM weekly_history) <= 25 GROUP BY level
    """ for name in ("resident_id", "facility_id"))

CATEGORY_RATES_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY round(rate_span, 12) DESC, feature)::INT AS span_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY claim_rate DESC, level)::INT AS level_rank,
           max(claim_rate) OVER (PARTITION BY feature) - min(claim_rate) OVER (PARTITION BY feature) AS rate_span
    FROM ({_LEVELS}) QUALIFY count(*) OVER (PARTITION BY feature) > 1
)
"""

TYPE_CORRELATIONS_SQL = f"""
SELECT *,
       row_number() OVER (PARTITION BY claim_type ORDER BY round(abs(correlation), 12) DESC, feature)::INT
           AS feature_rank
FROM (
    SELECT claim_type, feature, {_CORRELATION} AS correlation
    FROM (
        SELECT *, (kind = claim_type)::INT AS y
        FROM (
            SELECT *, unnest((SELECT list(claim_type) FROM ({TOP_CLAIM_TYPES_SQL}) WHERE type_rank <= 5)) AS claim_type
            FROM ({_VALUES}) WHERE target = 1 AND x IS NOT NULL
        )
    )
    GROUP BY claim_type, feature HAVING count(*) > 20
)
WHERE correlation IS NOT NULL
QUALIFY feature_rank <= 10
"""
