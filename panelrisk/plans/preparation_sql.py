"""DuckDB SQL equivalents of the non-approximate queries in :mod:`panelrisk.plans.preparation`."""

from panelrisk.plans.panel_sql import BUILD_WEEKLY_DATASET_SQL
from panelrisk.plans.shared_sql import FEATURES, finite

_WITH_SPLITS = """
WITH tagged AS (
    SELECT * FROM weekly_history JOIN (
        SELECT week_start,
               CASE WHEN place <= floor(n * 0.70::DOUBLE) THEN 'train'
                    WHEN place <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
        FROM (
            SELECT week_start, row_number() OVER (ORDER BY week_start) AS place, count(*) OVER () AS n
            FROM (SELECT DISTINCT week_start FROM weekly_history)
        )
    ) USING (week_start)
),
train AS (SELECT * FROM tagged WHERE split = 'train')
"""

SPLIT_SUMMARY_SQL = f"""{_WITH_SPLITS}
SELECT split, count(DISTINCT week_start) AS weeks, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) AS row_count, sum(target_claim_next_week)::BIGINT AS positive_rows,
       avg(target_claim_next_week) AS prevalence
FROM tagged GROUP BY split
"""

_IMPUTED_FEATURES = {
    name: f"coalesce({finite(name)}, (SELECT median({finite(name)}) FROM train))"
    for name in FEATURES
}
_IMPUTED_FACILITY = """coalesce(facility_id, (
    SELECT facility_id FROM train WHERE facility_id IS NOT NULL
    GROUP BY facility_id ORDER BY count(*) DESC, facility_id LIMIT 1
))"""

IMPUTE_NUMERIC_SQL = f"""{_WITH_SPLITS}
SELECT resident_id, week_start, split, {", ".join(f"{expr} AS {name}" for name, expr in _IMPUTED_FEATURES.items())}
FROM tagged
"""

IMPUTE_CATEGORICAL_SQL = f"""{_WITH_SPLITS}
SELECT resident_id, week_start, split, {_IMPUTED_FACILITY} AS facility_by_mode,
       if(coalesce(facility_id, '') IN ('', 'nan', 'None'), '__MISSING__', facility_id) AS facility_marked
FROM tagged
"""

ENCODE_FEATURES_SQL = f"""{_WITH_SPLITS}
SELECT resident_id, week_start, split,
       list_concat([x FOR x IN numbers IF x IS NOT NULL], [(known = facility)::DOUBLE FOR known IN facilities])
           AS features
FROM (
    SELECT *, [{", ".join(_IMPUTED_FEATURES.values())}] AS numbers, {_IMPUTED_FACILITY} AS facility,
           (SELECT list(DISTINCT facility_id ORDER BY facility_id) FROM train WHERE facility_id IS NOT NULL)
               AS facilities
    FROM tagged
)
"""

CLASS_INDEXES_AND_WEIGHTS_SQL = f"""{_WITH_SPLITS},
counts AS (
    SELECT stage, label, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split <> 'train') AS held_out_rows
    FROM (
        SELECT 'claim' AS stage, target_claim_next_week::VARCHAR AS label, split FROM tagged
        UNION ALL
        SELECT 'type', target_claim_type_next_week, split FROM tagged WHERE target_claim_next_week = 1
    ) GROUP BY stage, label
),
seen AS (
    SELECT stage, label, (row_number() OVER (PARTITION BY stage ORDER BY label) - 1)::INT AS class_index,
           avg(train_rows) OVER (PARTITION BY stage) / train_rows AS class_weight
    FROM counts WHERE train_rows > 0
)
SELECT stage, label, class_index, train_rows, held_out_rows, class_weight
FROM counts LEFT JOIN seen USING (stage, label)
"""

PRIOR_BASELINE_SQL = f"""{_WITH_SPLITS},
commonest AS (
    SELECT target_claim_type_next_week AS kind, count(*) / sum(count(*)) OVER () AS fraction
    FROM train WHERE target_claim_next_week = 1 GROUP BY kind ORDER BY fraction DESC, kind LIMIT 1
)
SELECT resident_id, week_start, split, target_claim_next_week::INT AS y_claim_true,
       (SELECT avg(target_claim_next_week) FROM train) AS p_claim_pred,
       (SELECT avg(target_claim_next_week) >= 0.5 FROM train)::INT AS y_claim_pred,
       (SELECT kind FROM commonest) AS likeliest_type, (SELECT fraction FROM commonest) AS p_type_max
FROM tagged WHERE split <> 'train'
"""

FEATURE_DRIFT_SQL = f"""{_WITH_SPLITS},
both_sets AS (
    SELECT NULL::DATE AS month_start, facility_id, {", ".join(FEATURES)} FROM train
    UNION ALL
    SELECT date_trunc('month', week_start)::DATE, facility_id, {", ".join(FEATURES)} FROM ({BUILD_WEEKLY_DATASET_SQL})
),
points AS (
    SELECT month_start, unnest({FEATURES}) AS feature, unnest([{", ".join(map(finite, FEATURES))}]) AS x FROM both_sets
),
cuts AS (
    SELECT feature, [xs[(i * len(xs) + 9) // 10] FOR i IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM points WHERE month_start IS NULL AND x IS NOT NULL GROUP BY ALL)
),
binned AS (
    SELECT month_start, feature,
           if(x IS NULL, 'missing', len([c FOR c IN coalesce(cuts, []) IF x - c > 1e-9])::VARCHAR) AS bin
    FROM points LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT month_start, 'facility_id',
           CASE WHEN facility_id IS NULL THEN 'missing'
                WHEN facility_id IN (SELECT facility_id FROM train) THEN '=' || facility_id ELSE 'unseen' END
    FROM both_sets
),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY month_start, feature)::BIGINT AS row_count, n / row_count AS share
    FROM (SELECT *, count(*) AS n FROM binned GROUP BY ALL)
),
grid AS (
    SELECT m.*, b.*, coalesce(c.share, 0) AS c, coalesce(t.share, 0) AS t
    FROM (SELECT DISTINCT month_start, row_count FROM shares WHERE month_start IS NOT NULL) m
    CROSS JOIN (SELECT DISTINCT feature, bin FROM shares) b
    LEFT JOIN shares c ON c.month_start = m.month_start AND c.feature = b.feature AND c.bin = b.bin
    LEFT JOIN shares t ON t.month_start IS NULL AND t.feature = b.feature AND t.bin = b.bin
)
SELECT month_start, feature, row_count, sum(if(bin = 'missing', c, 0)) AS missing_share,
       sum(if(bin = 'missing', t, 0)) AS train_missing_share,
       sum((greatest(c, 1e-4) - greatest(t, 1e-4)) * ln(greatest(c, 1e-4) / greatest(t, 1e-4))) AS psi
FROM grid GROUP BY ALL
"""
