"""DuckDB SQL fragments shared by the ``_sql`` modules."""

IN_PERIOD = "BETWEEN DATE '2023-10-01' AND DATE '2024-12-30'"
VITAL_TYPES = ["bp", "glucose", "oxygen", "pain", "pulse", "temperature", "weight"]
VITAL_FEATURES = [
    *[f"{vital_type}_{stat}" for vital_type in VITAL_TYPES for stat in ("mean", "std")],
    "dystolic_value_mean",
]
FEATURES = ["resident_age", *VITAL_FEATURES]


def strip(text: str) -> str:
    whitespace = r"[\p{Z}\t\n\v\f\r\x{85}]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def finite(number: str) -> str:
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = finite(f"TRY_CAST({strip(text)} AS DOUBLE)")
    return (
        f"(CASE WHEN regexp_full_match({strip(text)}, '{pattern}') THEN {parsed} END)"
    )


def trunc_to_week(time: str) -> str:
    return f"date_trunc('week', {time})::DATE"


def days(start: str, end: str) -> str:
    return (
        f"floor((epoch_us({end}::TIMESTAMP) - epoch_us({start})) / 86400000000)::BIGINT"
    )


def claim_group(text: str) -> str:
    normalized = f"lower({strip(text)})"
    return f"""(CASE
        WHEN coalesce({normalized}, '') IN ('', 'nan', 'none', 'noclaim') THEN 'NoClaim'
        WHEN regexp_matches({normalized}, 'fall') THEN 'falls'
        WHEN regexp_matches({normalized}, 'medication') THEN 'medication errors'
        WHEN regexp_matches({normalized}, 'pressure|wound') THEN 'wounds / pressure injuries'
        WHEN regexp_matches({normalized}, 'rth|return|hospital') THEN 'return-to-hospital (rth) events'
        WHEN regexp_matches({normalized}, 'elop|wander') THEN 'elopement / wandering'
        WHEN regexp_matches({normalized}, 'altercation|fight') THEN 'altercations'
        ELSE 'Unknown' END)"""


def price(group: str) -> str:
    return f"""(CASE {group}
        WHEN 'NoClaim' THEN 0
        WHEN 'falls' THEN 3500
        WHEN 'medication errors' THEN 5000
        WHEN 'wounds / pressure injuries' THEN 4000
        WHEN 'return-to-hospital (rth) events' THEN 20000
        WHEN 'elopement / wandering' THEN 2500
        WHEN 'altercations' THEN 2500
        ELSE 281000 / 44 END)::DOUBLE"""


def histogram(source_sql: str, keys: str, bins: int) -> str:
    """Build SQL for an equal-width histogram of column ``x`` in ``source_sql``, grouped by ``keys``."""
    return f"""
    WITH points AS (SELECT {keys}, x::DOUBLE AS x FROM ({source_sql}) WHERE x IS NOT NULL),
    ranges AS (
        SELECT {keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM points GROUP BY ALL
    ),
    counts AS (
        SELECT {keys}, least(floor((x - lo) * {bins} / (hi - lo)), {bins} - 1)::INT AS bin, count(*) AS n
        FROM points JOIN ranges USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin, lo + bin * (hi - lo) / {bins} AS bin_lo, lo + (bin + 1) * (hi - lo) / {bins} AS bin_hi,
           coalesce(n, 0) AS row_count
    FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM ranges) LEFT JOIN counts USING ({keys}, bin)
    """
