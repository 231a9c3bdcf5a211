"""DuckDB reference SQL for the queries in :mod:`boltgrid.queries.audits`."""

from boltgrid.queries.common_sql import NAMED_STRIKES, STRIKES

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _overflow_clause(column: str, scale: int, limit: int) -> str:
    rounded = f"TRY_CAST({column}::TEXT AS DECIMAL(18, {scale}))"
    return f"WHEN {column} IS NOT NULL AND coalesce(abs({rounded}) >= {limit}, true) THEN 'not_storable'"


CONSTRAINT_AUDIT = rf"""
UNPIVOT (
    SELECT row_id,
        CASE WHEN event_id IS NULL THEN 'missing' END AS event_id,
        CASE WHEN latitude IS NULL THEN 'missing' {_overflow_clause("latitude", 6, 1000)} END AS latitude,
        CASE WHEN longitude IS NULL THEN 'missing' {_overflow_clause("longitude", 6, 1000)} END AS longitude,
        CASE WHEN strike_time IS NULL THEN 'missing' END AS strike_time,
        CASE {_overflow_clause("radiance", 4, 1000000)} END AS radiance,
        CASE WHEN flash_type NOT IN ('CG', 'IC', 'CC') THEN 'not_allowed' END AS flash_type,
        CASE WHEN quality_flag NOT IN (0, 1, 2) THEN 'not_allowed' END AS quality_flag,
        CASE WHEN NOT regexp_full_match(point_text, 'SRID=4326;POINT\({_NUMBER} {_NUMBER}\)') THEN 'bad_point'
        END AS point_text,
        CASE WHEN state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM states) THEN 'unknown_state'
        END AS state_id
    FROM strike_backfill
) ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE violation
"""

UNIQUE_KEY_AUDIT = f"""
SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'states' AS table_name, state_id::TEXT AS key_value FROM states
    UNION ALL SELECT 'master', event_id::TEXT FROM strikes
    UNION ALL SELECT 'daily_summary', strike_date::TEXT || '|' || state_name
        FROM (SELECT DISTINCT strike_date, state_name, region FROM {NAMED_STRIKES})
)
GROUP BY ALL HAVING count(*) > 1
"""

LATITUDE_AUDIT = """
WITH numbered AS (
    SELECT event_id::HUGEINT - 1 AS n, if(isnan(latitude), NULL, latitude) AS latitude
    FROM strike_backfill WHERE event_id IS NOT NULL
)
SELECT ((n - (n % 10000 + 10000) % 10000) // 10000 + 1)::BIGINT AS batch_no, count(*) AS total_rows,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    coalesce(min(latitude) < 6.4999 OR max(latitude) > 35.5001, false) AS out_of_bounds
FROM numbered GROUP BY ALL
"""

MONTHLY_DATA_QUALITY = f"""
SELECT date_trunc('month', strike_date)::DATE AS month_start, count(*) AS total_strikes,
    count(DISTINCT event_id) AS distinct_ids, count(*) - count(radiance) AS null_radiance,
    count(*) - count(flash_type) AS null_flash_type, count(*) - count(quality_flag) AS null_quality,
    count(*) - count(state_id) AS null_state, count(*) FILTER (NOT located) AS missing_points,
    count(*) FILTER (quality_flag IN (1, 2)) AS suspect_rows,
    count(*) FILTER (latitude NOT BETWEEN 6.5 AND 35.5 OR longitude NOT BETWEEN 68 AND 97.5) AS out_of_bounds,
    count(*) FILTER (epoch_us(created_at) - epoch_us(strike_time) > 86400000000) AS late_rows
FROM {STRIKES} GROUP BY ALL
"""

MISSING_ID_RANGES = """
WITH ids AS (SELECT event_id::HUGEINT AS id, min(strike_time) AS first_time FROM strikes GROUP BY event_id),
steps AS (SELECT *, lag(id) OVER (ORDER BY id) AS id_before, lag(first_time) OVER (ORDER BY id) AS time_before FROM ids)
SELECT (id_before + 1)::BIGINT AS first_missing, (id - 1)::BIGINT AS last_missing,
    TRY_CAST(id - id_before - 1 AS BIGINT) AS missing_ids, time_before, first_time AS time_after
FROM steps WHERE id - id_before > 1
"""

DETECTION_GAPS = """
WITH gaps AS (
    SELECT strike_time AS gap_start, lead(strike_time) OVER (ORDER BY strike_time) AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
    FROM (SELECT DISTINCT strike_time FROM strikes)
)
SELECT (row_number() OVER (ORDER BY gap_micros DESC, gap_start))::INT AS place, *
FROM gaps WHERE gap_end IS NOT NULL QUALIFY place <= 100
"""
