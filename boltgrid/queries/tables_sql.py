"""DuckDB reference SQL for :mod:`boltgrid.queries.tables`."""

from boltgrid.queries import audits_sql
from boltgrid.queries.common_sql import (
    DAILY_MEASURES,
    NAMED_STRIKES,
    STRIKES,
    SUMMARY_WITH_FEED,
)

BULK_LOAD_STRIKES = rf"""
WITH sound AS (
    SELECT * REPLACE (radiance::TEXT::DECIMAL(10, 4) AS radiance)
    FROM strike_backfill ANTI JOIN ({audits_sql.CONSTRAINT_AUDIT}) USING (row_id)
)
SELECT row_id, event_id, latitude::TEXT::DECIMAL(9, 6) AS latitude, longitude::TEXT::DECIMAL(9, 6) AS longitude,
    strike_time, radiance, flash_type,
    CASE WHEN radiance < 50 THEN 'Low' WHEN radiance < 150 THEN 'Medium' ELSE 'High' END AS intensity_category,
    quality_flag::SMALLINT AS quality_flag, regexp_extract(point_text, '\((.*) ', 1)::DOUBLE AS x,
    regexp_extract(point_text, ' (.*)\)', 1)::DOUBLE AS y, state_id,
    year(make_timestamp(epoch_us(strike_time)))::INT AS strike_year
FROM sound
"""

MIGRATE_TABLES = f"""
WITH filled (table_name, filled_rows) AS (
    SELECT 'states', count(*) FROM states
    UNION ALL SELECT 'strikes', count(*) FROM strikes
    UNION ALL SELECT 'master', count(*) FROM strikes
    UNION ALL SELECT 'daily_summary', count(*)
        FROM (SELECT DISTINCT strike_date, state_name, region FROM {NAMED_STRIKES})
)
SELECT stage, table_name, stage <> 4 OR table_name IN ('states', 'strikes') AS present,
    CASE WHEN stage = 1 THEN 0 WHEN present THEN filled_rows END AS row_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage FROM filled)
"""

REFRESH_MASTER = f"""
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type, intensity_category, quality_flag, x, y,
    state_name, region, state_id, created_at
FROM {NAMED_STRIKES}
"""

REFRESH_DAILY_SUMMARY = f"SELECT strike_date, state_name, region, {DAILY_MEASURES} FROM {NAMED_STRIKES} GROUP BY ALL"

DAILY_SUMMARY_MERGE = f"""
SELECT *, CASE added_strikes WHEN 0 THEN 'unchanged' WHEN total_strikes THEN 'inserted' ELSE 'updated' END AS action
FROM {SUMMARY_WITH_FEED}
"""

DEDUPE_STORED_STRIKES = """
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type, quality_flag, state_id, created_at,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM strikes
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY created_at NULLS LAST, strike_time, latitude, longitude, radiance NULLS LAST, flash_type NULLS LAST,
        quality_flag NULLS LAST, state_id NULLS LAST
) = 1
"""

EXPORT_STRIKES_CSV = f"""
SELECT event_id::TEXT AS event_id, latitude::TEXT AS latitude, longitude::TEXT AS longitude,
    strftime(utc_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS strike_time, coalesce(radiance::TEXT, '') AS radiance,
    coalesce(flash_type, '') AS flash_type, coalesce(quality_flag::TEXT, '') AS quality_flag,
    'SRID=4326;POINT(' || longitude || ' ' || latitude || ')' AS point_text
FROM {STRIKES}
"""

PARTITION_BY_YEAR = f"""
SELECT partition_name, count(strike_time) AS row_count, min(strike_time) AS first_time, max(strike_time) AS last_time,
    sum(radiance)::DECIMAL(20, 4) AS sum_radiance
FROM (SELECT unnest(['2021', '2022', '2023', '2024', '2025', '2026', 'default']) AS partition_name)
LEFT JOIN {STRIKES} ON partition_name = if(strike_year BETWEEN 2021 AND 2026, strike_year::TEXT, 'default')
GROUP BY partition_name
"""

LOCAL_RANGE_SCAN = f"""
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type, strike_year, local_time::DATE AS local_date
FROM {STRIKES} WHERE local_time BETWEEN '2024-01-01' AND '2024-03-31'
"""

CLUSTER_BY_TIME_STATE = f"""
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type, state_id
FROM {NAMED_STRIKES} WHERE state_name = 'Quorvath' AND utc_time BETWEEN '2023-07-01' AND '2023-07-31'
"""

CLUSTER_BY_LOCATION = f"""
SELECT event_id, strike_time, x, y, radiance FROM {STRIKES} WHERE x BETWEEN 87.5 AND 88.5 AND y BETWEEN 23.5 AND 24.5
"""

HIGH_INTENSITY_LAYOUT = f"""
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type
FROM {STRIKES} WHERE intensity_category = 'High' AND utc_time BETWEEN '2025-06-01' AND '2025-12-31'
"""
