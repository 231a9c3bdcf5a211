"""DuckDB SQL equivalents of the queries in :mod:`boltgrid.queries.reports`."""

from boltgrid.queries.common_sql import DAILY_MEASURES, NAMED_STRIKES, STRIKES

_SIX_YEAR_STRIKES = (
    f"(SELECT * FROM {NAMED_STRIKES} WHERE strike_year BETWEEN 2021 AND 2026)"
)
_STATE_NAMES = f"(SELECT DISTINCT state_name FROM {_SIX_YEAR_STRIKES})"

RANGE_STATS = f"""
SELECT count(*) AS total_strikes, avg(radiance) AS avg_radiance, max(radiance) AS max_radiance
FROM {STRIKES} WHERE utc_time BETWEEN '2023-01-01' AND '2023-12-31'
"""

ASSIGNED_STATS = f"""
SELECT count(*) AS total_strikes, avg(radiance) AS avg_radiance
FROM {STRIKES} WHERE state_id IS NOT NULL AND utc_time BETWEEN '2022-01-01' AND '2022-06-30'
"""

HIGH_INTENSITY_STATS = f"""
SELECT count(*) AS total_strikes, avg(radiance) AS avg_radiance
FROM {STRIKES} WHERE intensity_category = 'High' AND utc_time BETWEEN '2021-01-01' AND '2025-12-31'
"""

STATE_RANKING = f"""
SELECT state_name, count(*) AS total_strikes, avg(radiance) AS avg_radiance,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS strike_rank
FROM {NAMED_STRIKES} WHERE utc_time BETWEEN '2023-01-01' AND '2023-12-31'
GROUP BY state_name ORDER BY total_strikes DESC, state_name
"""

MAP_POINTS = f"""
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type, intensity_category, state_name, region
FROM {NAMED_STRIKES}
WHERE state_name IN ('Quorvath', 'Lumbreth', 'Ocean/Unknown') AND utc_time BETWEEN '2023-06-01' AND '2023-09-30'
"""

FLASH_TYPE_FILTER = """
SELECT event_id, latitude, longitude, strike_time, radiance, flash_type, quality_flag
FROM strikes WHERE flash_type IN ('IC', 'CC')
"""

DAILY_SUMMARY_LOCAL_TIME = f"""
SELECT local_time::DATE AS strike_date, state_name, region, {DAILY_MEASURES} FROM {NAMED_STRIKES} GROUP BY ALL
"""

DASHBOARD_FILTER_TOTALS = f"""
WITH hits AS (
    SELECT filter_id, event_id, radiance, intensity_category FROM map_filters, {NAMED_STRIKES}
    WHERE (coalesce(len(state_names), 0) = 0 OR list_contains(state_names, state_name))
        AND coalesce(strike_time >= start_time, true) AND coalesce(strike_time <= end_time, true)
)
SELECT filter_id, count(event_id) AS total_strikes, count(*) FILTER (intensity_category = 'High') AS high_count,
    avg(radiance) AS avg_radiance, max(radiance) AS max_radiance
FROM map_filters LEFT JOIN hits USING (filter_id) GROUP BY filter_id
"""

MAP_GRID_LEVELS = """
SELECT zoom, floor(longitude * per_degree)::INT AS cell_x, floor(latitude * per_degree)::INT AS cell_y,
    count(*) AS total_strikes, count(*) FILTER (flash_type = 'CG') AS cg_count, avg(longitude) AS mean_longitude,
    avg(latitude) AS mean_latitude, max(radiance) AS max_radiance
FROM strikes, (VALUES (0, 0.5), (1, 1), (2, 2), (3, 4), (4, 8)) zooms (zoom, per_degree)
GROUP BY ALL
"""

HOTSPOT_CELLS = """
WITH cells AS (
    SELECT cell_x::INT AS cell_x, cell_y::INT AS cell_y, count(event_id) AS total_strikes
    FROM (SELECT * FROM range(272, 390) xs (cell_x), range(26, 142) ys (cell_y))
    LEFT JOIN strikes ON cell_x = floor(4 * longitude) AND cell_y = floor(4 * latitude)
    GROUP BY ALL
), neighbourhoods AS (
    SELECT c.*, sum(o.total_strikes)::BIGINT AS nearby_strikes, count(*) AS k
    FROM cells c JOIN cells o
        ON o.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND o.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
    GROUP BY ALL
)
SELECT * EXCLUDE k, (nearby_strikes - k * avg(total_strikes) OVER ())
    / (nullif(stddev_pop(total_strikes) OVER (), 0) * sqrt(k * (13688 - k) / 13687)) AS z_score
FROM neighbourhoods
"""

THUNDER_DAY_MAP = f"""
SELECT *, cg_count / 6 / (6371 * 6371 * radians(0.5) * abs(sin(radians(cell_y / 2 + 0.5)) - sin(radians(cell_y / 2))))
    AS cg_per_sq_km_year
FROM (
    SELECT floor(2 * longitude)::INT AS cell_x, floor(2 * latitude)::INT AS cell_y,
        count(DISTINCT strike_date) / 6 AS thunder_days_per_year, count(*) FILTER (flash_type = 'CG') AS cg_count
    FROM {_SIX_YEAR_STRIKES} GROUP BY ALL
)
"""

REGION_ROLLUP = f"""
SELECT CASE grouping(strike_year, region, state_name) WHEN 0 THEN 'state' WHEN 1 THEN 'region' WHEN 3 THEN 'year'
        ELSE 'all' END AS level,
    strike_year, region, state_name, count(*) AS total_strikes,
    count(*) FILTER (intensity_category = 'High') AS high_count, count(DISTINCT strike_date) AS strike_days,
    avg(radiance) AS avg_radiance
FROM {NAMED_STRIKES} GROUP BY ROLLUP (strike_year, region, state_name)
"""

MONTHLY_CLIMATOLOGY = f"""
WITH counts AS (
    SELECT c.state_name, month_no, count(event_id) AS n
    FROM (SELECT * FROM {_STATE_NAMES}, range(2021, 2027) years (year_no), range(1, 13) months (month_no)) c
    LEFT JOIN {_SIX_YEAR_STRIKES} s ON s.state_name = c.state_name AND strike_year = year_no AND month(strike_date) = month_no
    GROUP BY c.state_name, year_no, month_no
)
SELECT state_name, month_no::INT AS month_no, sum(n)::BIGINT AS total_strikes, avg(n) AS mean_strikes,
    stddev_samp(n) AS stddev_strikes, sum(n) / sum(sum(n)) OVER (PARTITION BY state_name) AS annual_share,
    sum(n) = max(sum(n)) OVER (PARTITION BY state_name) AS is_peak
FROM counts GROUP BY state_name, month_no
"""

DIURNAL_CYCLE = f"""
SELECT c.state_name, local_hour::INT AS local_hour, count(event_id) AS total_strikes,
    count(*) FILTER (flash_type = 'CG') AS cg_count,
    count(event_id) / sum(count(event_id)) OVER (PARTITION BY c.state_name) AS hour_share, avg(radiance) AS avg_radiance
FROM (SELECT * FROM (SELECT DISTINCT state_name FROM {NAMED_STRIKES}), range(24) hours (local_hour)) c
LEFT JOIN {NAMED_STRIKES} s ON s.state_name = c.state_name AND hour(local_time) = local_hour
GROUP BY c.state_name, local_hour
"""

YEAR_OVER_YEAR = f"""
WITH counts AS (
    SELECT state_name, strike_year::INT AS strike_year, count(event_id) AS total_strikes
    FROM (SELECT * FROM {_STATE_NAMES}, range(2021, 2027) years (strike_year))
    LEFT JOIN {_SIX_YEAR_STRIKES} USING (state_name, strike_year) GROUP BY ALL
)
SELECT *, lag(total_strikes) OVER (PARTITION BY state_name ORDER BY strike_year) AS previous_strikes,
    (total_strikes - previous_strikes) / nullif(previous_strikes, 0) AS change_ratio,
    (regr_slope(total_strikes, strike_year) OVER (PARTITION BY state_name))::DECIMAL(18, 4) AS trend_per_year
FROM counts
"""

ROLLING_DAILY_ACTIVITY = f"""
WITH counts AS (
    SELECT state_name, strike_date, count(event_id) AS total_strikes
    FROM (SELECT state_name, unnest(range(DATE '2021-01-01', DATE '2027-01-01', INTERVAL 1 DAY))::DATE AS strike_date
        FROM {_STATE_NAMES})
    LEFT JOIN {_SIX_YEAR_STRIKES} USING (state_name, strike_date) GROUP BY ALL
)
SELECT *, (sum(total_strikes) OVER (days ROWS 6 PRECEDING))::BIGINT AS week_strikes,
    (sum(total_strikes) OVER (PARTITION BY state_name, year(strike_date) ORDER BY strike_date))::BIGINT AS year_to_date,
    coalesce(max(total_strikes) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS prior_30_max,
    total_strikes > prior_30_max AS is_new_high
FROM counts WINDOW days AS (PARTITION BY state_name ORDER BY strike_date)
"""

THUNDER_DAY_SPELLS = f"""
WITH days AS (
    SELECT state_id, strike_date, count(*) AS n,
        strike_date - (row_number() OVER (PARTITION BY state_id ORDER BY strike_date))::INT AS spell
    FROM {STRIKES} WHERE state_id IS NOT NULL GROUP BY state_id, strike_date
)
SELECT state_id, min(strike_date) AS first_date, max(strike_date) AS last_date, count(*)::INT AS spell_days,
    sum(n)::BIGINT AS total_strikes, first(strike_date ORDER BY n DESC, strike_date) AS peak_date,
    max(n) AS peak_strikes
FROM days GROUP BY state_id, spell
"""

TOP_STRIKES_PER_STATE = f"""
SELECT state_name, strike_year,
    (row_number() OVER (
        PARTITION BY state_name, strike_year ORDER BY radiance DESC, strike_time, event_id, latitude, longitude
    ))::INT AS place,
    event_id, strike_time, latitude, longitude, radiance
FROM {NAMED_STRIKES} WHERE radiance IS NOT NULL QUALIFY place <= 10
"""

RADIANCE_PERCENTILES = f"""
SELECT strike_year, flash_type, n AS measured, sorted[1] AS min_radiance, sorted[(10 * n + 99) // 100] AS p10,
    sorted[(50 * n + 99) // 100] AS p50, sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99,
    sorted[n] AS max_radiance
FROM (
    SELECT strike_year, flash_type, count(*) AS n, list(radiance ORDER BY radiance) AS sorted
    FROM {STRIKES} WHERE radiance IS NOT NULL GROUP BY ALL
)
"""
