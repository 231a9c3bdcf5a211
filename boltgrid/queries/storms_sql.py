"""DuckDB reference SQL for :mod:`boltgrid.queries.storms`, using recursive CTEs to find connected components."""

from boltgrid.queries.common_sql import STRIKES

# Label each node with the minimum node id in its component. Expects nodes (node) and bidirectional links (node, other).
_COMPONENTS = """
reached (root, node) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT node FROM links WHERE other < node)
    UNION
    SELECT root, other FROM reached JOIN links USING (node) WHERE other > root
),
components AS (SELECT node, min(root) AS component FROM reached GROUP BY node)
"""

FLASH_GROUPS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY strike_time) AS node, epoch_us(strike_time) AS t,
        (longitude * 1000000)::BIGINT AS x, (latitude * 1000000)::BIGINT AS y
    FROM strikes
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM nodes a JOIN nodes b ON b.t BETWEEN a.t - 500000 AND a.t + 500000
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2500000000
), {_COMPONENTS}
SELECT min(event_id) AS first_event_id, min(strike_time) AS start_time, max(strike_time) AS end_time,
    count(*) AS total_rows, count(DISTINCT event_id) AS strokes, max(radiance) AS max_radiance
FROM nodes JOIN components USING (node) GROUP BY component
"""

FLASH_MULTIPLICITY = f"""
SELECT *, flashes / sum(flashes) OVER (PARTITION BY strike_year) AS year_share
FROM (
    SELECT year(make_timestamp(epoch_us(start_time)))::INT AS strike_year, strokes, count(*) AS flashes,
        avg(epoch_us(end_time) - epoch_us(start_time)) / 1000 AS mean_duration_ms
    FROM ({FLASH_GROUPS}) GROUP BY ALL
)
"""

_STRIKES_WITH_STORM = f"""(
    WITH RECURSIVE boxed AS (
        SELECT *, epoch_us(time_bucket(INTERVAL 10 MINUTE, utc_time)) AS slot,
            floor(10 * latitude)::INT AS cell_y, floor(10 * longitude)::INT AS cell_x,
            dense_rank() OVER (ORDER BY slot, cell_y, cell_x) AS node
        FROM {STRIKES}
    ), nodes AS MATERIALIZED (
        SELECT DISTINCT node, slot, cell_y, cell_x FROM boxed
    ), links AS MATERIALIZED (
        SELECT a.node, b.node AS other
        FROM (SELECT * FROM nodes, range(-1, 2) ts (dt), range(-1, 2) ys (dy), range(-1, 2) xs (dx)) a
        JOIN nodes b ON b.slot = a.slot + dt * 600000000 AND b.cell_y = a.cell_y + dy AND b.cell_x = a.cell_x + dx
    ), {_COMPONENTS}
    SELECT boxed.*, make_timestamptz(least_box.slot) AS first_slot, least_box.cell_y AS first_cell_y,
        least_box.cell_x AS first_cell_x
    FROM boxed JOIN components USING (node) JOIN nodes least_box ON least_box.node = component
)"""

STORM_CLUSTERS = f"""
SELECT first_slot, first_cell_y, first_cell_x, count(DISTINCT node) AS boxes, count(*) AS total_strikes,
    min(strike_time) AS start_time, max(strike_time) AS end_time, min(latitude) AS min_latitude,
    max(latitude) AS max_latitude, min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM {_STRIKES_WITH_STORM} GROUP BY ALL
"""

STORM_TRACKS = f"""
WITH steps AS (
    SELECT first_slot, first_cell_y, first_cell_x, make_timestamptz(slot) AS slot_start, count(*) AS total_strikes,
        avg(longitude) AS centre_x, avg(latitude) AS centre_y
    FROM {_STRIKES_WITH_STORM} GROUP BY ALL
), moves AS (
    SELECT *, (row_number() OVER track)::INT AS step_no,
        sqrt(pow(centre_x - lag(centre_x) OVER track, 2) + pow(centre_y - lag(centre_y) OVER track, 2)) AS moved,
        total_strikes - lag(total_strikes) OVER track AS strike_change
    FROM steps WINDOW track AS (PARTITION BY first_slot, first_cell_y, first_cell_x ORDER BY slot_start)
)
SELECT first_slot, first_cell_y, first_cell_x, step_no, slot_start, total_strikes, centre_x, centre_y,
    if(moved < 1e-9, 0, moved) AS moved_deg, strike_change
FROM moves
"""

LIGHTNING_JUMPS = f"""
SELECT * EXCLUDE moved_deg, stddev_samp(strike_change) OVER earlier AS usual_change
FROM ({STORM_TRACKS})
WINDOW earlier AS (
    PARTITION BY first_slot, first_cell_y, first_cell_x ORDER BY step_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(strike_change) OVER earlier = 5 AND total_strikes >= 10 AND strike_change > 2 * usual_change + 1e-9
"""
