"""DuckDB reference SQL for :mod:`boltgrid.queries.spatial`, computed by brute force over all edges and sites."""

from boltgrid.queries.common_sql import (
    VALIDATED_FEATURES,
    DAILY_MEASURES,
    EDGE_DISTANCE,
    MERGED_STATES,
    SITE_DISTANCES,
    STRIKES,
    edges,
    state_matches_sql,
    state_candidates_sql,
)

_MATCHED_STRIKES = (
    f"(SELECT * FROM {STRIKES} LEFT JOIN {state_matches_sql(STRIKES)} USING (x, y))"
)

LOAD_STATE_BOUNDARIES = f"""
SELECT feature_no, status, state_id, state_name, state_code, region, len(geom)::INT AS polygons,
    (len(flatten(geom)) - len(geom))::INT AS holes, len(points)::INT AS vertices,
    list_min([p.x FOR p IN points]) AS min_x, list_min([p.y FOR p IN points]) AS min_y,
    list_max([p.x FOR p IN points]) AS max_x, list_max([p.y FOR p IN points]) AS max_y
FROM (SELECT *, flatten(flatten(geom)) AS points FROM {VALIDATED_FEATURES})
"""

UPSERT_STATE_BOUNDARIES = f"""
SELECT state_id, state_name, state_code, region, len(flatten(flatten(geom)))::INT AS vertices, feature_no, action
FROM {MERGED_STATES}
"""

ENRICH_STATES_FILL = f"""
SELECT event_id, strike_time, x, y, state_id AS old_state_id, coalesce(state_id, inside_id) AS state_id
FROM {_MATCHED_STRIKES}
"""

ENRICH_STATES_OVERWRITE = f"""
SELECT event_id, strike_time, x, y, state_id AS old_state_id, coalesce(inside_id, state_id) AS state_id
FROM {_MATCHED_STRIKES}
"""

ENRICH_STATES_TWO_PASS = f"""
SELECT event_id, strike_time, x, y, coalesce(m.state_id, inside_id, near_id) AS state_id,
    CASE WHEN m.state_id IS NOT NULL THEN 'stored' WHEN inside_id IS NOT NULL THEN 'inside'
        WHEN near_id IS NOT NULL THEN 'near' ELSE 'none' END AS match_pass
FROM {_MATCHED_STRIKES} m
"""

ROLLBACK_STATE_ENRICHMENT = f"""
SELECT strike_date, 'Ocean/Unknown' AS state_name, NULL::TEXT AS region, {DAILY_MEASURES}
FROM {STRIKES} GROUP BY strike_date
"""

BBOX_CANDIDATES = f"""
SELECT event_id, strike_time, x, y, b.state_id
FROM {STRIKES} JOIN (
    SELECT state_id, min(x1) AS min_x, max(x1) AS max_x, min(y1) AS min_y, max(y1) AS max_y
    FROM {edges("states")} GROUP BY state_id
) b ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
"""

BOUNDARY_SWEEP = f"""
WITH open_strikes AS (SELECT * EXCLUDE state_id FROM {STRIKES} WHERE state_id IS NULL),
distances AS (
    SELECT *, if(holds, 0, ring_distance) AS distance, min(distance) OVER (PARTITION BY x, y) AS least_distance
    FROM {state_candidates_sql("open_strikes")}
)
SELECT event_id, strike_time, x, y, state_id, if(least_distance < 1e-9, 0, least_distance) AS distance_deg
FROM open_strikes JOIN (
    SELECT x, y, least_distance, min(state_id) AS state_id
    FROM distances WHERE distance <= least_distance + 1e-9 GROUP BY ALL
) USING (x, y)
"""

MATCH_COVERAGE = f"""
SELECT count(*) AS total_strikes, count(inside_id) AS inside_count, count(near_id) - count(inside_id) AS near_count,
    count(near_id) AS matched_count, count(*) - count(near_id) AS unmatched_count,
    count(near_id) / nullif(count(*), 0) AS matched_share
FROM {_MATCHED_STRIKES}
"""

ASSIGNMENT_AUDIT = f"""
WITH verdicts AS (
    SELECT state_id, CASE WHEN NOT located THEN 'no_point' WHEN list_contains(fitting, state_id) THEN 'confirmed'
        WHEN fitting IS NOT NULL THEN 'elsewhere' ELSE 'nowhere' END AS verdict
    FROM {STRIKES} LEFT JOIN (SELECT x, y, list(state_id) AS fitting FROM {state_candidates_sql(STRIKES)} GROUP BY ALL) USING (x, y)
)
SELECT state_id, state_name, count(verdict) AS total_strikes, count(*) FILTER (verdict = 'no_point') AS no_point,
    count(*) FILTER (verdict = 'confirmed') AS confirmed, count(*) FILTER (verdict = 'elsewhere') AS elsewhere,
    count(*) FILTER (verdict = 'nowhere') AS nowhere
FROM states LEFT JOIN verdicts USING (state_id) GROUP BY state_id, state_name
"""

CONTESTED_STRIKES = f"""
WITH claims AS MATERIALIZED {state_candidates_sql(STRIKES)}
SELECT a.state_id AS low_state_id, b.state_id AS high_state_id, count(*) AS reached_by_both,
    count(*) FILTER (a.holds AND b.holds) AS held_by_both
FROM (SELECT x, y FROM {STRIKES}) JOIN claims a USING (x, y) JOIN claims b USING (x, y)
WHERE a.state_id < b.state_id GROUP BY ALL
"""

BOUNDARY_CHANGE_IMPACT = f"""
WITH edition AS (SELECT feature_no AS state_id, state_code, geom FROM {VALIDATED_FEATURES} WHERE status = 'loaded')
SELECT o.state_id AS old_state_id, n.state_id AS new_feature_no, o.state_code AS old_code, n.state_code AS new_code,
    o.state_code IS DISTINCT FROM n.state_code AS moved, count(*) AS total_strikes
FROM {_MATCHED_STRIKES} was LEFT JOIN {state_matches_sql(STRIKES, "edition")} will USING (x, y)
LEFT JOIN states o ON o.state_id = was.inside_id
LEFT JOIN edition n ON n.state_id = will.inside_id
GROUP BY ALL
"""

NEAREST_STATE_DISTANCE = f"""
WITH missed AS MATERIALIZED (
    SELECT event_id, strike_time, x, y FROM {_MATCHED_STRIKES} WHERE located AND near_id IS NULL
), distances AS (
    SELECT x, y, state_id, min({EDGE_DISTANCE}) AS distance, min(distance) OVER (PARTITION BY x, y) AS distance_deg
    FROM (SELECT DISTINCT x, y FROM missed), {edges("states")} GROUP BY x, y, state_id
)
SELECT event_id, strike_time, x, y, nearest_state_id, distance_deg
FROM missed LEFT JOIN (
    SELECT x, y, distance_deg, min(state_id) AS nearest_state_id
    FROM distances WHERE distance <= distance_deg + 1e-9 GROUP BY ALL
) USING (x, y)
"""

STATE_STRIKE_DENSITY = """
WITH rings AS (
    SELECT state_id, unnest(polygon) AS r, generate_subscripts(polygon, 1) AS ring_no
    FROM (SELECT state_id, unnest(geom) AS polygon FROM states)
), areas AS (
    SELECT state_id, sum(if(ring_no = 1, 0.5, -0.5)
        * abs(list_sum([(r[i + 1].x - r[i].x) * (r[i + 1].y + r[i].y) FOR i IN range(1, len(r))]))) AS area_sq_deg
    FROM rings GROUP BY state_id
)
SELECT state_id, state_name, area_sq_deg, count(event_id) AS total_strikes,
    count(*) FILTER (flash_type = 'CG') AS cg_count, cg_count / nullif(area_sq_deg, 0) AS cg_per_sq_deg
FROM states LEFT JOIN areas USING (state_id) LEFT JOIN strikes USING (state_id)
GROUP BY state_id, state_name, area_sq_deg
"""

NEAR_POINT = f"""
SELECT event_id, strike_time, x, y, radiance, sqrt((x - 88) * (x - 88) + (y - 24) * (y - 24)) AS distance_deg
FROM {STRIKES} WHERE located AND distance_deg <= 0.5
"""

SITE_EXPOSURE = f"""
SELECT site_id, count(event_id) AS total_strikes, count(*) FILTER (flash_type = 'CG') AS cg_count,
    count(DISTINCT strike_date) AS strike_days, max(radiance) AS max_radiance, min(distance_deg) AS min_distance_deg,
    max(strike_time) AS last_time
FROM watch_sites
LEFT JOIN (SELECT * FROM {SITE_DISTANCES} WHERE isfinite(radius_deg) AND distance_deg <= radius_deg) USING (site_id)
GROUP BY site_id
"""

SITE_NEAREST_STRIKES = f"""
SELECT site_id, generate_subscripts(nearest, 1)::INT AS closeness, unnest(nearest).event_id AS event_id,
    unnest(nearest).strike_time AS strike_time, unnest(nearest).distance_deg AS distance_deg
FROM (
    SELECT site_id, min(struct_pack(distance_deg, event_id, strike_time), 5) AS nearest
    FROM {SITE_DISTANCES} WHERE flash_type = 'CG' GROUP BY site_id
)
"""
