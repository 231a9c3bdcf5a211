"""DuckDB reference SQL for :mod:`boltgrid.queries.upkeep`."""

from boltgrid.queries.common_sql import (
    VALIDATED_FEATURES,
    MERGED_STATES,
    STRIKES,
    inserted,
    state_matches_sql,
    typed_strikes_sql,
)
from boltgrid.queries.tables_sql import BULK_LOAD_STRIKES, DEDUPE_STORED_STRIKES

_VALUE_COLUMNS = (
    "latitude",
    "longitude",
    "strike_time",
    "radiance",
    "flash_type",
    "intensity_category",
    "quality_flag",
)

# Union of the stored strikes and the rows inserted from the feed.
_AFTER_INGEST = f"""(
    SELECT event_id, strike_time, strike_year, x, y, radiance, intensity_category, state_id, false AS is_new
    FROM {STRIKES}
    UNION ALL
    SELECT event_id, strike_time, strike_year, x, y, radiance, intensity_category, NULL, true
    FROM {inserted("strike_feed")}
)"""

APPLY_FEED_CORRECTIONS = f"""
WITH latest AS MATERIALIZED (
    SELECT * FROM {typed_strikes_sql("strike_feed")} WHERE event_id IN (SELECT event_id FROM strikes)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY event_id)
), compared AS (
    SELECT event_id, {", ".join(f"coalesce(c.{name}, s.{name}) AS {name}" for name in _VALUE_COLUMNS)},
        coalesce(c.latitude <> s.latitude OR c.longitude <> s.longitude, false) AS moved,
        if(moved, c.x, s.x) AS x, if(moved, c.y, s.y) AS y,
        if(moved, coalesce(inside_id, near_id), s.state_id) AS state_id,
        coalesce(c.strike_year, s.strike_year) AS strike_year,
        row_id IS NOT NULL AND ({" OR ".join(f"c.{name} IS DISTINCT FROM s.{name}" for name in _VALUE_COLUMNS)}) AS revised
    FROM {STRIKES} s LEFT JOIN (SELECT * FROM latest LEFT JOIN {state_matches_sql("latest")} USING (x, y)) c USING (event_id)
)
SELECT * EXCLUDE (moved) FROM compared
"""

ARCHIVE_OLD_YEARS = f"""
SELECT stage, strike_year, count(*) FILTER (NOT archived) AS live_rows, count(*) FILTER (archived) AS archived_rows,
    (sum(radiance) FILTER (archived))::DECIMAL(20, 4) AS archived_radiance,
    live_rows AS master_rows, live_rows AS summary_strikes
FROM (
    SELECT *, strike_year < 2023 AND (stage = 3 OR NOT is_new) AS archived
    FROM {_AFTER_INGEST}, unnest([1, 2, 3]) AS stages(stage) WHERE stage > 1 OR NOT is_new
)
GROUP BY stage, strike_year
"""

GATED_REFRESH = f"""
WITH stages AS (SELECT unnest([1, 2, 3, 4]) AS stage), held AS (
    SELECT 1 AS stage, event_id, strike_time, state_id FROM strikes
    UNION ALL SELECT stage, event_id, strike_time, state_id FROM ({DEDUPE_STORED_STRIKES}), stages WHERE stage > 1
    UNION ALL SELECT 4, event_id, strike_time, state_id FROM ({BULK_LOAD_STRIKES})
), named AS (
    SELECT stage, state_id, region,
        state_name || if(stage > 2 AND count(*) OVER (PARTITION BY stage, state_name) > 1, ' ' || state_id, '') AS name
    FROM states, stages
), keyed AS (
    SELECT stage, 'master' AS table_name, event_id::TEXT AS key, 1 AS strikes FROM held
    UNION ALL
    SELECT stage, 'daily_summary',
        make_timestamp(epoch_us(strike_time))::DATE || '|' || coalesce(name, 'Ocean/Unknown') AS key, count(*)
    FROM held LEFT JOIN named USING (stage, state_id) GROUP BY stage, key, region
), audited AS (
    SELECT stage, table_name, count(*) FILTER (copies > 1) AS broken_keys,
        coalesce(sum(copies), 0)::BIGINT AS rows_then, coalesce(sum(strikes), 0)::BIGINT AS strikes_then,
        sum(count(*) FILTER (copies > 1)) OVER (PARTITION BY stage) = 0 AS published
    FROM (SELECT stage, unnest(['master', 'daily_summary']) AS table_name FROM stages)
    LEFT JOIN (SELECT stage, table_name, key, count(*) AS copies, sum(strikes) AS strikes FROM keyed GROUP BY ALL)
        USING (stage, table_name)
    GROUP BY stage, table_name
)
SELECT stage, table_name, broken_keys, published,
    coalesce(arg_max(rows_then, stage) FILTER (published) OVER so_far, 0) AS row_count,
    coalesce(arg_max(strikes_then, stage) FILTER (published) OVER so_far, 0) AS total_strikes
FROM audited WINDOW so_far AS (PARTITION BY table_name ORDER BY stage)
"""

GUARD_STATE_RELOAD = f"""
WITH compared AS (
    SELECT state_id, o.state_name AS old_name, n.state_name AS new_name,
        CASE WHEN old_name IS NULL THEN if(new_name IS NULL, 'orphan', 'added') WHEN new_name IS NULL THEN 'dropped'
            WHEN o.state_code = n.state_code OR (coalesce(o.state_code, n.state_code) IS NULL AND old_name = new_name)
            THEN 'same' ELSE 'reused' END AS change,
        coalesce(used, 0) AS total_strikes, total_strikes > 0 AND change <> 'same' AS blocks
    FROM states o FULL JOIN (SELECT * FROM {VALIDATED_FEATURES} WHERE status = 'loaded') n USING (state_id)
    FULL JOIN (SELECT state_id, count(*) AS used FROM strikes WHERE state_id IS NOT NULL GROUP BY ALL) USING (state_id)
)
SELECT *, if(applied, new_name, old_name) AS stored_name
FROM (SELECT *, NOT bool_or(blocks) OVER () AS applied FROM compared)
"""

MAINTAIN_LOCATION_LAYOUT = f"""
WITH seen AS MATERIALIZED (SELECT * FROM {_AFTER_INGEST} WHERE x BETWEEN 87.5 AND 88.5 AND y BETWEEN 23.5 AND 24.5)
SELECT stage, event_id, strike_time, x, y, radiance, coalesce(state_id, if(stage = 3, inside_id, NULL)) AS state_id
FROM seen LEFT JOIN {state_matches_sql("seen")} USING (x, y), unnest([1, 2, 3]) AS stages(stage) WHERE stage > 1 OR NOT is_new
"""

REASSIGN_CHANGED_STATES = f"""
WITH merged AS MATERIALIZED {MERGED_STATES}, compared AS (
    SELECT s.*, coalesce(n.inside_id, n.near_id) AS new_match,
        new_match IS DISTINCT FROM coalesce(o.inside_id, o.near_id) AS reassigned
    FROM {STRIKES} s LEFT JOIN {state_matches_sql(STRIKES)} o USING (x, y) LEFT JOIN {state_matches_sql(STRIKES, "merged")} n USING (x, y)
)
SELECT event_id, strike_time, x, y, state_id AS old_state_id,
    if(reassigned, new_match, state_id) AS state_id, reassigned
FROM compared
"""

_STRIKE_AGGREGATES = "count(*) AS total_strikes, avg(radiance) AS avg_radiance, max(radiance) AS max_radiance"

SERVE_STORE_REPORTS = f"""
WITH stored AS MATERIALIZED {_AFTER_INGEST}, named AS MATERIALIZED (
    SELECT s.*, coalesce(state_name, 'Ocean/Unknown') AS name
    FROM (
        SELECT make_timestamp(epoch_us(strike_time)) AS utc_time, radiance, intensity_category,
            coalesce(state_id, inside_id, near_id) AS state_id
        FROM stored LEFT JOIN {state_matches_sql("stored")} USING (x, y)
    ) s LEFT JOIN states USING (state_id)
)
SELECT 'state_ranking' AS report, name AS state_name, {_STRIKE_AGGREGATES},
    (rank() OVER (ORDER BY count(*) DESC))::INT AS strike_rank
FROM named WHERE utc_time BETWEEN '2023-01-01' AND '2023-12-31' GROUP BY name
UNION ALL SELECT 'range_stats', NULL, {_STRIKE_AGGREGATES}, NULL FROM named WHERE utc_time BETWEEN '2023-01-01' AND '2023-12-31'
UNION ALL SELECT 'assigned_stats', NULL, {_STRIKE_AGGREGATES}, NULL
FROM named WHERE state_id IS NOT NULL AND utc_time BETWEEN '2022-01-01' AND '2022-06-30'
UNION ALL SELECT 'high_intensity_stats', NULL, {_STRIKE_AGGREGATES}, NULL
FROM named WHERE intensity_category = 'High' AND utc_time BETWEEN '2021-01-01' AND '2025-12-31'
UNION ALL SELECT 'map_points', name, {_STRIKE_AGGREGATES}, NULL
FROM named WHERE name IN ('Quorvath', 'Lumbreth', 'Ocean/Unknown') AND utc_time BETWEEN '2023-06-01' AND '2023-09-30'
GROUP BY name
"""
