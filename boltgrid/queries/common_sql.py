"""Shared DuckDB SQL fragments. Table expressions are parenthesised for use as subqueries."""

# Strikes with flattened coordinates, intensity category and UTC date parts.
STRIKES = """(
    SELECT *, geom.x AS x, geom.y AS y,
        coalesce(isfinite(geom.x) AND isfinite(geom.y), false) AS located,
        CASE WHEN radiance < 50 THEN 'Low' WHEN radiance < 150 THEN 'Medium' ELSE 'High' END AS intensity_category,
        make_timestamp(epoch_us(strike_time)) AS utc_time,
        utc_time + INTERVAL 330 MINUTE AS local_time,
        utc_time::DATE AS strike_date,
        year(utc_time)::INT AS strike_year
    FROM strikes
)"""

NAMED_STRIKES = f"""(
    SELECT s.*, coalesce(state_name, 'Ocean/Unknown') AS state_name, region
    FROM {STRIKES} s LEFT JOIN states USING (state_id)
)"""

# Aggregate expressions for the daily summary.
DAILY_MEASURES = """
    count(*) AS total_strikes, avg(radiance) AS avg_radiance, max(radiance) AS max_radiance,
    count(*) FILTER (intensity_category = 'Low') AS low_count,
    count(*) FILTER (intensity_category = 'Medium') AS medium_count,
    count(*) FILTER (intensity_category = 'High') AS high_count,
    count(*) FILTER (flash_type = 'CG') AS cg_count,
    count(*) FILTER (flash_type = 'IC') AS ic_count,
    count(*) FILTER (flash_type = 'CC') AS cc_count
"""

# Pairwise distances between all strikes and sites with finite coordinates.
SITE_DISTANCES = f"""(
    SELECT s.*, site_id, radius_deg, sqrt((s.x - w.x) * (s.x - w.x) + (s.y - w.y) * (s.y - w.y)) AS distance_deg
    FROM {STRIKES} s, watch_sites w
    WHERE located AND isfinite(w.x) AND isfinite(w.y)
)"""

_SPACE = r"[\t-\r\x{85}\pZ]+"
_NUMBER = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
_TIME = (
    r"(?s)^(\d{4}-\d\d-\d\d)(?:.(\d\d)(?::(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?)?"
    r"(?:Z|([+-])(\d\d):(\d\d)(?::(\d\d))?)?)?$"
)


def validated_rows_sql(raw_table: str) -> str:
    """Build SQL that adds parsed fields (id, lat, lon, moment, rad, kind, flag) and validation errors to raw rows."""

    def trim_sql(column: str) -> str:
        return f"regexp_replace(coalesce({column}, ''), '^{_SPACE}|{_SPACE}$', '', 'g')"

    def try_cast_sql(column: str, pattern: str, data_type: str) -> str:
        trimmed = trim_sql(column)
        return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {data_type}) END"

    return f"""(
    WITH split AS (
        SELECT *, regexp_extract(strike_time, '{_TIME}', ['day', 'h', 'm', 's', 'f', 'sign', 'oh', 'om', 'os']) AS t
        FROM {raw_table}
    ), numbers AS (
        SELECT *, [('0' || part)::BIGINT FOR part IN [t.h, t.m, t.s, t.oh, t.om, t.os, rpad(t.f, 6, '0')]] AS n
        FROM split
    ), parsed AS (
        SELECT * EXCLUDE (t, n),
            {try_cast_sql("event_id", "[+-]?[0-9]+", "BIGINT")} AS id,
            {try_cast_sql("latitude", _NUMBER, "DOUBLE")} AS lat,
            {try_cast_sql("longitude", _NUMBER, "DOUBLE")} AS lon,
            {try_cast_sql("radiance", _NUMBER, "DOUBLE")} AS rad,
            upper(replace({trim_sql("flash_type")}, 'ß', 'SS')) AS kind,
            {trim_sql("quality_flag")} AS flag,
            CASE WHEN t.day >= '0001' AND greatest(n[1], n[4]) < 24 AND greatest(n[2], n[3], n[5], n[6]) < 60
                THEN make_timestamptz(epoch_us(TRY_CAST(t.day AS DATE)) + n[7] + 1000000 * (
                    n[1] * 3600 + n[2] * 60 + n[3] - if(t.sign = '-', -1, 1) * (n[4] * 3600 + n[5] * 60 + n[6])))
            END AS moment
        FROM numbers
    )
    SELECT *, list_filter(
        CASE WHEN lat IS NULL OR lon IS NULL THEN ['invalid lat/lon'] ELSE [
            if(lat BETWEEN 6.5 AND 35.5, NULL,
                'latitude ' || if(isnan(lat), 'nan', lat::TEXT) || ' outside India bounds'),
            if(lon BETWEEN 68 AND 97.5, NULL,
                'longitude ' || if(isnan(lon), 'nan', lon::TEXT) || ' outside India bounds')
        ] || CASE
            WHEN id IS NULL THEN ['invalid event_id']
            WHEN rad IS NULL OR (rad >= 0 AND TRY_CAST(rad::TEXT AS DECIMAL(10, 4)) IS NULL) THEN ['invalid radiance']
            ELSE [
                if(rad < 0, 'radiance cannot be negative', NULL),
                if(kind IN ('CG', 'IC', 'CC'), NULL, 'invalid flash_type: ' || kind),
                if(flag IN ('0', '1', '2'), NULL, 'invalid quality_flag: ' || flag),
                if(moment IS NULL, 'invalid timestamp format', NULL)
            ] END
        END, lambda message: message IS NOT NULL) AS messages
    FROM parsed
)"""


def typed_strikes_sql(raw_table: str) -> str:
    """Build SQL that casts valid raw rows to the strike schema. The input must have row_id and file_name columns."""
    return f"""(
    SELECT *,
        CASE WHEN radiance < 50 THEN 'Low' WHEN radiance < 150 THEN 'Medium' ELSE 'High' END AS intensity_category,
        make_timestamp(epoch_us(strike_time))::DATE AS strike_date, year(strike_date)::INT AS strike_year
    FROM (
        SELECT row_id, file_name, id AS event_id, lat::TEXT::DECIMAL(9, 6) AS latitude,
            lon::TEXT::DECIMAL(9, 6) AS longitude, moment AS strike_time, rad::TEXT::DECIMAL(10, 4) AS radiance,
            kind AS flash_type, flag::SMALLINT AS quality_flag, lon AS x, lat AS y
        FROM {validated_rows_sql(raw_table)} WHERE len(messages) = 0
    )
)"""


def inserted(raw_table: str) -> str:
    """Build SQL for the strikes that ingestion inserts: the first valid row for each event ID not already stored."""
    return f"""(
    SELECT * FROM {typed_strikes_sql(raw_table)} WHERE event_id NOT IN (SELECT event_id FROM strikes)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id)
)"""


def edges(boundaries_table: str) -> str:
    """Build SQL that explodes polygons into one row per edge. The input must have state_id and geom columns."""
    return f"""(
    WITH polygons AS (SELECT state_id, unnest(geom) AS rings, generate_subscripts(geom, 1) AS polygon FROM {boundaries_table}),
    rings AS (SELECT state_id, polygon, unnest(rings) AS ring FROM polygons),
    ends AS (SELECT state_id, polygon, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
    SELECT state_id, polygon, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, x2 - x1 AS dx, y2 - y1 AS dy FROM ends
)"""


_EDGE_PROJECTION = "if(dx = 0 AND dy = 0, 0, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))))"
EDGE_DISTANCE = f"sqrt(pow(x - x1 - {_EDGE_PROJECTION} * dx, 2) + pow(y - y1 - {_EDGE_PROJECTION} * dy, 2))"


def state_candidates_sql(points_table: str, boundaries_table: str = "states") -> str:
    """Build SQL pairing each distinct point with states that contain it (ray casting) or are within 0.05 degrees."""
    return f"""(
    WITH tests AS (
        SELECT x, y, state_id, polygon, dx * (y - y1) - dy * (x - x1) AS side,
            (y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1) AS crosses,
            side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND y BETWEEN least(y1, y2) AND greatest(y1, y2) AS touches,
            {EDGE_DISTANCE} AS distance
        FROM (SELECT DISTINCT x, y FROM {points_table} WHERE isfinite(x) AND isfinite(y))
        JOIN {edges(boundaries_table)} ON y BETWEEN least(y1, y2) - 0.06 AND greatest(y1, y2) + 0.06
    ), polygons AS (
        SELECT x, y, state_id, count(*) FILTER (crosses) % 2 = 1 AND NOT bool_or(touches) AS inside,
            min(distance) AS distance
        FROM tests GROUP BY x, y, state_id, polygon
    )
    SELECT x, y, state_id, bool_or(inside) AS holds, min(distance) AS ring_distance
    FROM polygons GROUP BY x, y, state_id HAVING holds OR ring_distance <= 0.05
)"""


def state_matches_sql(points_table: str, boundaries_table: str = "states") -> str:
    """Build SQL for the lowest containing state ID and the nearest state ID of each distinct point with candidates."""
    return f"""(
    SELECT x, y, min(state_id) FILTER (holds) AS inside_id,
        min(state_id) FILTER (ring_distance <= least_distance + 1e-9) AS near_id
    FROM (SELECT *, min(ring_distance) OVER (PARTITION BY x, y) AS least_distance FROM {state_candidates_sql(points_table, boundaries_table)})
    GROUP BY x, y
)"""


# Incoming boundary features with their validation status. Valid features also get a geometry and sequential ID.
VALIDATED_FEATURES = """(
    WITH parsed AS (
        SELECT *, TRY_CAST(CASE WHEN json_valid(geojson) THEN CASE
            WHEN contains((geojson -> 'coordinates')::TEXT, '"') THEN NULL
            WHEN (geojson ->> 'type') = 'Polygon' THEN json_array(geojson -> 'coordinates')
            WHEN (geojson ->> 'type') = 'MultiPolygon' THEN geojson -> 'coordinates'
        END END AS DOUBLE[][][][]) AS parts
        FROM boundary_features
    ), judged AS (
        SELECT *, CASE WHEN state_name IS NULL THEN 'no_name'
            WHEN geojson IS NULL OR (
                list_min([coalesce(len(rings), 0) FOR rings IN parts]) > 0
                AND list_bool_and([coalesce(len(r) >= 4 AND r[1][:2] = r[-1][:2], false) FOR r IN flatten(parts)])
                AND list_bool_and([coalesce(list_count(p) = len(p) AND len(p) >= 2, false)
                    FOR p IN flatten(flatten(parts))])
            ) THEN 'loaded' ELSE 'bad_geometry' END AS status
        FROM parsed
    )
    SELECT feature_no, status, state_name, state_code, region,
        if(status = 'loaded', count(*) FILTER (status = 'loaded') OVER (ORDER BY feature_no), NULL) AS state_id,
        CASE WHEN status = 'loaded' THEN [[[{'x': p[1], 'y': p[2]} FOR p IN r] FOR r IN rings] FOR rings IN parts]
        END AS geom
    FROM judged
)"""

# All states after upserting the incoming boundary features on state_code.
MERGED_STATES = f"""(
    WITH winners AS (
        SELECT * FROM {VALIDATED_FEATURES} WHERE status = 'loaded' AND state_code IS NOT NULL
        QUALIFY feature_no = max(feature_no) OVER (PARTITION BY state_code)
    ), stored AS (
        SELECT * REPLACE (CASE WHEN len(flatten(flatten(geom))) > 0 THEN geom END AS geom) FROM states
    )
    SELECT state_id, state_name, state_code, region, geom, NULL::BIGINT AS feature_no, 'kept' AS action
    FROM stored ANTI JOIN winners USING (state_code)
    UNION ALL
    SELECT s.state_id, w.state_name, state_code, w.region, w.geom, feature_no,
        if(s.state_name = w.state_name AND s.region IS NOT DISTINCT FROM w.region
            AND s.geom IS NOT DISTINCT FROM w.geom, 'unchanged', 'updated')
    FROM stored s JOIN winners w USING (state_code)
    UNION ALL
    SELECT (SELECT coalesce(max(state_id), 0) FROM stored) + row_number() OVER (ORDER BY feature_no),
        state_name, state_code, region, geom, feature_no, 'inserted'
    FROM winners ANTI JOIN stored USING (state_code)
)"""

# Daily summary over existing and newly ingested strikes, with the count of new strikes in each group.
SUMMARY_WITH_FEED = f"""(
    WITH fresh AS MATERIALIZED {inserted("strike_feed")},
    every_strike AS (
        SELECT strike_date, state_id, radiance, flash_type, intensity_category, false AS is_new FROM {STRIKES}
        UNION ALL
        SELECT strike_date, coalesce(inside_id, near_id), radiance, flash_type, intensity_category, true
        FROM fresh LEFT JOIN {state_matches_sql("fresh")} USING (x, y)
    )
    SELECT strike_date, coalesce(state_name, 'Ocean/Unknown') AS state_name, region, {DAILY_MEASURES},
        count(*) FILTER (is_new) AS added_strikes
    FROM every_strike LEFT JOIN states USING (state_id) GROUP BY ALL
)"""
