"""DuckDB SQL equivalents of the queries in :mod:`boltgrid.queries.feed`."""

from boltgrid.queries.common_sql import (
    STRIKES,
    validated_rows_sql,
    inserted,
    typed_strikes_sql,
)

_REQUIRED = "['event_id', 'latitude', 'longitude', 'timestamp', 'radiance', 'flash_type', 'quality_flag']"

_SPLIT_LINES = r"""(
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN line_text = '' THEN [] ELSE [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] END AS fields
    FROM csv_lines
)"""

CSV_HEADER_CHECK = f"""
WITH files AS (
    SELECT file_name, arg_min(fields, line_id) AS header,
        count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines
    FROM {_SPLIT_LINES} GROUP BY file_name
)
SELECT file_name, list_has_all(header, {_REQUIRED}) AS accepted,
    coalesce(array_to_string([name FOR name IN {_REQUIRED} IF NOT list_contains(header, name)], ','), '')
        AS missing_columns,
    len([name FOR name IN header IF NOT list_contains({_REQUIRED}, name)])::INT AS extra_columns, data_lines
FROM files
"""


def _field_sql(name: str) -> str:
    return f"coalesce(r.fields[len(h.fields) + 1 - list_position(list_reverse(h.fields), '{name}')], '')"


CSV_SCAN = f"""
WITH lines AS {_SPLIT_LINES}
SELECT r.line_id, file_name, {_field_sql("event_id")} AS event_id, {_field_sql("latitude")} AS latitude,
    {_field_sql("longitude")} AS longitude, {_field_sql("timestamp")} AS strike_time, {_field_sql("radiance")} AS radiance,
    {_field_sql("flash_type")} AS flash_type, {_field_sql("quality_flag")} AS quality_flag,
    if(list_contains(h.fields, 'remark'), {_field_sql("remark")}, NULL) AS remark
FROM lines r JOIN lines h USING (file_name)
WHERE h.is_header AND list_has_all(h.fields, {_REQUIRED}) AND NOT r.is_header AND r.line_text <> ''
"""

FEED_PARSED_FIELDS = f"""
SELECT row_id, id AS event_id, lat AS latitude, lon AS longitude, moment AS strike_time, rad AS radiance,
    kind AS flash_type, flag AS quality_flag
FROM {validated_rows_sql("strike_feed")}
"""

FEED_VALID_ROWS = f"""
SELECT row_id, event_id, latitude, longitude, strike_time, radiance, flash_type, intensity_category, quality_flag, x, y
FROM {typed_strikes_sql("strike_feed")}
"""

FEED_REJECTED_ROWS = f"""
SELECT row_id, coalesce(event_id, '') AS event_id, coalesce(latitude, '') AS latitude,
    coalesce(longitude, '') AS longitude, coalesce(strike_time, '') AS strike_time, coalesce(radiance, '') AS radiance,
    coalesce(flash_type, '') AS flash_type, coalesce(quality_flag, '') AS quality_flag, coalesce(remark, '') AS remark,
    array_to_string(messages, '; ') AS errors
FROM {validated_rows_sql("strike_feed")} WHERE len(messages) > 0
"""

FEED_KNOWN_IDS = f"""
SELECT event_id, count(*) AS feed_rows, min(row_id) AS first_row_id, any_value(stored_rows) AS stored_rows,
    count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM strikes s
        WHERE s.event_id = v.event_id AND s.latitude = v.latitude AND s.longitude = v.longitude
            AND s.strike_time = v.strike_time AND s.radiance = v.radiance AND s.flash_type = v.flash_type
            AND s.quality_flag = v.quality_flag
    )) AS differing_rows
FROM {typed_strikes_sql("strike_feed")} v
JOIN (SELECT event_id, count(*) AS stored_rows FROM strikes GROUP BY event_id) USING (event_id)
GROUP BY event_id
"""

REJECT_REASON_COUNTS = f"""
WITH findings AS (
    SELECT file_name, row_id, file_rows, unnest(messages) AS message
    FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS file_rows FROM {validated_rows_sql("strike_feed")})
)
SELECT file_name,
    CASE WHEN message = 'invalid lat/lon' THEN 'bad_position'
        WHEN message LIKE 'latitude%' THEN 'latitude_range'
        WHEN message LIKE 'longitude%' THEN 'longitude_range'
        WHEN message LIKE 'radiance%' THEN 'negative_radiance'
        ELSE 'bad_' || regexp_extract(message, '^invalid ([a-z_]+)', 1) END AS reason,
    count(*) AS failed_rows, min(row_id) AS first_row_id, count(*) / any_value(file_rows) AS file_share
FROM findings GROUP BY ALL
"""

_STORED_COLUMNS = "event_id, latitude, longitude, strike_time, radiance, flash_type, intensity_category, quality_flag"

INGEST_FEED = f"""
SELECT {_STORED_COLUMNS}, x, y, state_id, strike_year FROM {STRIKES}
UNION ALL
SELECT {_STORED_COLUMNS}, x, y, NULL, strike_year FROM {inserted("strike_feed")}
"""

INGEST_RESUME = f"""
SELECT row_id,
    CASE WHEN v.event_id IS NULL THEN 'rejected'
        WHEN copies IS NOT NULL OR row_id > min(row_id) OVER (PARTITION BY v.event_id) THEN 'duplicate'
        ELSE 'inserted' END AS outcome,
    v.event_id, if(v.event_id IS NULL, NULL, coalesce(copies, 1)) AS stored_copies,
    (v.event_id IS NULL)::BIGINT AS reject_copies
FROM (SELECT row_id FROM strike_feed) LEFT JOIN {typed_strikes_sql("strike_feed")} v USING (row_id)
LEFT JOIN (SELECT event_id, count(*) AS copies FROM strikes GROUP BY event_id) s ON s.event_id = v.event_id
"""

REPLAY_SWAPPED_COORDINATES = f"""
WITH as_sent AS {typed_strikes_sql("strike_feed")},
repaired AS (
    SELECT * FROM {typed_strikes_sql("(SELECT * REPLACE (longitude AS latitude, latitude AS longitude) FROM strike_feed)")}
    WHERE row_id NOT IN (SELECT row_id FROM as_sent)
)
SELECT row_id, event_id, latitude, longitude, strike_time, radiance, flash_type,
    if(event_id IN (SELECT event_id FROM strikes UNION SELECT event_id FROM as_sent)
        OR row_id > min(row_id) OVER (PARTITION BY event_id), 'duplicate', 'inserted') AS outcome
FROM repaired
"""
