"""DuckDB reference SQL for the final results of :mod:`boltgrid.queries.streams`, computed in a single batch."""

from boltgrid.queries.common_sql import (
    NAMED_STRIKES,
    SITE_DISTANCES,
    SUMMARY_WITH_FEED,
    inserted,
    typed_strikes_sql,
)

STREAM_INGEST = f"""
SELECT event_id, row_id, latitude, longitude, strike_time, radiance, flash_type, intensity_category, quality_flag,
    x, y, strike_year
FROM {inserted("strike_feed")}
"""

STREAM_DAILY_SUMMARY = f"SELECT * EXCLUDE added_strikes FROM {SUMMARY_WITH_FEED}"

STREAM_FEED_HEALTH = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS total,
    count(*) - count(event_id) AS rejected, rejected / total AS reject_share,
    count(*) FILTER (epoch_us(received_at) - epoch_us(strike_time) > 30 * 86400000000) AS late,
    count(*) FILTER (strike_time > received_at) AS ahead, min(strike_time) AS oldest_time
FROM (SELECT row_id, received_at FROM strike_feed) LEFT JOIN {typed_strikes_sql("strike_feed")} USING (row_id)
GROUP BY received_date
"""

STREAM_STATE_WINDOWS = f"""
WITH placed AS (
    SELECT *, epoch_us(time_bucket(INTERVAL 15 MINUTE, utc_time)) - 900000000 * unnest(range(4)) AS opening
    FROM {NAMED_STRIKES}
)
SELECT make_timestamptz(opening) AS window_start, make_timestamptz(opening + 3600000000) AS window_end, state_name,
    count(*) AS total_strikes, count(*) FILTER (intensity_category = 'High') AS high_count,
    max(radiance) AS max_radiance
FROM placed GROUP BY ALL
"""

STREAM_SITE_ALERTS = f"""
WITH near AS (
    SELECT site_id, epoch_us(strike_time) AS moment, distance_deg,
        moment - lag(moment) OVER (PARTITION BY site_id ORDER BY moment) > 1800000000 AS after_quiet
    FROM {SITE_DISTANCES} WHERE isfinite(radius_deg) AND distance_deg <= radius_deg
)
SELECT site_id, make_timestamptz(min(moment)) AS alert_start, make_timestamptz(max(moment) + 1800000000) AS all_clear,
    count(*) AS total_strikes, min(distance_deg) AS min_distance_deg
FROM (SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY site_id ORDER BY moment) AS alert FROM near)
GROUP BY site_id, alert
"""

STREAM_LIVE_MAP = """
SELECT floor(4 * longitude)::INT AS cell_x, floor(4 * latitude)::INT AS cell_y, count(*) OVER cell AS total_strikes,
    strike_time AS last_time, event_id AS last_event_id, radiance AS last_radiance
FROM strikes
WINDOW cell AS (PARTITION BY cell_x, cell_y)
QUALIFY row_number() OVER (cell ORDER BY strike_time DESC, event_id DESC, radiance DESC NULLS LAST) = 1
"""
