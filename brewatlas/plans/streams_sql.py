"""DuckDB SQL queries that compute the expected final output of the streaming jobs."""

from brewatlas.plans.shared_sql import (
    GAZETTEER_CTES,
    MAP_CTES,
    MESSAGE_CTES,
    UPDATE_CTES,
    count_log_sql,
)

_MARKER_CTES = """
marker AS (
    SELECT city_id, count, lat, lon, if(max(count) OVER () = 1, 0, ln(count) / ln(max(count) OVER ())) AS scale,
           7 + 6 * scale AS radius, name || ': ' || count AS label
    FROM latest JOIN lookup USING (city_id) WHERE count > 0)"""

STREAM_CITY_COUNT_UPDATES = f"""
WITH {MESSAGE_CTES}
SELECT *, city_id::VARCHAR AS msg_key, '{{"city_id":' || city_id || ',"count":' || count || '}}' AS payload
FROM ({count_log_sql("accepted", "received_ms")})
"""

STREAM_COUNTER_RESTART = f"""
WITH {MESSAGE_CTES}
SELECT city_id, count(*) FILTER (delta = 1) AS rises, count(*) FILTER (delta = -1) AS falls, max(count) AS peak,
       sum(count)::BIGINT AS count_sum, max(at_ms) AS last_ms
FROM ({count_log_sql("accepted", "received_ms")}) GROUP BY city_id
"""

STREAM_LIVE_MAP = f"""
WITH {GAZETTEER_CTES}, {UPDATE_CTES},
latest AS (SELECT city_id, arg_max(count, log_offset) AS count FROM valid_update GROUP BY city_id), {_MARKER_CTES}
SELECT * FROM marker
"""

STREAM_ENRICHED_UPDATES = f"""
WITH {GAZETTEER_CTES}, {UPDATE_CTES}
SELECT log_offset, city_id, count, feature_no, name, '{{"count":' || count || ',"feature":' || feature || '}}' AS event
FROM valid_update JOIN lookup USING (city_id)
"""

STREAM_CHECKINS_TO_MAP = f"""
WITH {GAZETTEER_CTES}, {MESSAGE_CTES},
latest AS (
    SELECT city_id, count(*) AS count FROM accepted
    WHERE received_ms > (SELECT max(epoch_ms(received_at)) - 20000 FROM checkin_messages) GROUP BY city_id), {_MARKER_CTES}
SELECT city_id, count, radius, label FROM marker
"""

STREAM_STYLE_FILTER = f"""
WITH {MESSAGE_CTES}
SELECT log_offset, timestamp_ms, city_id, city_name, style FROM accepted
"""

STREAM_CITY_TOTALS = f"""
WITH {MESSAGE_CTES}
SELECT city_id, count(*) AS count, max(log_offset) AS last_offset FROM accepted GROUP BY city_id
"""

STREAM_EVENT_TIME_COUNTS = f"""
WITH {MESSAGE_CTES}
SELECT city_id, start_ms, count(*) AS count
FROM (
    SELECT city_id, (floor(timestamp_ms / 10000)::BIGINT - unnest([0, 1])) * 10000 AS start_ms
    FROM accepted WHERE timestamp_ms BETWEEN received_ms - 60000 AND received_ms + 60000)
GROUP BY ALL
"""

STREAM_RETRY_SUPPRESSION = f"""
WITH {MESSAGE_CTES}
SELECT log_offset, timestamp_ms, city_id, city_name, style FROM checkin
WINDOW copies AS (PARTITION BY timestamp_ms, city_id, city_name, style ORDER BY received_at, log_offset)
QUALIFY coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER copies > 300000000, true)
"""

STREAM_BREWERY_CITY_COUNTS = f"""
WITH {MAP_CTES}
SELECT * FROM city_total WHERE breweries > 0
"""
