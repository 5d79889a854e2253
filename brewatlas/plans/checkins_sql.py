"""DuckDB SQL equivalents of the batch queries on check-ins and updates."""

from brewatlas.plans.shared_sql import (
    GAZETTEER_CTES,
    HISTORY_CTES,
    MESSAGE_CTES,
    UPDATE_CTES,
    count_log_sql,
)

_WINDOW_COUNTS_CTE = """
level AS (
    SELECT window_ms, city_id, timestamp_ms,
           count(*) OVER (PARTITION BY window_ms, city_id ORDER BY timestamp_ms RANGE window_ms - 1 PRECEDING) AS count
    FROM counted, (SELECT unnest([10, 10000, 20000]) AS window_ms))"""

CHECKINS_DECODED = f"""
WITH {MESSAGE_CTES}
SELECT log_offset, city_id IS NOT NULL AS valid, timestamp_ms, city_id, city_name, style
FROM checkin_messages LEFT JOIN checkin USING (log_offset)
"""

HISTORY_TO_MESSAGES = """
SELECT city_id::VARCHAR AS msg_key,
       json_object('timestamp', timestamp_ms, 'city_id', city_id, 'city_name', city_name, 'style', style)::VARCHAR
           AS payload
FROM checkin_history WHERE COLUMNS(*) IS NOT NULL
"""

SLIDING_COUNT_LOG = f"""
WITH {HISTORY_CTES}
{count_log_sql("counted", "timestamp_ms")}
"""

WINDOW_LENGTH_PEAKS = f"""
WITH {HISTORY_CTES}, {_WINDOW_COUNTS_CTE}
SELECT window_ms, city_id, max(count) AS peak, first(timestamp_ms ORDER BY count DESC, timestamp_ms) AS peak_ms
FROM level GROUP BY ALL
"""

WINDOW_COUNT_QUANTILES = f"""
WITH {HISTORY_CTES}, {_WINDOW_COUNTS_CTE}
SELECT city_id, checkins, counts[(50 * checkins + 99) // 100] AS p50, counts[(95 * checkins + 99) // 100] AS p95,
       counts[(99 * checkins + 99) // 100] AS p99
FROM (
    SELECT city_id, count(*) AS checkins, list(count ORDER BY count) AS counts
    FROM level WHERE window_ms = 20000 GROUP BY ALL)
"""

CITY_MARKER_INTERVALS = f"""
WITH {HISTORY_CTES},
instant AS (
    SELECT city_id, timestamp_ms, count(*) AS checkins,
           timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY city_id ORDER BY timestamp_ms) AS pause
    FROM counted GROUP BY city_id, timestamp_ms)
SELECT city_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) + 20000 AS end_ms, sum(checkins)::BIGINT AS checkins
FROM (SELECT *, count(*) FILTER (pause > 20000) OVER (PARTITION BY city_id ORDER BY timestamp_ms) AS breaks
      FROM instant)
GROUP BY city_id, breaks
"""

TOP_CITIES_EACH_MINUTE = f"""
WITH {HISTORY_CTES},
minute AS (SELECT DISTINCT (timestamp_ms // 60000 + unnest([0, 1])) * 60000 AS at_ms FROM counted)
SELECT at_ms, row_number() OVER (PARTITION BY at_ms ORDER BY count(*) DESC, city_id)::INTEGER AS rank, city_id,
       count(*) AS count
FROM minute JOIN counted ON at_ms - 20000 < timestamp_ms AND timestamp_ms <= at_ms
GROUP BY at_ms, city_id QUALIFY rank <= 10
"""

STYLE_FILTER_REPORT = """
WITH listed AS (SELECT style, lower(trim(style, ' ')) AS folded FROM beer_styles)
SELECT style, (SELECT count(*) FROM checkin_history WHERE style IS NOT DISTINCT FROM seen.style) AS checkins,
       coalesce(style IN (SELECT style FROM listed), false) AS allowed,
       coalesce(style NOT IN (SELECT style FROM listed)
                AND lower(trim(style, ' ')) IN (SELECT folded FROM listed), false)
           AS near_miss
FROM (SELECT style FROM checkin_history UNION SELECT style FROM beer_styles) seen
"""

TOP_STYLES_PER_CITY = f"""
WITH {HISTORY_CTES}
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, style)::INTEGER AS rank, style,
       count(*) AS checkins, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM counted GROUP BY city_id, style QUALIFY rank <= 3
"""

MARKER_SCALE_HISTORY = f"""
WITH {GAZETTEER_CTES}, {UPDATE_CTES},
known AS (
    SELECT *, lead(log_offset, 1, 9223372036854775807) OVER (PARTITION BY city_id ORDER BY log_offset) AS replaced_at
    FROM valid_update SEMI JOIN lookup USING (city_id))
SELECT *, CASE WHEN count = 0 THEN NULL WHEN max_count = 1 THEN 7 ELSE 7 + 6 * ln(count) / ln(max_count) END AS radius
FROM (
    SELECT u.log_offset, u.city_id, u.count, coalesce(max(shown.count), 0) AS max_count, count(shown.count) AS markers
    FROM known u
    LEFT JOIN (FROM known WHERE count > 0) shown
    ON shown.log_offset <= u.log_offset AND u.log_offset < shown.replaced_at
    GROUP BY ALL)
"""

UPDATE_LOG_AUDIT = f"""
WITH {UPDATE_CTES}
SELECT city_id, count(*) AS updates, count(*) FILTER (step = 1) AS rises, count(*) FILTER (step = -1) AS falls,
       count(*) FILTER (step = 0) AS repeats, count(*) FILTER (abs(step) > 1) AS jumps,
       min(log_offset) FILTER (abs(step) <> 1) AS first_bad_offset, arg_max(count, log_offset) AS last_count
FROM (SELECT *, count - lag(count, 1, 0) OVER (PARTITION BY city_id ORDER BY log_offset) AS step FROM valid_update)
GROUP BY city_id
"""
