"""DuckDB SQL equivalents of the city ring queries."""

from brewatlas.plans.shared_sql import (
    MAP_CTES,
    RING_CTES,
    point_in_polygon_sql,
    ring_segments_sql,
)

_SORTED_RING_CTE = """
sorted_ring AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY atan2(x - mean_x, y - mean_y) DESC, pos) - 1 AS sorted_pos
    FROM (SELECT *, avg(x) OVER (PARTITION BY name) AS mean_x, avg(y) OVER (PARTITION BY name) AS mean_y FROM ring))"""

CITY_RINGS = f"""
WITH {MAP_CTES}, {RING_CTES}
SELECT name, pos, node_id, y / 1e7 AS lat, x / 1e7 AS lon FROM ring
"""

CITY_RINGS_SIMPLIFIED = f"""
WITH {MAP_CTES}, {RING_CTES}
SELECT name, pos, node_id, y / 1e7 AS lat, x / 1e7 AS lon FROM corner WHERE bend >= 5
"""

CITY_RINGS_BY_ANGLE = f"""
WITH {MAP_CTES}, {RING_CTES}, {_SORTED_RING_CTE}
SELECT name, pos, node_id, sorted_pos, mean_y / 1e7 AS mean_lat, mean_x / 1e7 AS mean_lon FROM sorted_ring
"""

SIMPLIFY_ANGLE_TRADEOFF = f"""
WITH {MAP_CTES}, {RING_CTES},
tried AS (SELECT unnest([0, 10, 80]) AS angle),
kept AS (
    SELECT angle, name, pos, x, y FROM corner, tried WHERE bend >= angle / 2
    UNION ALL SELECT NULL, name, pos, x, y FROM ring),
segment AS ({ring_segments_sql("kept", "angle, name", "pos")}),
held AS ({point_in_polygon_sql("brewery", "segment", "angle, name")}),
variant AS (
    SELECT id, name, bool_or(angle IS NULL) AS in_baseline, list(coalesce(angle, -1)) AS angles FROM held GROUP BY ALL),
leading_names AS (
    SELECT angle, list(name ORDER BY count DESC, name NULLS LAST)[1:15] AS names
    FROM (SELECT angle, name, count(*) AS count FROM held GROUP BY ALL) GROUP BY angle)
SELECT angle, (SELECT count(*) FROM ring) AS vertices_before,
       (SELECT count(*) FROM kept WHERE angle = tried.angle) AS vertices_after,
       (SELECT count(*) FROM variant WHERE in_baseline AND NOT list_contains(angles, angle)) AS lost,
       (SELECT count(*) FROM variant WHERE NOT in_baseline AND list_contains(angles, angle)) AS gained,
       (SELECT names FROM leading_names WHERE angle = tried.angle)
           IS NOT DISTINCT FROM (SELECT names FROM leading_names WHERE angle IS NULL) AS same_top
FROM tried
"""

RING_ORDER_COMPARISON = f"""
WITH {MAP_CTES}, {RING_CTES}, {_SORTED_RING_CTE},
natural_segment AS ({ring_segments_sql("ring", "name", "pos")}),
sorted_segment AS ({ring_segments_sql("sorted_ring", "name", "sorted_pos")}),
in_natural AS ({point_in_polygon_sql("brewery", "natural_segment", "name")}),
in_sorted AS ({point_in_polygon_sql("brewery", "sorted_segment", "name")})
SELECT name, (SELECT count(*) FROM in_natural WHERE name IS NOT DISTINCT FROM named.name) AS natural_order,
       (SELECT count(*) FROM in_sorted WHERE name IS NOT DISTINCT FROM named.name) AS angle_order,
       (SELECT count(DISTINCT id) FROM pair WHERE name IS NOT DISTINCT FROM named.name) AS by_edges
FROM (SELECT DISTINCT name FROM ring) named
"""
