"""DuckDB SQL equivalents of the point-in-polygon queries."""

from brewatlas.plans.shared_sql import MAP_CTES, point_in_polygon_sql

_CITY_DISTANCE_CTE = """
city_distance AS (
    SELECT id, relation_id, name,
           round(min(sqrt((x1 - x + along * (x2 - x1)) ** 2 + (y1 - y + along * (y2 - y1)) ** 2)))::BIGINT AS distance
    FROM (
        SELECT *, greatest(0, least(1,
            ((x - x1) * (x2 - x1)::DOUBLE + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2))) AS along
        FROM brewery, border)
    GROUP BY ALL)"""

BREWERY_CITY_PAIRS = f"""
WITH {MAP_CTES}
SELECT id AS brewery_id, relation_id, name FROM pair
"""

NODE_CITY_ASSIGNMENT = f"""
WITH {MAP_CTES},
inside AS ({point_in_polygon_sql("(SELECT id, x, y FROM node)", "border", "relation_id")})
SELECT id AS node_id, count(relation_id)::INTEGER AS cities, min(relation_id) AS relation_id
FROM node LEFT JOIN inside USING (id) GROUP BY id
"""

BREWERY_COUNTS_BY_ADMIN_LEVEL = f"""
WITH {MAP_CTES},
inside AS ({point_in_polygon_sql("brewery", "area_edge", "relation_id")})
SELECT relation_id, admin_level, name, count(id) AS breweries
FROM closed_area LEFT JOIN inside USING (relation_id) WHERE admin_level BETWEEN 2 AND 10 GROUP BY ALL
"""

BREWERY_OUTLINE_CITIES = f"""
WITH {MAP_CTES},
outline AS (
    SELECT type, id FROM element WHERE type IN ('way', 'relation') AND (is_brewery OR tags['building'] = 'brewery')),
outline_node AS (
    SELECT 'way' AS type, way_id AS id, node_id, x, y FROM vertex
    UNION
    SELECT 'relation', relation_id, node_id, x, y FROM member JOIN vertex ON way_id = ref AND member_type = 'way'),
mean AS (SELECT type, id, avg(x) AS x, avg(y) AS y FROM outline LEFT JOIN outline_node USING (type, id) GROUP BY ALL),
inside AS (
    SELECT type, id, relation_id, name FROM ({point_in_polygon_sql("mean", "border", "relation_id, name")})
    QUALIFY relation_id = min(relation_id) OVER (PARTITION BY type, id))
SELECT type, id, y / 1e7 AS lat, x / 1e7 AS lon, relation_id, name FROM mean LEFT JOIN inside USING (type, id)
"""

BREWERIES_OUTSIDE_CITIES = f"""
WITH {MAP_CTES}, {_CITY_DISTANCE_CTE}
SELECT id AS brewery_id, relation_id, name, distance FROM brewery LEFT JOIN city_distance USING (id)
WHERE id NOT IN (SELECT id FROM pair) QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, relation_id) = 1
"""

BREWERIES_NEAR_BORDER = f"""
WITH {MAP_CTES}, {_CITY_DISTANCE_CTE}
SELECT id AS brewery_id, relation_id, distance, pair.x IS NOT NULL AS inside
FROM city_distance LEFT JOIN pair USING (id, relation_id) WHERE distance <= 20000
"""

CITY_TAG_AGREEMENT = f"""
WITH {MAP_CTES},
tagged_node AS (SELECT id, x, y, tags['addr:city'] AS tag FROM node WHERE tag <> '')
SELECT relation_id, name, count(*) AS tagged, count(*) FILTER (tag = name) AS same,
       count(*) FILTER (tag <> name AND lower(trim(tag, ' ')) = lower(trim(name, ' '))) AS "similar",
       tagged - same - "similar" AS different
FROM ({point_in_polygon_sql("tagged_node", "border", "relation_id, name")}) GROUP BY relation_id, name
"""

CITY_NAME_COLLISIONS = f"""
WITH {MAP_CTES}
SELECT relation_id, name, count(*) OVER (PARTITION BY name) AS namesakes, breweries AS own_breweries,
       (SELECT count(DISTINCT id) FROM pair WHERE name IS NOT DISTINCT FROM city_total.name) AS name_breweries
FROM city_total QUALIFY namesakes > 1
"""

NODE_COUNTS_ESTIMATE = f"""
WITH {MAP_CTES},
inside AS ({point_in_polygon_sql("(SELECT id, x, y FROM node WHERE cardinality(tags) > 0)", "border", "relation_id")})
SELECT relation_id, name, count(id) AS nodes FROM closed_city LEFT JOIN inside USING (relation_id) GROUP BY ALL
"""

# Slab decomposition: between consecutive vertex longitudes, edges sorted south to north alternate between entering
# and leaving the polygon.
CITY_BREWERY_DENSITY = f"""
WITH {MAP_CTES},
slab AS (
    SELECT relation_id, x AS west, lead(x) OVER (PARTITION BY relation_id ORDER BY x) AS east
    FROM (SELECT DISTINCT relation_id, x FROM area_end)),
crossing AS (
    SELECT relation_id, west, radians((east - west) / 1e7) AS width,
           sin(radians(lat1)) + (sin(radians(lat2)) - sin(radians(lat1)))
               * ((west + east) / 2 - x1) / (x2 - x1) AS height,
           row_number() OVER (PARTITION BY relation_id, west ORDER BY height) AS place
    FROM slab JOIN border USING (relation_id) WHERE least(x1, x2) <= west AND east <= greatest(x1, x2)),
surface AS (
    SELECT relation_id, 6371.00718 ** 2 * fsum(width * if(place % 2 = 0, height, -height)) AS km2
    FROM crossing GROUP BY ALL)
SELECT relation_id, name, breweries, coalesce(km2, 0) AS area_km2, breweries / nullif(km2, 0) AS per_km2
FROM city_total SEMI JOIN closed_city USING (relation_id) LEFT JOIN surface USING (relation_id)
"""

BREWERY_REGIONS = f"""
WITH RECURSIVE {MAP_CTES},
rich AS (SELECT relation_id, breweries FROM city_total WHERE breweries >= 5),
rich_edge AS (SELECT * FROM border SEMI JOIN rich USING (relation_id)),
link AS (
    SELECT DISTINCT a.relation_id, b.relation_id AS other FROM rich_edge a JOIN rich_edge b USING (x1, y1, x2, y2)),
reach AS (
    SELECT * FROM link
    UNION SELECT reach.relation_id, link.other FROM reach JOIN link ON link.relation_id = reach.other),
placed AS (SELECT relation_id, min(other) AS region_id FROM reach GROUP BY ALL),
size AS (
    SELECT region_id, count(DISTINCT relation_id) AS region_cities, count(DISTINCT id) AS region_breweries
    FROM placed JOIN pair USING (relation_id) GROUP BY ALL)
SELECT relation_id, breweries, region_id, region_cities, region_breweries
FROM rich JOIN placed USING (relation_id) JOIN size USING (region_id)
"""
