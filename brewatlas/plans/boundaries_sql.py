"""DuckDB reference SQL for the city boundary queries."""

from brewatlas.plans.shared_sql import MAP_CTES, point_in_polygon_sql

CITY_BOUNDARY_MEMBERS = f"""
WITH {MAP_CTES}
SELECT relation_id, member_pos::INTEGER AS member_pos, name, way_id,
       EXISTS (FROM element WHERE type = 'way' AND id = way_id) AS found
FROM area_way WHERE admin_level = 8
"""

CITY_BOUNDARY_EDGES = f"""
WITH {MAP_CTES}
SELECT relation_id, lat1, lon1, lat2, lon2, name, relation_id IN (SELECT relation_id FROM closed_city) AS closed
FROM city_edge
"""

CITY_CENTRES = f"""
WITH {MAP_CTES},
centre AS (
    SELECT relation_id AS owner, id, x, y FROM member JOIN node ON id = ref WHERE member_type = 'node'
    QUALIFY member_pos = min(member_pos) OVER (PARTITION BY relation_id)),
mean AS (SELECT relation_id AS owner, avg(x) AS x, avg(y) AS y FROM area_end GROUP BY relation_id),
centre_in AS (SELECT owner FROM ({point_in_polygon_sql("centre", "border", "relation_id")}) WHERE owner = relation_id),
mean_in AS (SELECT owner FROM ({point_in_polygon_sql("mean", "border", "relation_id")}) WHERE owner = relation_id)
SELECT relation_id, name, centre.id AS centre_id, mean.y / 1e7 AS mean_lat, mean.x / 1e7 AS mean_lon,
       if(closed AND centre.id IS NOT NULL, relation_id IN (FROM centre_in), NULL) AS centre_inside,
       if(closed, relation_id IN (FROM mean_in), NULL) AS mean_inside
FROM (SELECT *, relation_id IN (SELECT relation_id FROM closed_city) AS closed FROM city)
LEFT JOIN centre ON centre.owner = relation_id LEFT JOIN mean ON mean.owner = relation_id
"""

BOUNDARY_QUALITY_REPORT = f"""
WITH {MAP_CTES},
lost_way AS (SELECT * FROM area_way ANTI JOIN (FROM element WHERE type = 'way') ON id = way_id),
lost_node AS (SELECT * FROM area_way JOIN way_node USING (way_id) ANTI JOIN node ON id = node_id)
SELECT *, CASE WHEN edges = 0 THEN 'empty' WHEN odd_ends > 0 THEN 'open' ELSE 'closed' END AS status
FROM (
    SELECT relation_id, name,
           (SELECT count(DISTINCT way_id) FROM area_way WHERE relation_id = city.relation_id) AS ways,
           (SELECT count(DISTINCT way_id) FROM lost_way WHERE relation_id = city.relation_id) AS missing_ways,
           (SELECT count(DISTINCT node_id) FROM lost_node WHERE relation_id = city.relation_id) AS missing_nodes,
           (SELECT count(*) FROM city_edge WHERE relation_id = city.relation_id) AS edges,
           (SELECT count(*) FROM area_end WHERE relation_id = city.relation_id AND degree % 2 = 1) AS odd_ends
    FROM city)
"""

CITY_NEIGHBOURS = f"""
WITH {MAP_CTES}
SELECT a.relation_id AS relation_a, b.relation_id AS relation_b, count(*) AS shared_edges,
       sum(2 * 6371.00718 * asin(sqrt(sin(radians(lat2 - lat1) / 2) ** 2
           + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2))) AS border_km
FROM city_edge a JOIN city_edge b USING (lat1, lon1, lat2, lon2) WHERE a.relation_id < b.relation_id GROUP BY ALL
"""
