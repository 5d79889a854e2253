"""DuckDB reference SQL for the hexagonal cell queries."""

from brewatlas.plans.shared_sql import (
    GRID_CTES,
    MAP_CTES,
    point_in_polygon_sql,
    assign_cells_sql,
)


def _city_cells_cte(resolutions: str) -> str:
    """Return CTEs that run a point-in-polygon test on the centre of every cell in each closed city's bounding box."""
    return f"""
box AS (
    SELECT relation_id AS owner, resolution, radius, side,
           radius * radians(min(least(lon1, lon2))) / (sqrt(3) * side) AS west,
           radius * radians(max(greatest(lon1, lon2))) / (sqrt(3) * side) AS east,
           radius * sin(radians(min(lat1))) / (1.5 * side) AS south,
           radius * sin(radians(max(lat2))) / (1.5 * side) AS north
    FROM border, grid WHERE resolution IN ({resolutions}) GROUP BY relation_id, resolution, radius, side),
centre AS (
    SELECT DISTINCT resolution, (resolution::BIGINT << 58) + ((q + 268435456) << 29) + r + 268435456 AS cell,
           degrees(sqrt(3) * side * (q + r / 2) / radius) * 1e7 AS x,
           degrees(asin(greatest(-1, least(1, 1.5 * side * r / radius)))) * 1e7 AS y
    FROM (
        SELECT *, unnest(generate_series(floor(west - r / 2)::BIGINT, ceil(east - r / 2)::BIGINT)) AS q
        FROM (SELECT *, unnest(generate_series(floor(south)::BIGINT, ceil(north)::BIGINT)) AS r FROM box))),
city_cell AS ({point_in_polygon_sql("centre", "border", "relation_id, name")})"""


NODE_CELLS = f"""
WITH {MAP_CTES}, {GRID_CTES}
SELECT id AS node_id, cell, centre_lat, centre_lon FROM ({assign_cells_sql("(SELECT id, x, y FROM node)", "7")})
"""

CITY_CELLS = f"""
WITH {MAP_CTES}, {GRID_CTES}, {_city_cells_cte("7")}
SELECT relation_id, cell, name FROM city_cell
"""

BREWERY_CELL_HEATMAP = f"""
WITH {MAP_CTES}, {GRID_CTES}
SELECT resolution, cell, count(*) AS breweries, centre_lat, centre_lon
FROM ({assign_cells_sql("brewery", "5, 6, 7")}) GROUP BY ALL
"""

CELL_RESOLUTION_ACCURACY = f"""
WITH {MAP_CTES}, {GRID_CTES}, {_city_cells_cte("6, 7, 8")},
cell_pair AS (
    SELECT resolution, id, relation_id FROM ({assign_cells_sql("brewery", "6, 7, 8")}) JOIN city_cell USING (resolution, cell))
SELECT resolution, index_rows, matched, exact_pairs - matched AS missed, cell_pairs - matched AS extra
FROM (
    SELECT resolution, (SELECT count(*) FROM city_cell WHERE resolution = grid.resolution) AS index_rows,
           (SELECT count(*) FROM pair) AS exact_pairs,
           (SELECT count(*) FROM cell_pair WHERE resolution = grid.resolution) AS cell_pairs,
           (SELECT count(*) FROM cell_pair JOIN pair USING (id, relation_id)
            WHERE resolution = grid.resolution) AS matched
    FROM grid WHERE resolution IN (6, 7, 8))
"""

CELL_INDEX_DEFECTS = f"""
WITH {MAP_CTES}, {GRID_CTES}, {_city_cells_cte("6, 7")},
owned AS (SELECT resolution, relation_id, count(*) OVER (PARTITION BY cell) AS owners FROM city_cell)
SELECT resolution, relation_id, name, count(owners) AS cells, count(*) FILTER (owners > 1) AS shared_cells, breweries
FROM city_total SEMI JOIN closed_city USING (relation_id)
JOIN grid ON resolution IN (6, 7) LEFT JOIN owned USING (resolution, relation_id)
GROUP BY ALL HAVING cells = 0 OR shared_cells > 0
"""

BREWERY_CELL_CLUSTERS = f"""
WITH RECURSIVE {MAP_CTES}, {GRID_CTES},
placed AS ({assign_cells_sql("brewery", "7")}),
occupied AS (SELECT cell, q, r, min(id) AS first FROM placed GROUP BY ALL),
link AS (
    SELECT a.cell, b.cell AS other FROM occupied a, occupied b
    WHERE greatest(abs(a.q - b.q), abs(a.r - b.r), abs(a.q + a.r - b.q - b.r)) = 1),
reach AS (
    SELECT cell, first FROM occupied
    UNION
    SELECT other, reach.first FROM reach JOIN link USING (cell) JOIN occupied ON occupied.cell = other
    WHERE reach.first < occupied.first),
clustered AS (
    SELECT id, cell, cluster_id
    FROM placed JOIN (SELECT cell, min(first) AS cluster_id FROM reach GROUP BY ALL) USING (cell))
SELECT id AS brewery_id, cluster_id, count(*) OVER w AS cluster_breweries, count(DISTINCT cell) OVER w AS cluster_cells
FROM clustered WINDOW w AS (PARTITION BY cluster_id)
"""
