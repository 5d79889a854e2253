"""Shared common table expressions (CTEs) and SQL builders for the DuckDB queries.

These are direct, brute-force implementations that share no code with the Spark jobs. Coordinates are integers in
units of 1e-7 degrees.
"""


def point_in_polygon_sql(points: str, segments: str, area_columns: str) -> str:
    """Build SQL that joins points (x, y) to the areas containing them, by southward ray casting (even-odd rule)."""
    return f"""
    SELECT p.*, {area_columns} FROM {points} p
    JOIN {segments} s ON least(s.x1, s.x2) <= p.x AND p.x < greatest(s.x1, s.x2)
    WHERE sign(s.x2 - s.x1) * ((p.y - s.y1) * (s.x2 - s.x1) - (s.y2 - s.y1) * (p.x - s.x1)) > 0
    GROUP BY ALL HAVING count(*) % 2 = 1"""


def ring_segments_sql(vertices: str, ring_keys: str, order_by: str) -> str:
    """Build SQL for the segments between consecutive vertices of each ring, including the closing segment."""
    return f"""
    SELECT {ring_keys}, x AS x1, y AS y1,
           coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2, coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
    FROM {vertices} WINDOW w AS (PARTITION BY {ring_keys} ORDER BY {order_by})"""


def assign_cells_sql(points: str, resolutions: str) -> str:
    """Build SQL that assigns each point (id, x, y) to the cell with the nearest centre at each resolution."""
    return f"""
    SELECT id, resolution, q, r, (resolution::BIGINT << 58) + ((q + 268435456) << 29) + r + 268435456 AS cell,
           degrees(asin(greatest(-1, least(1, 1.5 * side * r / radius)))) AS centre_lat,
           degrees(sqrt(3) * side * (q + r / 2) / radius) AS centre_lon
    FROM (
        SELECT *, floor(east / (sqrt(3) * side) - r / 2 + 0.5)::BIGINT AS q
        FROM (
            SELECT *, radius * radians(x / 1e7) AS east, radius * sin(radians(y / 1e7)) AS north,
                   round(north / (1.5 * side))::BIGINT + step AS r
            FROM {points}, grid, range(-1, 2) steps(step) WHERE resolution IN ({resolutions})))
    QUALIFY row_number() OVER (
        PARTITION BY id, resolution ORDER BY (east - sqrt(3) * side * (q + r / 2)) ** 2 + (north - 1.5 * side * r) ** 2
    ) = 1"""


def strict_json_sql(text: str) -> str:
    """Build SQL that nulls out non-standard JSON. By default, DuckDB accepts trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"if(json_valid({text}) AND NOT regexp_matches({without_strings}, '(?i),\s*[]}}]|nan|inf'), {text}, NULL)"


def integer(document: str, path: str) -> str:
    """Build SQL that extracts the value at a JSON path, or NULL unless it is an unquoted integer that fits a bigint."""
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({document}, '$.{path}') AS BIGINT) END"


def string(document: str, path: str) -> str:
    is_string = f"json_type({document}, '$.{path}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN json_extract_string({document}, '$.{path}') END"


MAP_CTES = f"""
element AS (
    SELECT DISTINCT ON (type, id) *,
           coalesce(tags['craft'] = 'brewery' OR tags['buliding'] = 'brewery' OR tags['industrial'] = 'brewery'
                    OR tags['microbrewery'] = 'yes' OR tags['brewery'] = '*', false) AS is_brewery
    FROM map_elements),
node AS (
    SELECT id, tags, is_brewery, lat, lon,
           (lon::DECIMAL(28, 7) * 10000000)::BIGINT AS x, (lat::DECIMAL(28, 7) * 10000000)::BIGINT AS y
    FROM element WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL),
brewery AS (SELECT id, x, y, tags['addr:city'] AS city_tag FROM node WHERE is_brewery AND lat <> 0),
way_node AS (
    SELECT id AS way_id, generate_subscripts(nds, 1) - 1 AS pos, unnest(nds).ref AS node_id
    FROM element WHERE type = 'way'),
vertex AS (SELECT way_node.*, x, y, lat, lon FROM way_node JOIN node ON node.id = node_id),
member AS (
    SELECT id AS relation_id, generate_subscripts(members, 1) - 1 AS member_pos,
           unnest(members).type AS member_type, unnest(members).ref AS ref
    FROM element WHERE type = 'relation'),
area AS (
    SELECT id AS relation_id, TRY_CAST(tags['admin_level'] AS INTEGER) AS admin_level, tags['name'] AS name
    FROM element
    WHERE type = 'relation' AND tags['boundary'] = 'administrative'
      AND regexp_full_match(tags['admin_level'], ' *[0-9]+ *')),
area_way AS (
    SELECT area.*, member_pos, ref AS way_id FROM area JOIN member USING (relation_id) WHERE member_type = 'way'),
step AS (
    SELECT way_id, {{'lat': lat, 'lon': lon, 'x': x, 'y': y}} AS here,
           lead(here) OVER (PARTITION BY way_id ORDER BY pos) AS there
    FROM vertex),
area_edge AS (
    SELECT DISTINCT relation_id, admin_level, name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
           a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
    FROM area_way
    JOIN (SELECT way_id, least(here, there) AS a, greatest(here, there) AS b FROM step WHERE here <> there)
    USING (way_id)),
area_end AS (
    SELECT relation_id, x, y, count(*) AS degree
    FROM (SELECT relation_id, unnest([x1, x2]) AS x, unnest([y1, y2]) AS y FROM area_edge) GROUP BY ALL),
closed_area AS (
    SELECT * FROM area
    WHERE relation_id IN (SELECT relation_id FROM area_end GROUP BY ALL HAVING bool_and(degree % 2 = 0))),
city AS (SELECT relation_id, name FROM area WHERE admin_level = 8),
city_edge AS (SELECT * FROM area_edge WHERE admin_level = 8),
closed_city AS (SELECT relation_id, name FROM closed_area WHERE admin_level = 8),
border AS (SELECT * FROM city_edge SEMI JOIN closed_city USING (relation_id)),
pair AS ({point_in_polygon_sql("brewery", "border", "relation_id, name")}),
city_total AS (
    SELECT relation_id, city.name, count(pair.id) AS breweries
    FROM city LEFT JOIN pair USING (relation_id) GROUP BY ALL)"""

RING_CTES = """
ring AS (
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY relation_id, member_pos, vertex.pos) - 1 AS pos,
           node_id, x, y
    FROM area_way JOIN vertex USING (way_id) WHERE admin_level = 8),
ring_step AS (
    SELECT *, coalesce(lag(x) OVER w, last_value(x) OVER w) - x AS back_x,
           coalesce(lag(y) OVER w, last_value(y) OVER w) - y AS back_y,
           coalesce(lead(x) OVER w, first_value(x) OVER w) - x AS on_x,
           coalesce(lead(y) OVER w, first_value(y) OVER w) - y AS on_y
    FROM ring WINDOW w AS (PARTITION BY name ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
corner AS (
    SELECT name, pos, node_id, x, y,
           abs(if(back_y = 0, 90, degrees(atan(back_x / back_y)))
               - if(on_y = 0, 90, degrees(atan(on_x / on_y)))) AS gap,
           if(gap > 90, 180 - gap, gap) AS bend
    FROM ring_step WHERE (back_x <> 0 OR back_y <> 0) AND (on_x <> 0 OR on_y <> 0))"""

GRID_CTES = """
grid AS (
    SELECT resolution::INTEGER AS resolution, 6371007.18::DOUBLE AS radius,
           sqrt(2 * (4 * pi() * radius ** 2 / (2 + 120 * 7 ** resolution)) / (3 * sqrt(3))) AS side
    FROM range(16) resolutions(resolution))"""

GAZETTEER_CTES = f"""
feature AS (
    SELECT feature_no, feature, {string("doc", "properties.geoname_id")} AS id_text,
           if(regexp_full_match(id_text, '[0-9]+'), TRY_CAST(id_text AS BIGINT), NULL) AS city_id,
           {string("doc", "properties.name")} AS name,
           {integer("doc", "properties.population")} AS people, if(people >= 0, people, NULL) AS population,
           {string("doc", "geometry.type")} = 'Point'
               AND json_type(doc, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND json_type(doc, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_point,
           if(is_point, TRY_CAST(json_extract_string(doc, '$.geometry.coordinates[1]') AS DOUBLE), NULL) AS lat,
           if(is_point, TRY_CAST(json_extract_string(doc, '$.geometry.coordinates[0]') AS DOUBLE), NULL) AS lon
    FROM (SELECT *, {strict_json_sql("feature")} AS doc FROM city_features)),
lookup AS (
    SELECT city_id, feature_no, name, population, lat, lon, feature FROM feature WHERE city_id IS NOT NULL
    QUALIFY feature_no = max(feature_no) OVER (PARTITION BY city_id)),
weighted AS (
    SELECT feature_no, city_id, name, population,
           TRY_CAST(population * floor(sqrt(population))::HUGEINT AS BIGINT) AS weight
    FROM feature WHERE city_id IS NOT NULL AND name IS NOT NULL AND weight > 100000)"""

HISTORY_CTES = """
counted AS (
    SELECT * FROM checkin_history
    WHERE timestamp_ms IS NOT NULL AND city_id IS NOT NULL AND style IN (SELECT style FROM beer_styles))"""

MESSAGE_CTES = f"""
checkin AS (
    SELECT * FROM (
        SELECT log_offset, received_at, epoch_ms(received_at) AS received_ms,
               {integer("doc", "timestamp")} AS timestamp_ms, {integer("doc", "city_id")} AS city_id,
               {string("doc", "city_name")} AS city_name, {string("doc", "style")} AS style
        FROM (SELECT *, {strict_json_sql("payload")} AS doc FROM checkin_messages))
    WHERE COLUMNS(*) IS NOT NULL),
accepted AS (SELECT * FROM checkin WHERE style IN (SELECT style FROM beer_styles))"""

UPDATE_CTES = f"""
valid_update AS (
    SELECT * FROM (
        SELECT log_offset, {integer("doc", "city_id")} AS city_id, {integer("doc", "count")} AS count
        FROM (SELECT *, {strict_json_sql("payload")} AS doc FROM update_messages))
    WHERE city_id >= 0 AND count >= 0)"""


def count_log_sql(checkins: str, time_column: str) -> str:
    """Build SQL that emits +1 at each check-in time and -1 after 20 seconds, with the running count per city."""
    return f"""
    SELECT city_id, at_ms, delta,
           sum(delta) OVER (PARTITION BY city_id ORDER BY at_ms, delta ROWS UNBOUNDED PRECEDING)::BIGINT AS count
    FROM (SELECT city_id, unnest([{time_column}, {time_column} + 20000]) AS at_ms, unnest([1, -1]) AS delta FROM {checkins})"""
