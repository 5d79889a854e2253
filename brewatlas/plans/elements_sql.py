"""DuckDB SQL equivalents of the queries on raw OpenStreetMap elements."""

from brewatlas.plans.shared_sql import MAP_CTES

SPLIT_ELEMENTS_BY_TYPE = f"""
WITH {MAP_CTES}
SELECT type, (SELECT count(*) FROM map_elements raw WHERE raw.type = element.type) AS rows_read, count(*) AS elements,
       count(*) FILTER (cardinality(tags) > 0) AS tagged, count(lat + lon) AS located,
       coalesce(sum(len(nds)), 0)::BIGINT AS node_refs, coalesce(sum(len(members)), 0)::BIGINT AS member_refs
FROM element GROUP BY type
"""

BREWERY_POINTS = f"""
WITH {MAP_CTES}
SELECT id AS brewery_id, lat::DOUBLE AS lat, lon::DOUBLE AS lon, tags['name'] AS name, tags['addr:city'] AS city_tag
FROM node WHERE is_brewery AND lat <> 0
"""

BREWERY_RULE_COUNTS = f"""
WITH {MAP_CTES},
candidate AS (
    SELECT unnest(['craft=brewery', 'buliding=brewery', 'industrial=brewery', 'microbrewery=yes', 'brewery=*',
                   'building=brewery', 'man_made=works', 'shop=alcohol', 'shop=beverages', 'brewery']) AS rule),
tag AS (
    SELECT type, lat, lon, is_brewery, unnest(map_keys(tags)) AS key, unnest(map_values(tags)) AS value FROM element)
SELECT rule, count(*) FILTER (type = 'node') AS nodes, count(*) FILTER (type = 'way') AS ways,
       count(*) FILTER (type = 'relation') AS relations,
       count(*) FILTER (type = 'node' AND lat <> 0 AND lon IS NOT NULL AND NOT is_brewery) AS added
FROM candidate
LEFT JOIN tag ON key = split_part(rule, '=', 1) AND value = if(rule = key, value, split_part(rule, '=', 2))
GROUP BY rule
"""

BREWERY_COUNTS_BY_CITY_TAG = f"""
WITH {MAP_CTES}
SELECT nullif(tags['addr:city'], '') AS city_tag, count(*) AS count FROM element WHERE is_brewery GROUP BY ALL
"""

WAY_POLYLINES = f"""
WITH {MAP_CTES}
SELECT way_id, count(id)::INTEGER AS vertices, (count(*) - count(id))::INTEGER AS skipped,
       if(count(id) > 1, 'LINESTRING (' || string_agg(lon || ' ' || lat, ', ' ORDER BY pos) || ')', NULL) AS line
FROM way_node LEFT JOIN node ON id = node_id GROUP BY way_id HAVING count(id) > 0
"""

UNRESOLVED_REFERENCES = f"""
WITH {MAP_CTES},
entry AS (
    SELECT 'way' AS owner_type, way_id AS owner_id, pos, 'node' AS target_type, node_id AS target_id FROM way_node
    UNION ALL SELECT 'relation', relation_id, member_pos, member_type, ref FROM member)
SELECT entry.* REPLACE (pos::INTEGER AS pos), if(id IS NULL, 'missing', 'no_position') AS reason
FROM entry LEFT JOIN element ON type = target_type AND id = target_id
WHERE id IS NULL OR type = 'node' AND (lat IS NULL OR lon IS NULL)
"""

RELATION_DESCENDANTS = f"""
WITH RECURSIVE {MAP_CTES},
link AS (
    SELECT DISTINCT relation_id, ref FROM member JOIN element ON id = ref AND type = member_type
    WHERE type = 'relation'),
path AS (
    SELECT relation_id, ref AS descendant_id, 1 AS depth FROM link
    UNION
    SELECT path.relation_id, link.ref, depth + 1 FROM path JOIN link ON link.relation_id = descendant_id
    WHERE depth < (SELECT count(DISTINCT relation_id) FROM link))
SELECT relation_id, descendant_id, min(depth) AS depth FROM path WHERE relation_id <> descendant_id GROUP BY ALL
"""
