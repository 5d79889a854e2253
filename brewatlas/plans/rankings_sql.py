"""DuckDB SQL equivalents of the city ranking queries."""

from brewatlas.plans.shared_sql import (
    MAP_CTES,
    RING_CTES,
    point_in_polygon_sql,
    ring_segments_sql,
)


def _top_city_names_sql(tag_predicate: str, limit: int) -> str:
    return f"""
WITH {MAP_CTES},
place AS (SELECT id, x, y FROM node WHERE lat <> 0 AND ({tag_predicate}))
SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, name NULLS LAST)::INTEGER AS rank, name,
       count(DISTINCT id) AS count
FROM ({point_in_polygon_sql("place", "border", "relation_id, name")}) GROUP BY name QUALIFY rank <= {limit}
"""


TOP_BREWERY_CITIES = f"""
WITH {MAP_CTES}, {RING_CTES},
segment AS ({ring_segments_sql("corner WHERE bend >= 5", "name", "pos")})
SELECT row_number() OVER (ORDER BY count(*) DESC, name NULLS LAST)::INTEGER AS rank, name, count(*) AS count
FROM ({point_in_polygon_sql("brewery", "segment", "name")}) GROUP BY name QUALIFY rank <= 25
"""

BREWERY_COUNTS_TAG_OR_BOUNDARY = f"""
WITH {MAP_CTES},
placed AS (
    SELECT id, city_tag AS name, true AS own FROM brewery WHERE city_tag <> ''
    UNION SELECT id, name, false FROM pair WHERE coalesce(city_tag, '') = '' AND name IS NOT NULL)
SELECT name, count(*) FILTER (own) AS tagged, count(*) FILTER (NOT own) AS inferred, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, name) AS rank
FROM placed GROUP BY name
"""

TOP_CITIES_BROAD_TAGS = _top_city_names_sql(
    "is_brewery OR tags['man_made'] = 'works' OR tags['shop'] IN ('alcohol', 'beverages')",
    10,
)

TOP_CITIES_CORRECTED_TAGS = _top_city_names_sql(
    "'brewery' IN (tags['craft'], tags['building'], tags['industrial'])"
    " OR tags['microbrewery'] = 'yes' OR tags['brewery'] = '*'",
    25,
)

TOP_CITIES_PER_PROVINCE = f"""
WITH {MAP_CTES},
province_edge AS (SELECT * FROM area_edge SEMI JOIN closed_area USING (relation_id) WHERE admin_level = 4),
shared AS (
    SELECT province_id, province_name, relation_id, name, count(*) AS breweries
    FROM ({point_in_polygon_sql("brewery", "province_edge", "relation_id AS province_id, name AS province_name")})
    JOIN pair USING (id) GROUP BY ALL)
SELECT province_id, row_number() OVER (PARTITION BY province_id ORDER BY breweries DESC, relation_id)::INTEGER AS rank,
       province_name, relation_id, name, breweries
FROM shared QUALIFY rank <= 10
"""
