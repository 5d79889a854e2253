"""DuckDB SQL equivalents of the gazetteer queries."""

from brewatlas.plans.shared_sql import (
    GAZETTEER_CTES,
    HISTORY_CTES,
    MAP_CTES,
    point_in_polygon_sql,
)

_PLACE_CTES = f"""
place AS (
    SELECT city_id, population, round(lon * 1e7, 5) AS x, round(lat * 1e7, 5) AS y FROM lookup WHERE lat IS NOT NULL),
placed AS ({point_in_polygon_sql("place", "border", "relation_id")})"""

CITY_LOOKUP_LOAD = f"""
WITH {GAZETTEER_CTES}
SELECT city_id, feature_no, name, population, lat, lon FROM lookup
"""

CITY_WEIGHTS_LOAD = f"""
WITH {GAZETTEER_CTES}
SELECT * FROM weighted
"""

BREWERIES_PER_CAPITA = f"""
WITH {MAP_CTES}, {GAZETTEER_CTES}, {_PLACE_CTES}
SELECT relation_id, name, count(*) AS places, sum(population)::BIGINT AS population, breweries,
       100000 * breweries / nullif(sum(population), 0) AS per_100k
FROM city_total JOIN placed USING (relation_id) WHERE population IS NOT NULL GROUP BY relation_id, name, breweries
"""

CHECKINS_PER_BREWERY = f"""
WITH {MAP_CTES}, {GAZETTEER_CTES}, {HISTORY_CTES}, {_PLACE_CTES}
SELECT relation_id, name, count(timestamp_ms) AS checkins, breweries, checkins / nullif(breweries, 0) AS per_brewery
FROM city_total SEMI JOIN closed_city USING (relation_id)
LEFT JOIN placed USING (relation_id) LEFT JOIN counted USING (city_id) GROUP BY relation_id, name, breweries
"""

UNKNOWN_CITY_CHECKINS = f"""
WITH {GAZETTEER_CTES}
SELECT city_id, city_name, if(feature_no IS NULL, 'unknown_id', 'other_name') AS problem, name AS known_name,
       count(*) AS checkins
FROM checkin_history LEFT JOIN lookup USING (city_id)
WHERE city_id IS NOT NULL AND (feature_no IS NULL OR city_name IS DISTINCT FROM name) GROUP BY ALL
"""

CHECKIN_SHARE_VS_WEIGHT = f"""
WITH {GAZETTEER_CTES},
pooled AS (
    SELECT city_id, sum(weight)::BIGINT AS weight,
           (SELECT count(*) FROM checkin_history WHERE city_id = weighted.city_id) AS checkins
    FROM weighted GROUP BY city_id)
SELECT *, weight / sum(weight) OVER () * sum(checkins) OVER () AS expected, checkins / nullif(expected, 0) AS ratio
FROM pooled
"""
