"""DuckDB SQL equivalents of the city inference queries."""

from brewatlas.plans.shared_sql import MAP_CTES


def _prediction_ctes(query_filter: str, training_filter: str) -> str:
    """Build brute-force prediction CTEs that compare each selected brewery with every training point and centroid."""
    return f"""
labelled AS (SELECT id, x, y, lower(trim(tags['addr:city'], ' ')) AS label FROM node WHERE lat <> 0 AND label <> ''),
asked AS (SELECT brewery.*, label FROM brewery LEFT JOIN labelled USING (id) WHERE {query_filter}),
known AS (SELECT * FROM labelled WHERE {training_filter}),
ballot AS (
    SELECT id, unnest(labels) AS city, generate_subscripts(labels, 1) AS place
    FROM (
        SELECT a.id, min_by(k.label, (((a.x - k.x)::HUGEINT * (a.x - k.x) + (a.y - k.y) * (a.y - k.y)) << 60) + k.id, 5)
               AS labels
        FROM asked a, known k GROUP BY a.id)),
by_neighbours AS (
    SELECT id, city, count(*)::INTEGER AS votes FROM ballot GROUP BY id, city
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, min(place)) = 1),
by_centroid AS (
    SELECT id, city, sqrt((a.x - c.x) ** 2 + (a.y - c.y) ** 2) / 1e7 AS distance, support
    FROM asked a, (SELECT label AS city, avg(x) AS x, avg(y) AS y, count(*) AS support FROM known GROUP BY label) c
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, city) = 1)"""


KNN_BREWERY_CITY = f"""
WITH {MAP_CTES}, {_prediction_ctes("label IS NULL", "true")}
SELECT id AS brewery_id, city, coalesce(votes, 0) AS votes FROM asked LEFT JOIN by_neighbours USING (id)
"""

NEAREST_CENTROID_CITY = f"""
WITH {MAP_CTES}, {_prediction_ctes("label IS NULL", "true")}
SELECT id AS brewery_id, city, distance, support FROM asked LEFT JOIN by_centroid USING (id)
"""

CITY_INFERENCE_COMPARISON = f"""
WITH {MAP_CTES}, {_prediction_ctes("label IS NOT NULL", "id NOT IN (SELECT id FROM brewery)")},
answer AS (
    SELECT 'neighbours' AS method, id, city FROM by_neighbours
    UNION ALL SELECT 'centroid', id, city FROM by_centroid
    UNION ALL SELECT 'boundary', id, lower(trim(arg_min_null(name, relation_id), ' ')) FROM pair GROUP BY id)
SELECT method, (SELECT count(*) FROM asked) AS tested, count(city) AS answered,
       count(*) FILTER (city = label) AS correct
FROM (SELECT unnest(['neighbours', 'centroid', 'boundary']) AS method)
LEFT JOIN (FROM answer JOIN asked USING (id)) USING (method) GROUP BY method
"""
