"""Infer a position's city from nearby city tags, without using boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.random import uniform
from brewatlas.functions.tags import RAW_CITY_TAG
from brewatlas.functions.text import normalize_text
from brewatlas.operators.elements import HAS_REAL_POSITION, select_distinct_nodes
from brewatlas.operators.nearest import find_nearest_points
from brewatlas.operators.ordering import get_top_n_per_group

LABEL = f"nullif({normalize_text(RAW_CITY_TAG)}, '')"
HAS_LABEL = f"nvl(trim({RAW_CITY_TAG}), '') <> ''"

NUM_NEIGHBOURS = 5


def get_labelled_locations(elements: DataFrame) -> DataFrame:
    """Return the nodes that have a city tag, with columns node_id, x, y and label."""
    return select_distinct_nodes(
        elements.filter(f"{HAS_REAL_POSITION} AND {HAS_LABEL}"), f"{LABEL} AS label"
    )


def sample_locations(locations: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each location with probability `fraction`, deterministically from its id and the seed."""
    return locations.filter(f"{uniform('node_id', seed)} < {fraction}")


def by_neighbours(
    queries: DataFrame, query_id: str, locations: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Add the most common `city` among the `k` nearest locations, and its `votes` (null and 0 if there are none).

    Ties are broken in favour of the label with the nearest neighbour.
    """
    vote_counts = (
        find_nearest_points(
            queries.select(query_id, "x", "y"), query_id, locations, "node_id", k
        )
        .groupBy(query_id, expr("label AS city"))
        .agg(expr("int(count(1)) AS votes"), expr("min(rank) AS nearest"))
    )
    predictions = get_top_n_per_group(
        vote_counts, query_id, "votes DESC, nearest", 1
    ).select(query_id, "city", "votes")
    return queries.join(predictions, query_id, "left").fillna({"votes": 0})


def by_centroid(queries: DataFrame, query_id: str, locations: DataFrame) -> DataFrame:
    """Add the `city` with the nearest centroid, the `distance` to it in degrees, and its location count (`support`)."""
    centroids = locations.groupBy(expr("label AS city")).agg(
        expr("avg(x) AS x"), expr("avg(y) AS y"), expr("count(1) AS support")
    )
    predictions = find_nearest_points(
        queries.select(query_id, "x", "y"), query_id, centroids, "city"
    ).selectExpr(query_id, "city", "distance / 1e7 AS distance", "support")
    return queries.join(predictions, query_id, "left")
