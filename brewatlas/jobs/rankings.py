"""Jobs that rank the cities of a map extract by exact brewery count."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr

from brewatlas.functions.tags import BREWERY_RULES, CITY_TAG
from brewatlas.operators.areas import Areas
from brewatlas.operators.elements import breweries
from brewatlas.operators.ordering import SortOrder, get_top_n, with_rank
from brewatlas.operators.rings import (
    DEFAULT_ANGLE,
    build_rings_by_name,
    rings_to_areas,
    get_ring_names,
    simplify_rings,
)
from brewatlas.sources.elements import read_extract
from brewatlas.workspace import save, small_tasks

TOP_CITIES = 25

log = logging.getLogger(__name__)


def order_by_count_desc() -> SortOrder:
    """Return the sort order shared by all name rankings: count descending, then name with nulls last."""
    return [desc("count"), asc_nulls_last("name")]


def rank_by_rings(
    spark: SparkSession,
    extract_path: str,
    angle: int = DEFAULT_ANGLE,
    limit: int = TOP_CITIES,
    rules: Iterable[str] = BREWERY_RULES,
) -> DataFrame:
    """Log and return the top city names (rank, name, count) by breweries inside their simplified rings."""
    elements = read_extract(spark, extract_path)
    with small_tasks(elements):
        vertices = build_rings_by_name(elements)
        rings = rings_to_areas(
            simplify_rings(vertices, angle), get_ring_names(vertices)
        )
        counts = rings.with_labels(
            rings.locate(breweries(elements, rules=rules)).groupBy("ring").count()
        )
        return _log_ranking(
            get_top_n(counts.select("name", "count"), order_by_count_desc(), limit),
            limit,
        )


def rank_by_borders(
    elements: DataFrame, rules: Iterable[str] = BREWERY_RULES, limit: int = TOP_CITIES
) -> DataFrame:
    """Log and return the top city names (rank, name, count) by distinct breweries inside their closed boundaries."""
    cities = Areas.of_map(elements)
    matches = cities.with_labels(cities.locate(breweries(elements, rules=rules)))
    counts = matches.select("name", "brewery_id").distinct().groupBy("name").count()
    return _log_ranking(get_top_n(counts, order_by_count_desc(), limit), limit)


def rank_by_tag_or_boundary(
    spark: SparkSession, extract_path: str, rules: Iterable[str] = BREWERY_RULES
) -> DataFrame:
    """Count breweries by city tag, falling back to the names of the containing cities when the tag is missing.

    Returns name, tagged, inferred, count and rank for every name, and logs the top entries.
    """
    elements = read_extract(spark, extract_path)
    with small_tasks(elements):
        cities = Areas.of_map(elements)
        points = save(breweries(elements, f"{CITY_TAG} AS city_tag", rules=rules)).frame
        inferred = cities.with_labels(
            cities.locate(points.filter("city_tag IS NULL"))
        ).select("brewery_id", "name")
        counts = (
            points.selectExpr("city_tag AS name", "true AS own")
            .union(inferred.distinct().selectExpr("name", "false"))
            .filter("name IS NOT NULL")
            .groupBy("name")
            .agg(
                expr("count_if(own) AS tagged"),
                expr("count_if(NOT own) AS inferred"),
                expr("count(1) AS count"),
            )
        )
        return _log_ranking(with_rank(counts, order_by_count_desc()), TOP_CITIES)


def _log_ranking(ranking: DataFrame, limit: int) -> DataFrame:
    for rank, name, count in sorted(
        ranking.filter(f"rank <= {limit}").select("rank", "name", "count").collect()
    ):
        log.info("%3d. %s: %d", rank, "(no name)" if name is None else name, count)
    return ranking
