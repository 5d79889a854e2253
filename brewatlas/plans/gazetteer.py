"""Queries on the gazetteer, including joins with map and check-in data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.jobs.loads import load_gazetteer
from brewatlas.operators.areas import Areas
from brewatlas.operators.elements import breweries
from brewatlas.operators.gazetteer import (
    LOOKUP_COLUMNS,
    get_city_locations,
    compute_city_weights,
    parse_features,
)
from brewatlas.operators.sampling import sample_weighted
from brewatlas.sources.geojson import read_features
from brewatlas.sources.tables import (
    gazetteer_path,
    read_allowed_history,
    read_lookup,
    read_map,
    read_table,
)
from brewatlas.workspace import save, new_scratch_path

DEFAULT_DRAWS = 100_000
DEFAULT_SEED = 42


def city_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the gazetteer and store it as a lookup table of features keyed by city ID."""
    lookup = load_gazetteer(
        spark, gazetteer_path(spark, data_dir), new_scratch_path(spark, "gazetteer")
    )
    return lookup.select(*LOOKUP_COLUMNS)


def city_weights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight gazetteer features by population, excluding incomplete and low-population features."""
    return compute_city_weights(
        parse_features(read_features(spark, gazetteer_path(spark, data_dir)))
    )


def weighted_city_sample(
    spark: SparkSession,
    data_dir: str,
    draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample cities with replacement in proportion to their weight, each with a uniformly sampled style."""
    weights = compute_city_weights(
        parse_features(read_table(spark, data_dir, "city_features"))
    )
    styles = (
        read_table(spark, data_dir, "beer_styles")
        .filter("style <> ''")
        .distinct()
        .selectExpr("*", "1 AS weight")
    )
    sampled_cities = sample_weighted(
        spark.range(1, draws + 1).toDF("draw_no"), weights, "city_id", seed
    )
    return sample_weighted(sampled_cities, styles, "style", seed, stream=1)


def breweries_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries per 100,000 inhabitants for cities that contain a gazetteer place with a known population."""
    elements = read_map(spark, data_dir)
    places = get_city_locations(read_lookup(spark, data_dir)).filter(
        "population IS NOT NULL"
    )
    totals = Areas.of_map(elements).tally(
        places.unionByName(breweries(elements), allowMissingColumns=True),
        places="count(city_id)",
        population="sum(cast(population AS decimal(28, 0)))",
        breweries="count(brewery_id)",
    )
    return totals.filter("places > 0").selectExpr(
        "relation_id",
        "name",
        "places",
        "try_cast(population AS bigint) AS population",
        "breweries",
        "try_divide(1e5 * breweries, population) AS per_100k",
    )


def checkins_per_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed check-in count, brewery count and their ratio for each city with a closed boundary."""
    elements = read_map(spark, data_dir)
    checkin_counts = read_allowed_history(spark, data_dir).groupBy("city_id").count()
    places = get_city_locations(read_lookup(spark, data_dir)).join(
        checkin_counts, "city_id"
    )
    points = places.unionByName(breweries(elements), allowMissingColumns=True)
    return (
        Areas.of_map(elements)
        .tally(points, checkins="sum(count)", breweries="count(brewery_id)")
        .selectExpr(
            "relation_id",
            "name",
            "checkins",
            "breweries",
            "try_divide(checkins, breweries) AS per_brewery",
        )
    )


def unknown_city_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins whose city ID is missing from the gazetteer or whose city name does not match it."""
    checkins_by_city = (
        read_table(spark, data_dir, "checkin_history")
        .filter("city_id IS NOT NULL")
        .groupBy("city_id", "city_name")
    )
    lookup = save(
        read_lookup(spark, data_dir).selectExpr(
            "city_id", "feature_no", "name AS known_name"
        )
    )
    return (
        checkins_by_city.agg(expr("count(1) AS checkins"))
        .join(lookup.for_join(), "city_id", "left")
        .filter("feature_no IS NULL OR NOT city_name <=> known_name")
        .selectExpr(
            "city_id",
            "city_name",
            "nvl2(feature_no, 'other_name', 'unknown_id') AS problem",
            "known_name",
            "checkins",
        )
    )


def checkin_share_vs_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weighted city's observed check-in count with the count expected from its share of total weight."""
    weights = compute_city_weights(
        parse_features(read_table(spark, data_dir, "city_features"))
    )
    city_totals = save(
        weights.groupBy("city_id")
        .agg(expr("sum(cast(weight AS decimal(28, 0))) AS weight"))
        .join(
            read_table(spark, data_dir, "checkin_history").groupBy("city_id").count(),
            "city_id",
            "left",
        )
        .selectExpr("city_id", "weight", "nvl(count, 0) AS checkins"),
        per_weight="nvl(try_divide(sum(checkins), double(sum(weight))), 0)",
    )
    expected_expr = f"double(weight) * {city_totals.metrics['per_weight']!r}D"
    return city_totals.frame.selectExpr(
        "city_id",
        "try_cast(weight AS bigint) AS weight",
        "checkins",
        f"{expected_expr} AS expected",
        f"try_divide(checkins, {expected_expr}) AS ratio",
    )
