"""Point-in-polygon queries against city boundaries, using the exact even-odd rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions import tags
from brewatlas.functions.coordinates import to_degrees
from brewatlas.functions.text import normalize_text
from brewatlas.jobs.indexes import assign_nodes
from brewatlas.operators.areas import Areas
from brewatlas.operators.boundaries import find_shared_borders, with_vertices
from brewatlas.operators.elements import (
    breweries,
    cities,
    members,
    select_distinct_nodes,
)
from brewatlas.operators.graphs import connected_components
from brewatlas.operators.nearest import find_nearest_segment, find_segments_within
from brewatlas.operators.overlaps import find_overlaps, count_shared_points
from brewatlas.sources.tables import read_map
from brewatlas.workspace import save, new_scratch_path

# In units of 1e-7 degrees.
NEAR_BORDER = 20_000

RICH_CITY_BREWERIES = 5


def brewery_city_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each brewery to every city that contains it, handling concave polygons, holes and multipolygons."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    return areas.with_labels(areas.locate(breweries(elements))).select(
        "brewery_id", "relation_id", "name"
    )


def node_city_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node with the number of cities that contain it and the lowest relation ID among them."""
    return assign_nodes(
        read_map(spark, data_dir), new_scratch_path(spark, "node_cities")
    )


def brewery_counts_by_admin_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breweries in each closed administrative area, from neighbourhoods to countries."""
    elements = read_map(spark, data_dir)
    return Areas.of_map(elements, tags.ALL_LEVELS).tally(
        breweries(elements), breweries="count(1)"
    )


def brewery_outline_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each brewery mapped as a way or relation to a city, using the centroid of its nodes."""
    elements = read_map(spark, data_dir)
    outlines = save(
        elements.filter("type IN ('way', 'relation')")
        .filter(tags.matches_any_rule([*tags.BREWERY_RULES, tags.BUILDING_RULE]))
        .select("type", "id", "members")
        .distinct()
    ).frame
    ways = (
        members(outlines.filter("type = 'relation'"), "way", "way_id")
        .drop("member_pos")
        .union(outlines.filter("type = 'way'").selectExpr("type", "id", "id AS way_id"))
    )
    centroids = save(
        with_vertices(elements, save(ways))
        .selectExpr("type", "id", "inline(vertices)")
        .drop("pos")
        .distinct()
        .groupBy("type", "id")
        .agg(expr("avg(x) AS x"), expr("avg(y) AS y"))
    )
    areas = Areas.of_map(elements)
    return (
        outlines.join(centroids.frame, ["type", "id"], "left")
        .join(
            areas.with_labels(areas.first_around(centroids, "type", "id")),
            ["type", "id"],
            "left",
        )
        .selectExpr(
            "type",
            "id",
            f"{to_degrees('y')} AS lat",
            f"{to_degrees('x')} AS lon",
            "relation_id",
            "name",
        )
    )


def breweries_outside_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries outside all closed city boundaries, with the nearest city and its distance in 1e-7 degrees."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    points = save(breweries(elements))
    unmatched = save(
        points.frame.join(areas.locate(points), "brewery_id", "left_anti")
    ).frame
    nearest = areas.with_labels(
        find_nearest_segment(unmatched, "brewery_id", areas.edges, "relation_id")
    )
    return unmatched.join(nearest, "brewery_id", "left").select(
        "brewery_id", "relation_id", "name", "distance"
    )


def breweries_near_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries within 0.002 degrees of a city boundary.

    Boundary simplification or a coarse grid could assign these to the wrong side.
    """
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    points = save(breweries(elements))
    inside = areas.locate(points).selectExpr(
        "brewery_id", "relation_id", "true AS inside"
    )
    return (
        find_segments_within(
            points, "brewery_id", areas.edges, "relation_id", NEAR_BORDER
        )
        .join(inside, ["brewery_id", "relation_id"], "left")
        .selectExpr(
            "brewery_id", "relation_id", "distance", "inside IS NOT NULL AS inside"
        )
    )


def city_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes in each city whose city tag matches its name exactly, only after normalization, or not at all."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    tagged_nodes = select_distinct_nodes(
        elements.filter(f"{tags.CITY_TAG} IS NOT NULL"), f"{tags.CITY_TAG} AS tag"
    )
    match_expr = f"if(tag = name, 'same', if({normalize_text('tag')} = {normalize_text('name')}, 'similar', 'different'))"
    return (
        areas.with_labels(
            areas.locate(tagged_nodes).groupBy("relation_id", "tag").count()
        )
        .selectExpr("*", f"{match_expr} AS verdict")
        .groupBy("relation_id", "name")
        .agg(
            expr("sum(count) AS tagged"),
            *(
                expr(f"sum(if(verdict = '{match_type}', count, 0)) AS {match_type}")
                for match_type in ("same", "similar", "different")
            ),
        )
    )


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with duplicate names, each with its own brewery count and the count when grouped by name."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    all_cities = save(cities(elements)).frame
    pairs = save(
        areas.with_labels(areas.locate(breweries(elements))).select(
            "brewery_id", "relation_id", "name"
        )
    ).frame
    duplicate_names = save(
        all_cities.selectExpr("name AS shared_name", "true AS is_city")
        .union(
            pairs.select("name", "brewery_id").distinct().selectExpr("name", "false")
        )
        .groupBy("shared_name")
        .agg(
            expr("count_if(is_city) AS namesakes"),
            expr("count_if(NOT is_city) AS name_breweries"),
        )
        .filter("namesakes > 1")
    )
    return (
        all_cities.join(duplicate_names.for_join(), expr("name <=> shared_name"))
        .join(pairs.groupBy("relation_id").count(), "relation_id", "left")
        .selectExpr(
            "relation_id",
            "name",
            "namesakes",
            "nvl(count, 0) AS own_breweries",
            "name_breweries",
        )
    )


def city_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping cities, with their intersection area and the number of double-counted breweries."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    shared_counts = count_shared_points(areas, breweries(elements), "brewery_id")
    pairs = find_overlaps(areas).join(shared_counts, ["a", "b"], "left")
    return pairs.selectExpr(
        "a AS relation_a", "b AS relation_b", "area", "nvl(points, 0) AS breweries"
    )


def node_counts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagged nodes per city. Nodes away from boundaries are pre-aggregated by tile, with no loss of accuracy."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    aggregated_points = areas.index.bundle(
        select_distinct_nodes(elements.filter("size(tags) > 0"))
    )
    return areas.tally(aggregated_points, nodes="sum(points)").drop("admin_level")


def city_brewery_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area, excluding holes, and breweries per square kilometre of each city with a closed boundary."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    surface_areas = areas.surface_km2()
    return (
        areas.tally(breweries(elements), breweries="count(1)")
        .join(surface_areas, "relation_id", "left")
        .fillna({"area_km2": 0})
        .selectExpr(
            "relation_id",
            "name",
            "breweries",
            "area_km2",
            "try_divide(breweries, area_km2) AS per_km2",
        )
    )


def brewery_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities with at least five breweries into regions: the connected components formed by shared borders."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    pairs = save(
        areas.locate(breweries(elements)).select("brewery_id", "relation_id")
    ).frame
    eligible_cities = save(
        pairs.groupBy("relation_id")
        .agg(expr("count(1) AS breweries"))
        .filter(f"breweries >= {RICH_CITY_BREWERIES}")
    )

    # Linking each city on a shared border segment to the first one connects them all without generating every pair.
    shared_borders = find_shared_borders(
        areas.all_edges.join(eligible_cities.for_join(), "relation_id", "left_semi")
    )
    graph_edges = shared_borders.select("first_id", "relation_id").union(
        eligible_cities.frame.select("relation_id", "relation_id")
    )
    regions = save(
        connected_components(graph_edges.toDF("a", "b")).toDF(
            "relation_id", "region_id"
        )
    )
    region_sizes = save(
        regions.frame.selectExpr("region_id", "true AS is_city")
        .union(
            pairs.join(regions.for_join(), "relation_id")
            .select("region_id", "brewery_id")
            .distinct()
            .selectExpr("region_id", "false")
        )
        .groupBy("region_id")
        .agg(
            expr("count_if(is_city) AS region_cities"),
            expr("count_if(NOT is_city) AS region_breweries"),
        )
    )
    return (
        regions.frame.join(eligible_cities.for_join(), "relation_id")
        .join(region_sizes.for_join(), "region_id")
        .select(
            "relation_id", "breweries", "region_id", "region_cities", "region_breweries"
        )
    )
