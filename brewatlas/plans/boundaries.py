"""Queries on city boundaries: members, edges and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import DECIMAL_ENDPOINTS, to_degrees
from brewatlas.operators.areas import Areas
from brewatlas.operators.boundaries import (
    get_border_members,
    city_edges,
    extract_edges,
    find_shared_borders,
    select_ways_by_id,
    build_way_geometries,
)
from brewatlas.operators.elements import (
    select_admin_relations,
    cities,
    members,
    select_nodes,
)
from brewatlas.operators.ordering import get_top_n_per_group
from brewatlas.operators.segments import vertex_degrees
from brewatlas.operators.thinning import simplify_lines
from brewatlas.sources.tables import read_map
from brewatlas.workspace import save


def city_boundary_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's way members, with a flag for whether the way exists in the map."""
    elements = read_map(spark, data_dir)
    border_members = get_border_members(elements)
    existing_ways = save(
        select_ways_by_id(elements, border_members)
        .selectExpr("way_id", "true AS found")
        .distinct()
    )
    return border_members.frame.join(
        existing_ways.for_join(), "way_id", "left"
    ).selectExpr(
        "relation_id", "member_pos", "name", "way_id", "found IS NOT NULL AS found"
    )


def city_boundary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's distinct border segments, with a flag for whether the border is closed."""
    areas = Areas.of_map(read_map(spark, data_dir))
    edges = areas.with_closed_flag(areas.with_labels(areas.all_edges))
    return edges.selectExpr("relation_id", *DECIMAL_ENDPOINTS, "name", "closed")


def city_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's centre node and the mean of its border vertices, and whether each lies inside the city."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements)
    node_members = save(
        members(
            select_admin_relations(elements).select("relation_id", "members"),
            "node",
            "node_id",
        )
    )
    member_locations = select_nodes(elements).join(node_members.for_join(), "node_id")
    centres = get_top_n_per_group(member_locations, "relation_id", "member_pos", 1)
    vertex_means = (
        vertex_degrees(areas.all_edges)
        .groupBy("relation_id")
        .agg(expr("avg(x) AS x"), expr("avg(y) AS y"))
    )
    points = save(
        centres.selectExpr("relation_id AS owner", "node_id", "x", "y").union(
            vertex_means.selectExpr("relation_id", "NULL", "x", "y")
        )
    )
    centre_summary = (
        points.frame.selectExpr(
            "owner AS relation_id", "node_id", "x", "y", "false AS inside"
        )
        .union(
            areas.locate(points, only_in="owner").selectExpr(
                "owner", "node_id", "x", "y", "true"
            )
        )
        .groupBy("relation_id")
        .agg(
            expr("max(node_id) AS centre_id"),
            expr(f"max({to_degrees('y')}) FILTER (WHERE node_id IS NULL) AS mean_lat"),
            expr(f"max({to_degrees('x')}) FILTER (WHERE node_id IS NULL) AS mean_lon"),
            expr("max(inside) FILTER (WHERE node_id IS NOT NULL) AS centre_inside"),
            expr("max(inside) FILTER (WHERE node_id IS NULL) AS mean_inside"),
        )
    )
    return areas.with_closed_flag(
        cities(elements).join(centre_summary, "relation_id", "left")
    ).selectExpr(
        "relation_id",
        "name",
        "centre_id",
        "mean_lat",
        "mean_lon",
        "if(closed, centre_inside, NULL) AS centre_inside",
        "if(closed, mean_inside, NULL) AS mean_inside",
    )


def boundary_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's missing ways and nodes, and whether its border is closed and so usable for counting."""
    elements = read_map(spark, data_dir)
    border_members = get_border_members(elements)
    ways = select_ways_by_id(elements, border_members).distinct()
    way_geometries = save(
        ways.join(
            build_way_geometries(elements, border_members), "way_id", "left"
        ).selectExpr(
            "way_id",
            "true AS found",
            "vertices",
            "array_except(array_compact(node_ids), nvl(vertices.node_id, array())) AS missing",
        )
    )
    distinct_ways = (
        border_members.frame.filter("way_id IS NOT NULL")
        .select("relation_id", "way_id")
        .distinct()
    )
    resolved_ways = distinct_ways.join(way_geometries.for_join(), "way_id", "left")
    metrics = (
        resolved_ways.selectExpr(
            "relation_id",
            "stack(2, 'ways', 1L, 'missing_ways', nvl2(found, 0L, 1L)) AS (figure, n)",
        )
        .union(
            resolved_ways.selectExpr("relation_id", "explode(missing)")
            .distinct()
            .selectExpr("relation_id", "'missing_nodes'", "1L")
        )
        .union(
            vertex_degrees(extract_edges(resolved_ways, "relation_id")).selectExpr(
                "relation_id", "stack(2, 'ends', degree, 'odd_ends', degree % 2)"
            )
        )
    )
    metric_names = ["ways", "missing_ways", "missing_nodes", "ends", "odd_ends"]
    agg_exprs = [
        expr(f"sum(if(figure = '{name}', n, 0)) AS {name}") for name in metric_names
    ]
    return (
        cities(elements)
        .join(metrics.groupBy("relation_id").agg(*agg_exprs), "relation_id", "left")
        .fillna(0, metric_names)
        .selectExpr(
            "relation_id",
            "name",
            "ways",
            "missing_ways",
            "missing_nodes",
            "ends div 2 AS edges",
            "odd_ends",
            "CASE WHEN ends = 0 THEN 'empty' WHEN odd_ends > 0 THEN 'open' ELSE 'closed' END AS status",
        )
    )


def city_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of cities that share border edges, with the length of the shared border."""
    edges = save(city_edges(read_map(spark, data_dir), "relation_id")).frame
    shared_borders = save(find_shared_borders(edges))
    return (
        shared_borders.frame.withColumnRenamed("relation_id", "relation_a")
        .join(
            shared_borders.for_join().selectExpr(
                "stretch", "relation_id AS relation_b"
            ),
            "stretch",
        )
        .filter("relation_a < relation_b")
        .groupBy("relation_a", "relation_b")
        .agg(
            expr("sum(shared_edges) AS shared_edges"),
            expr("sum(border_km) AS border_km"),
        )
    )


def boundary_ways_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each border way to the fewest vertices that keep it within 0.0005 degrees of the original."""
    elements = read_map(spark, data_dir)
    return simplify_lines(build_way_geometries(elements, get_border_members(elements)))
