"""Queries that return the rings used by the exact job and measure the error of their approximations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import to_degrees
from brewatlas.operators.areas import Areas
from brewatlas.operators.boundaries import (
    get_border_members,
    extract_edges,
    with_vertices,
)
from brewatlas.operators.elements import breweries
from brewatlas.operators.ordering import get_top_n_per_group
from brewatlas.operators.rings import (
    is_corner,
    build_rings_by_name,
    rings_to_areas,
    get_ring_names,
    assemble_rings,
    simplify_rings,
    sort_by_bearing,
    with_bend_angles,
)
from brewatlas.sources.tables import read_map
from brewatlas.workspace import save

COMPARED_ANGLES = (0, 10, 80)
COMPARED_LEADERS = 15

_VERTEX = (
    "name",
    "pos",
    "node_id",
    f"{to_degrees('y')} AS lat",
    f"{to_degrees('x')} AS lon",
)


def city_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary nodes of each city name as a single ring, in source order."""
    return build_rings_by_name(read_map(spark, data_dir)).selectExpr(*_VERTEX)


def city_rings_simplified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city rings without vertices that bend by less than 5 degrees or duplicate an adjacent vertex."""
    return simplify_rings(build_rings_by_name(read_map(spark, data_dir))).selectExpr(
        *_VERTEX
    )


def city_rings_by_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ring vertex with its position when sorted by bearing from the ring's mean point."""
    return sort_by_bearing(build_rings_by_name(read_map(spark, data_dir))).selectExpr(
        "name",
        "natural_pos AS pos",
        "node_id",
        "pos AS sorted_pos",
        f"{to_degrees('mean_y')} AS mean_lat",
        f"{to_degrees('mean_x')} AS mean_lon",
    )


def simplify_angle_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three simplification angles by vertex count, brewery matches lost or gained, and top-15 stability."""
    elements = read_map(spark, data_dir)

    # Variant 0 is the unsimplified ring. Each variant is a separate area, so one spatial join covers them all.
    predicates = ["true", *map(is_corner, COMPARED_ANGLES)]
    count_exprs = {
        f"kept_{v}": f"count_if({predicate})" for v, predicate in enumerate(predicates)
    }
    vertices = save(with_bend_angles(build_rings_by_name(elements)), **count_exprs)
    variants = vertices.frame.selectExpr(
        "*", f"posexplode(array({', '.join(predicates)})) AS (variant, kept)"
    ).withColumn("ring", expr(f"ring * {len(predicates)} + variant"))
    rings = rings_to_areas(
        variants.filter("kept"),
        variants.filter("pos = 0").select("ring", "name", "variant"),
    )
    pairs = save(
        rings.with_labels(rings.locate(breweries(elements))).select(
            "brewery_id", "name", "variant"
        )
    ).frame

    # `held` is a bitmask: bit v is set if variant v contains the (brewery_id, name) or (rank, name) pair.
    variant_mask = expr("bit_or(shiftleft(1, variant)) AS held")
    top_cities = get_top_n_per_group(
        pairs.groupBy("variant", "name").count(),
        "variant",
        "count DESC, name NULLS LAST",
        COMPARED_LEADERS,
    )
    masks = (
        pairs.groupBy("brewery_id", "name")
        .agg(variant_mask)
        .selectExpr("true AS is_pair", "held")
        .union(
            top_cities.groupBy("rank", "name")
            .agg(variant_mask)
            .selectExpr("false", "held")
        )
    )
    report_exprs = [
        f"""struct(
            {angle} AS angle,
            {vertices.rows}L AS vertices_before,
            {vertices.metrics[f"kept_{v}"]}L AS vertices_after,
            count_if(is_pair AND getbit(held, 0) > getbit(held, {v})) AS lost,
            count_if(is_pair AND getbit(held, 0) < getbit(held, {v})) AS gained,
            count_if(NOT is_pair AND getbit(held, 0) <> getbit(held, {v})) = 0 AS same_top)"""
        for v, angle in enumerate(COMPARED_ANGLES, start=1)
    ]
    return masks.selectExpr(f"array({', '.join(report_exprs)}) AS reports").selectExpr(
        "inline(reports)"
    )


def ring_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brewery counts per city name across source-order rings, angle-sorted rings and exact boundaries."""
    elements = read_map(spark, data_dir)
    members = get_border_members(elements)
    lines = save(with_vertices(elements, members)).frame
    points = save(breweries(elements))
    natural_rings = assemble_rings(lines)
    vertex_columns = ("pos", "block", "x", "y")
    rings = rings_to_areas(
        natural_rings.selectExpr("2 * ring AS ring", *vertex_columns).union(
            sort_by_bearing(natural_rings).selectExpr("2 * ring + 1", *vertex_columns)
        ),
        get_ring_names(natural_rings).selectExpr(
            "stack(2, 2 * ring, 'natural_order', 2 * ring + 1, 'angle_order') AS (ring, method)",
            "name",
        ),
    )
    cities = Areas(
        extract_edges(lines, "relation_id"),
        labels=members.frame.select("relation_id", "name"),
    )
    exact_matches = (
        cities.with_labels(cities.locate(points))
        .select("name", "brewery_id")
        .distinct()
    )
    return (
        rings.tally(points, breweries="count(1)")
        .select("name", "method", "breweries")
        .union(exact_matches.selectExpr("name", "'by_edges'", "1L"))
        .groupBy("name")
        .agg(
            *(
                expr(f"sum(if(method = '{method}', breweries, 0)) AS {method}")
                for method in ("natural_order", "angle_order", "by_edges")
            )
        )
    )
