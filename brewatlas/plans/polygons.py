"""Queries that build polygons and rings from unordered boundary edges and repair invalid boundaries."""

from pyspark.sql import DataFrame, SparkSession

from brewatlas.functions.coordinates import (
    DECIMAL_ENDPOINTS,
    to_decimal_lat,
    to_decimal_lon,
)
from brewatlas.operators.areas import Areas
from brewatlas.operators.boundaries import city_edges
from brewatlas.operators.elements import breweries
from brewatlas.operators.faces import (
    find_bridges_and_dangles,
    build_polygon_rings,
    polygons,
    stitch_rings,
)
from brewatlas.operators.repair import repair_boundaries
from brewatlas.sources.tables import read_map, read_table

_POSITION = (f"{to_decimal_lat('y')} AS lat", f"{to_decimal_lon('x')} AS lon")


def city_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygonize the boundary edges of each city name and return each polygon's area, edges and bounding box."""
    return polygons(city_edges(read_map(spark, data_dir), "name"), "name").selectExpr(
        "name",
        "polygon_no",
        "area",
        "edges",
        f"{to_decimal_lat('min_y')} AS min_lat",
        f"{to_decimal_lon('min_x')} AS min_lon",
        f"{to_decimal_lat('max_y')} AS max_lat",
        f"{to_decimal_lon('max_x')} AS max_lon",
    )


def city_polygon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon geometry of each city name, with one row per shell or hole vertex."""
    rings = build_polygon_rings(city_edges(read_map(spark, data_dir), "name"), "name")
    return rings.selectExpr(
        "name", "polygon_no", "ring_no", "is_hole", "pos", *_POSITION
    )


def boundary_loose_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dangles and bridges in city boundaries, which polygonization discards."""
    discarded_edges = find_bridges_and_dangles(
        city_edges(read_map(spark, data_dir), "relation_id")
    )
    return discarded_edges.selectExpr("relation_id", *DECIMAL_ENDPOINTS, "kind")


def boundary_rings_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch unordered or reversed boundary ways into ordered, counter-clockwise rings for rendering or export."""
    rings = stitch_rings(city_edges(read_map(spark, data_dir), "relation_id"))
    return rings.selectExpr("relation_id", "ring_no", "pos", *_POSITION)


def boundary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unclosed and self-intersecting city boundaries into polygons, with one row per shell or hole vertex."""
    return _build_repaired_rings(read_map(spark, data_dir))


def draft_boundary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair draft boundaries that contain loops, outlier nodes, duplicate edges and many gaps into polygons."""
    return _build_repaired_rings(read_table(spark, data_dir, "draft_elements"))


def repaired_city_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defects, repair status and post-repair brewery count of each city with an invalid boundary."""
    elements = read_map(spark, data_dir)
    repair_result = repair_boundaries(city_edges(elements, "relation_id", "name"))
    counts = Areas(repair_result.border).tally(
        breweries(elements), breweries="count(1)"
    )
    return repair_result.faults.frame.join(counts, "relation_id", "left").selectExpr(
        "relation_id",
        "name",
        "odd_ends",
        "gaps",
        "crossings",
        "breweries IS NOT NULL AS repaired",
        "breweries",
    )


def _build_repaired_rings(elements: DataFrame) -> DataFrame:
    repair_result = repair_boundaries(city_edges(elements, "relation_id", "name"))
    return (
        repair_result.rings()
        .join(repair_result.faults.for_join(), "relation_id")
        .selectExpr(
            "relation_id",
            "name",
            "gaps",
            "crossings",
            "shell_no",
            "ring_no",
            "is_hole",
            "pos",
            *_POSITION,
        )
    )
