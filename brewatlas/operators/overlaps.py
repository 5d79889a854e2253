"""Find and measure overlaps between pairs of areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import UNITS_PER_DEGREE
from brewatlas.functions.geometry import ENDPOINT_COLUMNS
from brewatlas.operators.areas import Areas, Points
from brewatlas.operators.ordering import CUMULATIVE_FRAME
from brewatlas.operators.tiles import OWN_BOX
from brewatlas.workspace import save

# In square degrees. Smaller overlaps are floating-point error where two areas share a border but not its vertices.
MIN_OVERLAP_AREA = 1e-10

_PAIR_KEYS = ["tile", "a", "b"]


def find_overlaps(areas: Areas) -> DataFrame:
    """Return the keys a < b of overlapping closed areas, and their intersection `area` in square degrees.

    Two areas are compared only in the tiles they share. Each such tile is split into vertical slabs wherever a segment
    ends, leaves the tile or crosses a segment of the other area. Within a slab the intersection is a set of trapezoids,
    so its height at the slab's midline gives its exact area. This requires areas without self-intersections.
    """
    index_entries = (
        areas.index.saved()
        .frame.selectExpr("tile", "area", *ENDPOINT_COLUMNS, *OWN_BOX)
        .filter("x1 < x2")
    )
    tile_areas = save(index_entries.select("tile", "area").distinct()).frame
    pairs = (
        tile_areas.toDF("tile", "a")
        .join(tile_areas.toDF("tile", "b"), "tile")
        .filter("a < b")
    )
    segments = save(
        pairs.selectExpr(*_PAIR_KEYS, "stack(2, a, b) AS area")
        .join(index_entries, ["tile", "area"])
        .selectExpr(
            *_PAIR_KEYS,
            "area = a AS of_a",
            "greatest(x1, west) - west AS from_x",
            "least(x2, east) - west AS to_x",
            "(y2 - y1) / (x2 - x1) AS slope",
            "y1 - south + (y2 - y1) / (x2 - x1) * (west - x1) AS base",
            "north - south AS top",
        )
    ).frame
    other_segments = segments.filter("NOT of_a").selectExpr(
        *_PAIR_KEYS, "struct(from_x, to_x, slope, base) AS other"
    )
    crossings = (
        segments.filter("of_a")
        .join(other_segments, _PAIR_KEYS)
        .withColumn("x", expr("try_divide(other.base - base, slope - other.slope)"))
        .filter("x > greatest(from_x, other.from_x) AND x < least(to_x, other.to_x)")
    )
    segment_breakpoints = "double(from_x), double(to_x), try_divide(-base, slope), try_divide(top - base, slope)"
    slabs = (
        segments.selectExpr("*", f"stack(4, {segment_breakpoints}) AS x")
        .filter("x BETWEEN from_x AND to_x")
        .select(*_PAIR_KEYS, "x")
        .union(crossings.select(*_PAIR_KEYS, "x"))
        .selectExpr(
            "*",
            f"lead(x) OVER (PARTITION BY {', '.join(_PAIR_KEYS)} ORDER BY x) - x AS width",
        )
        .filter("width > 0")
        .selectExpr(*_PAIR_KEYS, "x", "x + width / 2 AS middle", "width")
    )
    slab_window = f"PARTITION BY {', '.join(_PAIR_KEYS)}, x ORDER BY y"
    inside_both = " AND ".join(
        f"count_if({area_filter}) OVER ({slab_window} {CUMULATIVE_FRAME}) % 2 = 1"
        for area_filter in ("of_a", "NOT of_a")
    )
    return (
        slabs.join(segments, _PAIR_KEYS)
        .filter("from_x <= x AND x < to_x")
        .selectExpr("*", "greatest(0, least(top, base + slope * middle)) AS y")
        .selectExpr(
            "a",
            "b",
            f"if({inside_both}, width * (nvl(lead(y) OVER ({slab_window}), top) - y), 0) AS area",
        )
        .groupBy("a", "b")
        .agg(expr(f"sum(area) / {UNITS_PER_DEGREE**2} AS area"))
        .filter(f"area > {MIN_OVERLAP_AREA}")
    )


def count_shared_points(areas: Areas, points: Points, point_id: str) -> DataFrame:
    """Return the keys a < b of closed areas that contain a common point, and the number of shared `points`."""
    matches = save(areas.locate(points).select(point_id, areas.key)).frame
    pairs = (
        matches.toDF(point_id, "a")
        .join(matches.toDF(point_id, "b"), point_id)
        .filter("a < b")
    )
    return pairs.groupBy("a", "b").agg(expr("count(1) AS points"))
