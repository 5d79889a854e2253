"""Index points and areas on the equal-area hexagon grid. A resolution is either a number or a column name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions import hexgrid
from brewatlas.functions.evaluation import once
from brewatlas.functions.geometry import EARTH_RADIUS_M
from brewatlas.operators.ordering import toggles_to_intervals
from brewatlas.operators.segments import labels, interpolate_points, reverse_if


def explode_resolutions(rows: DataFrame, resolutions: Iterable[int]) -> DataFrame:
    """Explode each row into one row per `resolution`."""
    resolutions_sql = ", ".join(
        str(hexgrid.validate_resolution(resolution)) for resolution in resolutions
    )
    return rows.selectExpr("*", f"explode(array({resolutions_sql})) AS resolution")


def with_cell(points: DataFrame, resolution: int | str) -> DataFrame:
    """Add the `cell` of each point (x, y)."""
    return _with_grid_coordinates(points, resolution).selectExpr(
        *points.columns, f"{hexgrid.cell_id('col', 'row', resolution)} AS cell"
    )


def with_centre(cells: DataFrame, resolution: int | str) -> DataFrame:
    """Add centre_lat and centre_lon of each `cell`."""
    return cells.selectExpr(
        "*",
        f"{hexgrid.centre_lat('cell', resolution)} AS centre_lat",
        f"{hexgrid.centre_lon('cell', resolution)} AS centre_lon",
    )


def cells_inside(segments: DataFrame, resolution: int | str) -> DataFrame:
    """Return one row per closed area and `cell` whose centre it contains.

    The non-coordinate columns of `segments` identify the area.

    This is a scanline fill: the centres of a grid column share a meridian, and each segment that crosses it toggles
    between inside and outside. Cells are therefore enumerated directly, without point-in-polygon tests.
    """
    area_cols = labels(segments)
    crossing_y = "y1 + (y2 - y1) * (col - west) / (east - west)"
    crossings = (
        reverse_if(segments, "x1 > x2")
        .selectExpr(
            "*",
            f"{hexgrid.to_fractional_column('x1', resolution)} AS west",
            f"{hexgrid.to_fractional_column('x2', resolution)} AS east",
        )
        .selectExpr(
            "*",
            "explode(if(ceil(west) < ceil(east), sequence(ceil(west), ceil(east) - 1), NULL)) AS col",
        )
        .selectExpr(
            *area_cols,
            "col",
            f"floor({hexgrid.to_fractional_row(crossing_y, resolution)}) + 1 AS row",
        )
        .selectExpr(*area_cols, "col", "row + pmod(row - col, 2) AS from_row")
    )
    return (
        toggles_to_intervals(crossings, "from_row")
        .selectExpr(
            *area_cols, "col", "explode(sequence(from_row, until - 2, 2)) AS row"
        )
        .selectExpr(*area_cols, f"{hexgrid.cell_id('col', 'row', resolution)} AS cell")
    )


def compute_cell_cover(segments: DataFrame, resolution: int | str) -> DataFrame:
    """Return the cells that cover each closed area, with `interior` true for those fully inside it.

    Border cells are found by sampling the segments every half side length. Any cell that a segment touches has its
    centre within 1.25 side lengths of a sample point, so it is either that point's cell or one of its neighbours.
    """
    area_cols = labels(segments)
    spacing = f"degrees({hexgrid.side(resolution)} / 2 / {EARTH_RADIUS_M}D) * 1e7"
    neighbourhood_offsets = (
        "stack(7, 0, 0, 2, 0, -2, 0, 1, 1, -1, 1, 1, -1, -1, -1) AS (cols, rows)"
    )
    border_cells = (
        _with_grid_coordinates(interpolate_points(segments, spacing), resolution)
        .selectExpr("*", neighbourhood_offsets)
        .filter(
            f"{hexgrid.distance_in_cell_sides('col + cols - exact_col', 'row + rows - exact_row')} < 1.26"
        )
        .selectExpr(
            *area_cols,
            f"{hexgrid.cell_id('col + cols', 'row + rows', resolution)} AS cell",
            "false AS interior",
        )
    )
    return (
        border_cells.union(cells_inside(segments, resolution).selectExpr("*", "true"))
        .groupBy(*area_cols, "cell")
        .agg(expr("bool_and(interior) AS interior"))
    )


def _with_grid_coordinates(points: DataFrame, resolution: int | str) -> DataFrame:
    """Add each point's fractional exact_col and exact_row, and the col and row of its cell."""
    return (
        points.selectExpr(
            "*",
            once(
                exact_col=hexgrid.to_fractional_column("x", resolution),
                exact_row=hexgrid.to_fractional_row("y", resolution),
            ),
        )
        .selectExpr(
            "*", f"{hexgrid.is_nearest_centre_odd('exact_col', 'exact_row')} AS odd"
        )
        .selectExpr(
            "*",
            once(
                **{
                    axis: hexgrid.round_to_parity(f"exact_{axis}", "odd")
                    for axis in ("col", "row")
                }
            ),
        )
    )
