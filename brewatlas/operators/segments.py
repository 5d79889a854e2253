"""Helpers for DataFrames of segments (x1, y1, x2, y2). All other columns are treated as labels and preserved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import pack_position
from brewatlas.functions.geometry import END, ENDPOINT_COLUMNS, START


def to_undirected_edges(segments: DataFrame) -> DataFrame:
    """Drop zero-length segments, put the smaller endpoint (by latitude, then longitude) first, and deduplicate."""
    return reverse_if(
        segments.filter(f"{START} <> {END}"), f"{START} > {END}"
    ).distinct()


def reverse_if(segments: DataFrame, condition: str) -> DataFrame:
    """Swap the endpoints of the segments that meet the condition."""
    endpoint_exprs = [
        f"if({condition}, {opposite}, {column}) AS {column}"
        for column, opposite in zip(
            ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2]
        )
    ]
    return segments.selectExpr(*labels(segments), *endpoint_exprs)


def labels(segments: DataFrame) -> list[str]:
    """Return the names of the label columns, i.e. all columns except the endpoint coordinates."""
    return [name for name in segments.columns if name not in ENDPOINT_COLUMNS]


def vertex_degrees(edges: DataFrame, key: str = "relation_id") -> DataFrame:
    """Return each area's vertices as key, x, y and `degree`, the number of the area's edges incident to the vertex."""
    endpoints = edges.selectExpr(key, "stack(2, x1, y1, x2, y2) AS (x, y)")
    return endpoints.groupBy(key, "x", "y").agg(expr("count(1) AS degree"))


def interpolate_points(segments: DataFrame, spacing: float | str) -> DataFrame:
    """Explode each segment into evenly spaced points (x, y), so that all of it is within `spacing` / 2 of a point."""
    return (
        segments.selectExpr(
            "*", f"greatest(1, ceil(hypot(x2 - x1, y2 - y1) / ({spacing}))) AS pieces"
        )
        .selectExpr("*", "explode(sequence(1L, pieces)) AS piece")
        .selectExpr(
            *segments.columns,
            "x1 + (x2 - x1) * (piece - 0.5D) / pieces AS x",
            "y1 + (y2 - y1) * (piece - 0.5D) / pieces AS y",
        )
    )


def assign_grid_squares(
    segments: DataFrame, width: int | str, height: int | str, margin: int = 1
) -> DataFrame:
    """Emit each segment at least once for every grid cell (`square`) within `margin` of it.

    Long segments are split into pieces, so the number of cells scales with their length rather than their bounding box.
    """

    def explode_cell_indices(axis: str, cell_size: int | str) -> str:
        endpoints = ", ".join(
            f"{axis}1 + ({axis}2 - {axis}1) * ({piece} / pieces)"
            for piece in ("piece", "(piece - 1)")
        )
        low = f"least({endpoints}) - {margin}"
        high = f"greatest({endpoints}) + {margin}"
        return f"explode(sequence(floor(({low}) / {cell_size}), floor(({high}) / {cell_size})))"

    return (
        segments.selectExpr(
            "*",
            f"ceil(greatest(abs(x2 - x1) / {width}, abs(y2 - y1) / {height}, 1)) AS pieces",
        )
        .selectExpr("*", "explode(sequence(1L, pieces)) AS piece")
        .selectExpr("*", f"{explode_cell_indices('x', width)} AS col")
        .selectExpr("*", f"{explode_cell_indices('y', height)} AS row")
        .selectExpr(*segments.columns, f"{pack_position('col', 'row')} AS square")
    )
