"""Find where an area's edges intersect, and node them by snap rounding so that they meet only at endpoints.

Intersections must be rounded to integer coordinates, which bends their edges and could create new intersections. Snap
rounding (Hobby, 1999) prevents that in one pass. The unit cell around every vertex and intersection is *hot*, and each
edge is routed through the centres of all hot cells that it passes through. All predicates are exact.

Edges are joined on the boxes of an adaptive grid, sized per area from its own edges. A dense box is subdivided
recursively while its edges are short enough to be separated, so a few outliers don't set the box size for the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.geometry import END, ENDPOINT_COLUMNS, START, side_of_segment
from brewatlas.operators.segments import reverse_if, to_undirected_edges
from brewatlas.workspace import save

CROWDED_EDGES = 64

_BOX = ("west", "south", "east", "north")
_OTHER_ENDS = ("x3", "y3", "x4", "y4")
_FAR = 2**31
_IN_BOX = "x >= west AND x < east AND y >= south AND y < north"


def assign_edges_to_boxes(edges: DataFrame, key: str) -> DataFrame:
    """Orient each edge west to east and emit it once per box (west, south, east, north) whose cells it may cross."""
    root_box = (
        f"{bound}L AS {name}" for name, bound in zip(_BOX, (-_FAR, -_FAR, _FAR, _FAR))
    )
    boxed_edges = reverse_if(
        edges.select(key, *ENDPOINT_COLUMNS), "x1 > x2"
    ).selectExpr("*", *root_box)
    # Child boxes are about twice the mean width and height of the edges within the parent box.
    child_size_exprs = [
        f"least({size}, shiftleft(2L, int(ceil(log2(1 + avg(least(abs({axis}2 - {axis}1), {size}))))))) AS {name}"
        for axis, name, size in (
            ("x", "width", "east - west"),
            ("y", "height", "north - south"),
        )
    ]
    finalized_edges = boxed_edges.limit(0)
    while True:
        dense_boxes = save(
            boxed_edges.groupBy(key, *_BOX)
            .agg(expr("count(1) AS edges"), *map(expr, child_size_exprs))
            .filter(
                f"edges > {CROWDED_EDGES} AND (east - west) / width * ((north - south) / height) >= 4"
            )
            .drop("edges")
        )
        if not dense_boxes.rows:
            return finalized_edges.unionByName(boxed_edges)
        finalized_edges = finalized_edges.unionByName(
            boxed_edges.join(dense_boxes.for_join(), [key, *_BOX], "left_anti")
        )
        boxed_edges = save(
            _subdivide_boxes(
                boxed_edges.join(dense_boxes.for_join(), [key, *_BOX]), key
            )
        ).frame


def find_edge_pairs(boxed_edges: DataFrame, key: str) -> DataFrame:
    """Return the pairs of an area's edges that share a box. The second edge has endpoints x3, y3, x4, y4."""
    other_edges = boxed_edges.withColumnsRenamed(
        dict(zip(ENDPOINT_COLUMNS, _OTHER_ENDS))
    )
    return boxed_edges.join(other_edges, [key, *_BOX]).filter(
        "(x1, y1, x2, y2) < (x3 AS x1, y3 AS y1, x4 AS x2, y4 AS y2)"
    )


def find_intersection_cells(boxed_edges: DataFrame, key: str) -> DataFrame:
    """Return the cells (key, box, x, y) where two edges cross, or where one ends in the interior of the other."""

    def build_t_junction_case(endpoint: int, edge: tuple[str, ...]) -> str:
        (x1, y1, x2, y2), x, y = edge, f"x{endpoint}", f"y{endpoint}"
        return f"side{endpoint} = 0 AND double({x} - {x1}) * ({x} - {x2}) + double({y} - {y1}) * ({y} - {y2}) < 0, {x}, {y}"

    def build_intersection_expr(axis: str) -> str:
        """Interpolate between the endpoints by their distances from the other edge. The offset makes `div` floor."""
        start_distance, end_distance = (
            f"CAST(abs(side{endpoint}) AS decimal(20, 0))" for endpoint in (1, 2)
        )
        numerator = f"{end_distance} * (2 * ({axis}1 + {_FAR}) + 1) + {start_distance} * (2 * ({axis}2 + {_FAR}) + 1)"
        return f"({numerator}) div nullif(2 * ({start_distance} + {end_distance}), 0) - {_FAR}"

    orientation_products = ("sign(side1) * sign(side2)", "sign(side3) * sign(side4)")
    cases = [
        f"{' AND '.join(f'{product} < 0' for product in orientation_products)}, {build_intersection_expr('x')}, {build_intersection_expr('y')}",
        *(build_t_junction_case(endpoint, _OTHER_ENDS) for endpoint in (1, 2)),
        *(build_t_junction_case(endpoint, ENDPOINT_COLUMNS) for endpoint in (3, 4)),
    ]
    return (
        find_edge_pairs(boxed_edges, key)
        .selectExpr(
            "*",
            *(
                f"{side_of_segment(f'x{endpoint}', f'y{endpoint}', _OTHER_ENDS)} AS side{endpoint}"
                for endpoint in (1, 2)
            ),
            *(
                f"{side_of_segment(f'x{endpoint}', f'y{endpoint}')} AS side{endpoint}"
                for endpoint in (3, 4)
            ),
        )
        .filter(" AND ".join(f"{product} <= 0" for product in orientation_products))
        .selectExpr(
            key, *_BOX, f"stack({len(cases)}, {', '.join(cases)}) AS (applies, x, y)"
        )
        .filter(f"applies AND {_IN_BOX}")
        .drop("applies")
        .distinct()
    )


def snap_round(
    boxed_edges: DataFrame, intersection_cells: DataFrame, key: str
) -> DataFrame:
    """Return distinct edges that meet only at endpoints, given boxed edges and their `find_intersection_cells`."""
    endpoints = boxed_edges.selectExpr(
        key, *_BOX, *ENDPOINT_COLUMNS, "stack(2, x1, y1, x2, y2) AS (x, y)"
    ).filter(_IN_BOX)
    hot_cells = (
        endpoints.drop(*ENDPOINT_COLUMNS).unionByName(intersection_cells).distinct()
    )
    # A cell includes its west and south sides, so a line that only touches a corner counts only at the south-west one.
    side = side_of_segment("x", "y")
    dx = "(x2 - x1)"
    dy = "(y2 - y1)"
    crosses_cell = f"abs({side}) < ({dx} + abs({dy}) + 1) div 2"
    touches_corner = f"({dx} - {dy}) % 2 = 0 AND {side} = ({dx} - {dy}) div 2"
    edge_window = f"(PARTITION BY {key}, {START}, {END} ORDER BY x - x1 + abs(y - y1))"
    subsegments = (
        boxed_edges.join(hot_cells, [key, *_BOX])
        .filter("x BETWEEN x1 AND x2 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)")
        .filter(f"{crosses_cell} OR {touches_corner}")
        .selectExpr(
            key, "x", "y", *(f"lead({axis}) OVER {edge_window}" for axis in "xy")
        )
    )
    return to_undirected_edges(subsegments.toDF(key, *ENDPOINT_COLUMNS))


def _subdivide_boxes(boxed_edges: DataFrame, key: str) -> DataFrame:
    """Assign edges to child boxes of size (width, height), one grid column at a time and with a one-unit margin."""

    def interpolate_y(x: str, if_vertical: str) -> str:
        return f"if(x1 = x2, {if_vertical}, y1 + (y2 - y1) * ({x} - x1) div (x2 - x1))"

    def explode_box_origins(low: str, high: str, size: str) -> str:
        return f"explode(if({low} <= {high}, sequence({low} - pmod({low}, {size}), {high}, {size}), NULL))"

    y_bounds = f"{interpolate_y('greatest(x1, col - 1)', 'y1')}, {interpolate_y('least(x2, col + width)', 'y2')}"
    return (
        boxed_edges.selectExpr(
            "*",
            f"{explode_box_origins('greatest(x1, west)', 'least(x2, east - 1)', 'width')} AS col",
        )
        .selectExpr(
            "*",
            f"greatest(least({y_bounds}) - 1, least(y1, y2), south) AS lowest",
            f"least(greatest({y_bounds}) + 1, greatest(y1, y2), north - 1) AS highest",
        )
        .selectExpr("*", f"{explode_box_origins('lowest', 'highest', 'height')} AS row")
        .selectExpr(
            key,
            *ENDPOINT_COLUMNS,
            "col AS west",
            "row AS south",
            "col + width AS east",
            "row + height AS north",
        )
    )
