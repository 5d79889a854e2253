"""Exact nearest-neighbour joins, at any distance and density.

Queries and targets are sorted together along a Z-order curve. Consecutive rows form the leaves of a bounding-box tree,
so every leaf stays small regardless of data skew. Each query gets an initial distance bound from its own leaf and then
descends the tree, with one equi-join per level that prunes the boxes outside its bound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import pack_position
from brewatlas.functions.geometry import (
    ENDPOINT_COLUMNS,
    distance_to_segment,
    length,
    z_order,
)
from brewatlas.operators.ordering import get_top_n_per_group, with_row_number
from brewatlas.operators.segments import assign_grid_squares
from brewatlas.workspace import CheckpointedFrame, save

LEAF_BITS = 4
BRANCH_BITS = 6

# Tolerance added to every bound, in coordinate units. Covers floating-point error and ties between rounded distances.
_SLACK = 2

_TO_NEAR_SIDE = length(
    "greatest(west - x, x - east, 0)", "greatest(south - y, y - north, 0)"
)
_TO_FAR_CORNER = length(
    "greatest(x - west, east - x)", "greatest(y - south, north - y)"
)
_WHOLE_DISTANCE = f"floor({distance_to_segment()} + 0.5D)"


def find_nearest_points(
    queries: DataFrame, query_id: str, targets: DataFrame, tie_break: str, k: int = 1
) -> DataFrame:
    """Return the `k` nearest targets for each query, breaking ties by the smaller `tie_break`.

    Both inputs must have x and y, and no other columns in common. The result has the query's columns, the target's
    other columns, `distance` in coordinate units and a 1-based `rank`. It is empty if there are no targets.
    """
    # Among targets that share a position, only the first k can ever be selected.
    eligible_targets = get_top_n_per_group(targets, "x, y", tie_break, k).selectExpr(
        "* EXCEPT (x, y, rank)", "x AS x1", "y AS y1", "x AS x2", "y AS y2"
    )
    distance = length("x - x1", "y - y1")
    if dict(queries.dtypes)["x"] == dict(targets.dtypes)["x"] == "bigint":
        # The squared distance is exact. On overflow, ordering falls back to the floating-point distance.
        distance_sort_key = "try_add(try_multiply(x - x1, x - x1), (y - y1) * (y - y1))"
    else:
        # Treat distances that differ only by floating-point error as ties.
        distance_sort_key = f"rint({distance} * 1e4)"
    candidates = _find_candidate_pairs(
        queries, query_id, eligible_targets, k
    ).selectExpr(
        f"* EXCEPT ({', '.join(ENDPOINT_COLUMNS)})",
        f"{distance_sort_key} AS nearness",
        f"{distance} AS distance",
    )
    order = f"nearness NULLS LAST, nvl2(nearness, 0, distance), {tie_break}"
    return get_top_n_per_group(candidates, query_id, order, k).drop("nearness")


def find_close_pairs(points: DataFrame, point_id: str, key: str) -> DataFrame:
    """Pair each point (key, x, y) with other positions (x1, y1) of the same key, including all its nearest ones."""
    targets = points.selectExpr(key, "x AS x1", "y AS y1", "x AS x2", "y AS y2")
    return (
        _find_candidate_pairs(points, point_id, targets, 2, [key])
        .filter("x <> x1 OR y <> y1")
        .drop("x2", "y2")
    )


def find_nearest_segment(
    queries: DataFrame, query_id: str, segments: DataFrame, key: str
) -> DataFrame:
    """Return each query's minimum rounded `distance` to a segment, and the smallest `key` at that distance."""
    distinct_segments = segments.groupBy(*ENDPOINT_COLUMNS).agg(
        expr(f"min({key}) AS {key}")
    )
    candidates = _find_candidate_pairs(
        queries, query_id, distinct_segments, 1
    ).selectExpr(query_id, key, f"{_WHOLE_DISTANCE} AS distance")
    return get_top_n_per_group(candidates, query_id, f"distance, {key}", 1).drop("rank")


def find_segments_within(
    points: CheckpointedFrame, point_id: str, segments: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return the minimum rounded `distance` for each point and `key` that has a segment within `limit` units of it.

    A grid join finds the candidate keys near each point, and the tree search then runs on each key's segments only.
    """
    cell_size = 4 * (limit + 1)
    cell_expr = f"{pack_position(f'floor(x / {cell_size})', f'floor(y / {cell_size})')} AS square"
    occupied_cells = points.for_join().selectExpr(cell_expr)
    nearby_segments = save(
        assign_grid_squares(segments, cell_size, cell_size, limit + 1).join(
            occupied_cells, "square", "left_semi"
        )
    )
    queries = points.frame.selectExpr("*", cell_expr).join(
        nearby_segments.frame.select("square", key).distinct(), "square"
    )
    return (
        _find_candidate_pairs(
            queries.drop("square"),
            point_id,
            nearby_segments.frame.drop("square"),
            1,
            [key],
            limit,
        )
        .groupBy(point_id, key)
        .agg(expr(f"min({_WHOLE_DISTANCE}) AS distance"))
        .filter(f"distance <= {limit}")
    )


def _find_candidate_pairs(
    queries: DataFrame,
    query_id: str,
    targets: DataFrame,
    k: int,
    join_keys: Sequence[str] = (),
    limit: int = 2**33,
) -> DataFrame:
    """Return pairs of a query and a target (x1, y1, x2, y2) that include each query's `k` nearest targets and all ties.

    The search covers only targets within distance `limit` that match the query on `join_keys`.
    """
    merged = with_row_number(
        queries.unionByName(targets, allowMissingColumns=True).selectExpr(
            "*",
            f"{z_order('bigint(nvl(x, x1))', 'bigint(nvl(y, y1))')} AS z",
            "hash(*) AS salt",
        ),
        [*join_keys, "z", "salt"],
    )
    leaf_id = f"shiftright(seq, {LEAF_BITS})"
    target_boxes = merged.frame.filter("x1 IS NOT NULL").selectExpr(
        *targets.columns,
        f"{leaf_id} AS parent",
        "least(x1, x2) AS west",
        "least(y1, y2) AS south",
        "greatest(x1, x2) AS east",
        "greatest(y1, y2) AS north",
        "1L AS targets",
    )
    levels = [_build_parent_boxes(target_boxes, join_keys)]
    while merged.rows > 2 ** (LEAF_BITS + BRANCH_BITS * len(levels)):
        levels.append(_build_parent_boxes(levels[-1].frame, join_keys))

    # If a box holds at least k targets, its farthest corner is an upper bound on the distance to the k-th nearest.
    bound = f"least(if(targets >= {k}, {_TO_FAR_CORNER}, NULL), {limit}) + {_SLACK}"
    within_bound = f"{_TO_NEAR_SIDE} <= bound"
    frontier = (
        merged.frame.filter("x IS NOT NULL")
        .selectExpr(*queries.columns, f"{leaf_id} AS box")
        .join(levels[0].for_join(), [*join_keys, "box"], "left")
        .selectExpr(
            *queries.columns,
            f"{bound} AS bound",
            f"shiftright(box, {BRANCH_BITS * len(levels)}) AS parent",
        )
        .repartition(query_id)
    )
    tightened_bound = f"min(least(bound, {bound})) OVER (PARTITION BY {', '.join([query_id, *join_keys])})"
    for level in reversed(levels):
        frontier = (
            frontier.join(level.for_join(), [*join_keys, "parent"])
            .filter(within_bound)
            .withColumn("bound", expr(tightened_bound))
            .filter(within_bound)
            .selectExpr(*queries.columns, "bound", "box AS parent")
        )
    pairs = frontier.join(target_boxes, [*join_keys, "parent"]).filter(within_bound)
    return pairs.selectExpr(
        *queries.columns, *(name for name in targets.columns if name not in join_keys)
    )


def _build_parent_boxes(
    boxes: DataFrame, join_keys: Sequence[str]
) -> CheckpointedFrame:
    """Build the next level of the tree, with one bounding `box` around the children of each parent."""
    parents = boxes.groupBy(*join_keys, expr("parent AS box")).agg(
        *(expr(f"min({side}) AS {side}") for side in ("west", "south")),
        *(expr(f"max({side}) AS {side}") for side in ("east", "north")),
        expr("sum(targets) AS targets"),
    )
    return save(parents.selectExpr("*", f"shiftright(box, {BRANCH_BITS}) AS parent"))
