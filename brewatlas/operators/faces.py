"""Build polygons and rings from unordered edges, and detect bridges and dangles.

Every edge is split into two opposite *darts* (half-edges). A dart's successor is the sharpest left turn at its end
vertex, and following successors yields a closed *walk* with one region on its left. A walk with positive area is the
boundary of a bounded region; one with negative area is the outer boundary of a connected component.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import pack_position
from brewatlas.functions.geometry import (
    DOUBLED_AREA,
    END,
    ENDPOINT_COLUMNS,
    IS_CLOSED,
    START,
    z_order,
)
from brewatlas.operators.areas import Areas
from brewatlas.operators.graphs import (
    partition_into_blocks,
    spanning_forest,
    trace_cycles,
)
from brewatlas.operators.ordering import (
    FULL_PARTITION_FRAME,
    sort_globally,
    with_group_row_number,
)
from brewatlas.operators.segments import reverse_if, vertex_degrees
from brewatlas.workspace import save

# The darts 2e and 2e + 1 belong to edge e.
DART_EDGE_ID = "shiftright(id, 1)"

# Sentinel id for the unbounded outer region.
OUTER_REGION = -1


def trace_walks(edges: DataFrame, key: str) -> DataFrame:
    """Trace the walks of distinct edges per `key`, returning one row per dart: key, id, x1, y1, x2, y2, walk and pos.

    A dart is `plain` if its end vertex has degree 2.
    """
    darts, num_darts = _build_darts(edges, key)
    reversed_endpoints = ("x2 AS x1", "y2 AS y1", "x1 AS x2", "y1 AS y2")
    incoming_darts = darts.selectExpr(
        key,
        "id ^ 1 AS id",
        "clockwise AS next",
        *reversed_endpoints,
        "1L AS pos",
        "plain",
    )
    traced = trace_cycles(incoming_darts, num_darts, ["pos"], blocked=True)
    return traced.selectExpr(
        key, "id", *ENDPOINT_COLUMNS, "cycle AS walk", "pos", "plain"
    )


def trace_outer_walks(edges: DataFrame, key: str) -> DataFrame:
    """Return the outer boundaries (key, walk, x1, y1, x2, y2) of the area each key's edges enclose, holes included."""
    walks = trace_walks(edges, key)
    outer_walk_ids = save(
        walks.groupBy("walk")
        .agg(expr(f"{DOUBLED_AREA} AS area"))
        .filter("area < 0")
        .select("walk")
    )
    return walks.join(outer_walk_ids.for_join(), "walk", "left_semi").selectExpr(
        key, "walk", *ENDPOINT_COLUMNS
    )


def summarize_walks(walks: DataFrame, key: str) -> DataFrame:
    """Aggregate each walk to key, doubled_area, `edges`, its bounding box and east_y (the y at max_x).

    `edges` counts only the edges that separate the walk from other regions. A walk is `plain` if all its darts are, in
    which case it is one side of a ring that shares no vertex with other edges.
    """
    walk_stats = save(
        walks.groupBy(key, "walk").agg(
            expr(f"{DOUBLED_AREA} AS doubled_area"),
            expr("count(1) AS edges"),
            *(
                expr(f"{agg_func}({axis}1) AS {agg_func}_{axis}")
                for agg_func in ("min", "max")
                for axis in "xy"
            ),
            # Break ties at max_x by taking the southernmost vertex, so the result doesn't depend on row order.
            expr(f"max_by(y1, {pack_position('-y1', 'x1')}) AS east_y"),
            expr("bool_and(plain) AS plain"),
        )
    ).frame
    # An edge traversed in both directions has the same region on both sides. A plain walk has no such edge.
    separating_count = expr(
        f"2 * count(DISTINCT {DART_EDGE_ID}) - count(1) AS separating"
    )
    with_counts = walk_stats.join(
        _get_branching_darts(walks, walk_stats).groupBy("walk").agg(separating_count),
        "walk",
        "left",
    )
    return save(
        with_counts.withColumn("edges", expr("nvl(separating, edges)")).select(
            *walk_stats.columns
        )
    ).frame


def find_holes(walks: DataFrame, walk_stats: DataFrame, key: str) -> DataFrame:
    """Return the outer `walk` of each connected component that is a hole, with the walk of its enclosing `region`.

    The enclosing region is the smallest one with the same key that contains the component's easternmost vertex. None
    of the component's own regions contains that vertex.
    """
    components = walk_stats.filter("doubled_area < 0").selectExpr(
        f"{key} AS owner", "walk", "max_x AS x", "east_y AS y"
    )
    multi_component_keys = components.groupBy("owner").count().filter("count > 1")
    regions = save(
        walk_stats.filter("doubled_area > 0")
        .join(multi_component_keys, expr(f"{key} <=> owner"), "left_semi")
        .selectExpr(key, "walk AS region", "doubled_area")
    ).for_join()
    candidate_areas = Areas(
        walks.selectExpr("walk AS region", *ENDPOINT_COLUMNS).join(
            regions, "region", "left_semi"
        ),
        key="region",
    )
    return (
        candidate_areas.locate(components)
        .join(regions, "region")
        .filter(f"{key} <=> owner")
        .groupBy("walk")
        .agg(expr("min_by(region, doubled_area) AS region"))
    )


def label_dart_regions(
    walks: DataFrame, walk_stats: DataFrame, holes: DataFrame, key: str
) -> DataFrame:
    """Label each dart (key, x1, y1, x2, y2) with the region `a` on its left and the region `b` on its right."""
    return save(
        walks.join(_map_walks_to_regions(walk_stats, holes), "walk", "left")
        .selectExpr(key, *ENDPOINT_COLUMNS, "id", f"nvl(region, {OUTER_REGION}) AS a")
        .selectExpr(
            key,
            *ENDPOINT_COLUMNS,
            "a",
            f"sum(a) OVER (PARTITION BY {DART_EDGE_ID}) - a AS b",
        )
    ).frame


def trace_rings(border_darts: DataFrame) -> DataFrame:
    """Add `walk` and `pos` to the darts that have a `polygon` on their left only. No walk visits a position twice.

    Shells run counter-clockwise and holes clockwise. They are traced from outside the polygon and then reversed, so a
    hole that touches its shell or another hole remains a separate ring.
    """
    reversed_walks = reverse_if(
        trace_walks(border_darts, "polygon"), "true"
    ).withColumn("pos", expr("-pos"))
    return save(reversed_walks.join(border_darts, ["polygon", *ENDPOINT_COLUMNS])).frame


def polygons(edges: DataFrame, key: str) -> DataFrame:
    """Polygonize each key's edges, returning one row per bounded region.

    Returns key, polygon_no, `area` in square degrees excluding holes, `edges` (the number between the polygon and other
    regions) and the bounding box min_x, min_y, max_x, max_y. Each hole is also returned as a separate polygon.
    """
    walks = trace_walks(edges, key)
    walk_stats = summarize_walks(walks, key)
    return _number_regions(walk_stats, find_holes(walks, walk_stats, key), key).drop(
        "polygon"
    )


def build_polygon_rings(edges: DataFrame, key: str) -> DataFrame:
    """Return the ring vertices of `polygons`: key, polygon_no, ring_no, is_hole, pos, x, y.

    Every ring starts at its smallest position. The shell is ring 0, and holes are ordered by their first two positions.
    """
    walks = trace_walks(edges, key)
    walk_stats = summarize_walks(walks, key)
    holes = save(find_holes(walks, walk_stats, key)).frame
    # A plain walk is already a ring. Other walks may contain dangles, bridges or several rings, so they are retraced.
    darts = label_dart_regions(
        _get_branching_darts(walks, walk_stats), walk_stats, holes, key
    )
    border_darts = darts.filter(f"a NOT IN (b, {OUTER_REGION})").selectExpr(
        "a AS polygon", *ENDPOINT_COLUMNS
    )
    # Use negative ids so that the retraced walks don't collide with the original ones.
    retraced = trace_rings(border_darts).withColumn("walk", expr("-1 - walk"))
    rings = walks.select("walk", "pos", *ENDPOINT_COLUMNS).union(
        retraced.select("walk", "pos", *ENDPOINT_COLUMNS)
    )
    ring_stats = (
        summarize_rings(walks)
        .join(walk_stats.filter("plain"), "walk", "left_semi")
        .join(
            _map_walks_to_regions(walk_stats, holes).withColumnRenamed(
                "region", "polygon"
            ),
            "walk",
        )
        .unionByName(summarize_rings(retraced, "polygon"))
        .selectExpr("*", "doubled_area < 0 AS is_hole")
    )
    polygon_numbers = save(
        _number_regions(walk_stats, holes, key).select(key, "polygon", "polygon_no")
    )
    return (
        get_ring_vertices(rings, ring_stats, "polygon", "is_hole", first_by="is_hole")
        .join(polygon_numbers.for_join(), "polygon")
        .selectExpr(
            key, "polygon_no", "ring_no - 1 AS ring_no", "is_hole", "pos", "x", "y"
        )
    )


def stitch_rings(edges: DataFrame, key: str = "relation_id") -> DataFrame:
    """Build ordered rings (key, ring_no, pos, x, y) for the areas in which every vertex has degree 2.

    Rings are numbered by their smallest position, start there and run counter-clockwise. A zero-area ring runs towards
    the smaller neighbour of its start vertex.
    """
    edges = save(edges.selectExpr(key, *ENDPOINT_COLUMNS)).frame
    invalid_keys = save(
        vertex_degrees(edges, key).filter("degree <> 2").select(key).distinct()
    )
    walks = trace_walks(edges.join(invalid_keys.for_join(), key, "left_anti"), key)
    ring_stats = summarize_rings(walks, key).filter(
        "doubled_area > 0 OR doubled_area = 0 AND second < final"
    )
    return get_ring_vertices(walks, ring_stats, key)


def summarize_rings(walks: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate by `group_cols` and walk: area, size, the smallest position, and its index and neighbours."""
    return walks.groupBy(*group_cols, "walk").agg(
        expr(f"{DOUBLED_AREA} AS doubled_area"),
        expr("count(1) AS size"),
        expr(f"min({START}) AS start"),
        expr(f"min_by(pos, {START}) AS start_pos"),
        expr(f"min_by({END}, {START}) AS second"),
        expr(f"min_by({START}, {END}) AS final"),
    )


def get_ring_vertices(
    walks: DataFrame,
    ring_stats: DataFrame,
    key: str,
    *extra_cols: str,
    first_by: str = "start",
) -> DataFrame:
    """Return key, ring_no, pos, x, y and `extra_cols` for the walks in `ring_stats`, from their smallest position."""
    numbered = with_group_row_number(ring_stats, key, [first_by, "start", "second"])
    numbered = numbered.selectExpr(key, "walk", "seq", "size", "start_pos", *extra_cols)
    return (
        walks.select("walk", "pos", "x1", "y1")
        .join(save(numbered).for_join(), "walk")
        .selectExpr(
            key,
            "int(seq + 1) AS ring_no",
            "pmod(pos - start_pos, size) AS pos",
            "x1 AS x",
            "y1 AS y",
            *extra_cols,
        )
    )


def find_bridges_and_dangles(edges: DataFrame, key: str = "relation_id") -> DataFrame:
    """Return the edges that are on no cycle, with `kind`: 'bridge' if both sides contain a cycle, else 'dangle'.

    Edges may cross, so this uses only topology. An Euler tour of a spanning tree sums a pseudorandom weight for each
    non-tree edge endpoint it passes, with opposite signs at the edge's two ends. Between the two darts of a tree edge,
    the tour covers the subtree on one side of it. The weights there cancel if no other edge leaves that subtree, and
    otherwise only with probability 2^-47.
    """
    edges = save(edges.selectExpr(key, *ENDPOINT_COLUMNS)).frame
    unclosed_keys = save(
        edges.groupBy(key)
        .agg(expr(f"{IS_CLOSED} AS closed"))
        .filter("NOT closed")
        .select(key)
    )
    darts, num_darts = _build_darts(
        edges.join(unclosed_keys.for_join(), key, "left_semi"), key
    )
    darts = save(darts.selectExpr("*", f"{DART_EDGE_ID} AS link")).frame
    tree_edges = spanning_forest(
        darts.groupBy("link").agg(expr("min(vertex) AS a"), expr("max(vertex) AS b"))
    )
    tour_steps = darts.join(
        tree_edges.selectExpr("link", "1 AS crosses"), "link", "left"
    ).selectExpr(
        key,
        *ENDPOINT_COLUMNS,
        "link",
        "id % 2 AS reversed",
        "id ^ nvl(crosses, 0) AS id",
        "clockwise AS next",
        "if(crosses = 1, 0L, 1L) AS notes",
        "if(crosses = 1, 0L, shiftright(xxhash64(link), 17) * (id % 2 * 2 - 1)) AS balance",
    )
    euler_tour = trace_cycles(
        tour_steps.selectExpr("*", "notes AS note"), num_darts, ["notes", "balance"]
    )
    non_tree_counts = save(
        euler_tour.groupBy("cycle").agg(expr("sum(note) AS all_notes"))
    )
    return (
        euler_tour.filter("note = 0")
        .groupBy(key, "cycle", "link")
        .agg(
            expr("min(balance) = max(balance) AS loose"),
            expr("max(notes) - min(notes) AS side_notes"),
            *(
                expr(f"min_by({column}, reversed) AS {column}")
                for column in ENDPOINT_COLUMNS
            ),
        )
        .filter("loose")
        .join(non_tree_counts.for_join(), "cycle")
        .selectExpr(
            key,
            *ENDPOINT_COLUMNS,
            "if(side_notes IN (0, all_notes), 'dangle', 'bridge') AS kind",
        )
    )


def _get_branching_darts(walks: DataFrame, walk_stats: DataFrame) -> DataFrame:
    """Return the darts of walks that are not `plain`. The result has either both darts of an edge or neither."""
    return walks.join(
        save(walk_stats.filter("NOT plain").select("walk")).for_join(),
        "walk",
        "left_semi",
    )


def _map_walks_to_regions(walk_stats: DataFrame, holes: DataFrame) -> DataFrame:
    """Map each `walk` to the bounded `region` on its left, omitting walks that have none."""
    return (
        walk_stats.filter("doubled_area > 0")
        .selectExpr("walk", "walk AS region")
        .union(holes)
    )


def _number_regions(walk_stats: DataFrame, holes: DataFrame, key: str) -> DataFrame:
    """Return the rows of `polygons`, plus the id of each one's boundary walk as `polygon`."""
    hole_totals = (
        holes.join(walk_stats, "walk")
        .groupBy(expr("region AS walk"))
        .agg(expr("sum(doubled_area) AS hole_area"), expr("sum(edges) AS hole_edges"))
    )
    bbox_cols = ["min_y", "min_x", "max_y", "max_x"]
    regions = (
        walk_stats.filter("doubled_area > 0")
        .join(hole_totals, "walk", "left")
        .withColumn("doubled_area", expr("doubled_area + nvl(hole_area, 0)"))
        .withColumn("edges", expr("edges + nvl(hole_edges, 0)"))
        .selectExpr(key, "walk AS polygon", "doubled_area", "edges", *bbox_cols)
    )
    return with_group_row_number(
        regions, key, [*bbox_cols, "doubled_area", "edges"]
    ).selectExpr(
        key,
        "polygon",
        "int(seq + 1) AS polygon_no",
        "double(doubled_area) / 2e14 AS area",
        "edges",
        *bbox_cols,
    )


def _build_darts(edges: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Split each edge into two opposite darts, and return the darts with their row count.

    Each dart has an `id`, an id for its start `vertex`, and the id of the next `clockwise` dart leaving that vertex.
    `plain` is true if that vertex has degree 2.

    Darts are partitioned into blocks of nearby vertices, so one shuffle serves both the per-vertex window and walk
    tracing. Ids are ordered by key and then position, so few links cross blocks when later partitioning by id.
    """
    sorted_edges = sort_globally(
        edges.selectExpr(key, *ENDPOINT_COLUMNS, f"{z_order('x1', 'y1')} AS z"),
        [key, "z"],
    )
    vertex_window = f"PARTITION BY {key}, x1, y1 ORDER BY bearing, id"
    directed_edges = sorted_edges.frame.selectExpr(
        key,
        "stack(2, 2 * slot, x1, y1, x2, y2, 2 * slot + 1, x2, y2, x1, y1) AS (id, x1, y1, x2, y2)",
    )
    num_darts = 2 * sorted_edges.rows
    # The same task both sorts and traces a block, so each dart counts twice towards the block size.
    darts = (
        partition_into_blocks(directed_edges, 2 * num_darts, [key, "y1", "x1"])
        .selectExpr("*", "atan2(y2 - y1, x2 - x1) AS bearing")
        .selectExpr(
            "*",
            f"lag(id) OVER ({vertex_window}) AS previous",
            f"last(id) OVER ({vertex_window} {FULL_PARTITION_FRAME}) AS vertex",
            f"count(1) OVER ({vertex_window} {FULL_PARTITION_FRAME}) = 2 AS plain",
        )
        .selectExpr(
            key,
            "id",
            *ENDPOINT_COLUMNS,
            "vertex",
            "nvl(previous, vertex) AS clockwise",
            "plain",
        )
    )
    return darts, num_darts
