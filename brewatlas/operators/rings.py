"""Build and simplify one ring of vertices per city name.

A ring concatenates a name's border ways in member order. This is fast, and correct for well-formed borders. Ring
vertices have the columns ring (an id for the name), name, ring_size, pos (0-based), block, node_id, x and y. Windows
are partitioned by blocks of consecutive positions, so a very large ring is spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from brewatlas.functions.geometry import bend_angle_degrees
from brewatlas.operators.areas import Areas
from brewatlas.operators.boundaries import get_border_members, with_vertices
from brewatlas.operators.ordering import with_group_row_number
from brewatlas.workspace import save

DEFAULT_ANGLE = 10
BLOCK_VERTICES = 2**16

_ALONG_BLOCK = "(PARTITION BY ring, block ORDER BY pos)"


def build_rings_by_name(elements: DataFrame) -> DataFrame:
    """Build one ring for each city name in the map elements."""
    return assemble_rings(with_vertices(elements, get_border_members(elements)))


def assemble_rings(lines: DataFrame) -> DataFrame:
    """Concatenate the `vertices` of way members, ordered by relation id, member position and position in the way."""
    vertices = lines.selectExpr("name", "relation_id", "member_pos", "inline(vertices)")
    return with_group_row_number(
        vertices, "name", ["relation_id", "member_pos", "pos"]
    ).selectExpr(
        "group_id AS ring",
        "name",
        "group_rows AS ring_size",
        *_pos_and_block_exprs("seq"),
        "node_id",
        "x",
        "y",
    )


def sort_by_bearing(rings: DataFrame) -> DataFrame:
    """Reorder each ring by descending bearing from its vertex centroid. Adds natural_pos, mean_x and mean_y."""
    centroids = save(
        rings.groupBy("ring").agg(expr("avg(x) AS mean_x"), expr("avg(y) AS mean_y"))
    )
    with_bearings = rings.join(centroids.for_join(), "ring").selectExpr(
        "* EXCEPT (pos, block)",
        "pos AS natural_pos",
        "atan2(x - mean_x, y - mean_y) AS bearing",
    )
    return with_group_row_number(
        with_bearings, "ring", [desc("bearing"), "natural_pos"]
    ).selectExpr(
        "ring",
        "name",
        "ring_size",
        *_pos_and_block_exprs("seq"),
        "node_id",
        "x",
        "y",
        "natural_pos",
        "mean_x",
        "mean_y",
    )


def with_bend_angles(rings: DataFrame) -> DataFrame:
    """Add each vertex's `bend` angle in degrees, or null if a neighbour has the same coordinates.

    Each block's first and last vertex are replicated into the previous and next block, wrapping around the ring.
    """
    replication_expr = f"""stack(3,
        false, block, pos,
        true, if(pos % {BLOCK_VERTICES} = 0, pmod(pos - 1, ring_size) div {BLOCK_VERTICES}, NULL),
            if(pos = 0, ring_size, pos),
        true, if((pos + 1) % ring_size % {BLOCK_VERTICES} = 0, (pos + 1) % ring_size div {BLOCK_VERTICES}, NULL),
            if(pos = ring_size - 1, -1, pos)
    ) AS (lent, block, pos)"""
    is_duplicate = "before = struct(x, y) OR after = struct(x, y)"
    return (
        rings.selectExpr("* EXCEPT (block, pos)", replication_expr)
        .filter("block IS NOT NULL")
        .selectExpr(
            "*",
            f"lag(struct(x, y)) OVER {_ALONG_BLOCK} AS before",
            f"lead(struct(x, y)) OVER {_ALONG_BLOCK} AS after",
        )
        .filter("NOT lent")
        .selectExpr(
            *rings.columns,
            f"if({is_duplicate}, NULL, {bend_angle_degrees('before', 'after')}) AS bend",
        )
    )


def is_corner(angle: int | str) -> str:
    """Return a SQL predicate for the vertices to keep. `angle` is in half degrees, so 10 keeps bends >= 5 degrees."""
    return f"bend >= {angle} / 2"


def simplify_rings(rings: DataFrame, angle: int = DEFAULT_ANGLE) -> DataFrame:
    """Drop nearly collinear and consecutive duplicate vertices, in one pass against the original neighbours."""
    return with_bend_angles(rings).filter(is_corner(angle)).drop("bend")


def get_ring_names(rings: DataFrame) -> DataFrame:
    """Return the id (`ring`) and name of each ring. Call this before any vertices are dropped."""
    return rings.filter("pos = 0").selectExpr("ring", "name")


def rings_to_areas(rings: DataFrame, labels: DataFrame) -> Areas:
    """Convert rings to areas, closing each from its last vertex to its first. `pos` values may have gaps."""
    intra_block_edges = rings.selectExpr(
        "ring",
        "x AS x1",
        "y AS y1",
        *(f"lead({axis}) OVER {_ALONG_BLOCK} AS {axis}2" for axis in "xy"),
    ).filter("x2 IS NOT NULL")
    ring_window = "(PARTITION BY ring ORDER BY block)"
    inter_block_edges = (
        rings.groupBy("ring", "block")
        .agg(
            *(expr(f"min_by({axis}, pos) AS first_{axis}") for axis in "xy"),
            *(expr(f"max_by({axis}, pos) AS last_{axis}") for axis in "xy"),
        )
        .selectExpr(
            "ring",
            "last_x",
            "last_y",
            *(
                f"nvl(lead(first_{axis}) OVER {ring_window}, first(first_{axis}) OVER {ring_window})"
                for axis in "xy"
            ),
        )
    )
    return Areas(intra_block_edges.union(inter_block_edges), "ring", labels)


def _pos_and_block_exprs(pos: str) -> tuple[str, str]:
    return f"{pos} AS pos", f"{pos} div {BLOCK_VERTICES} AS block"
