"""Build boundary lines and edges from relations, ways and nodes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.geometry import ENDPOINT_COLUMNS, great_circle_km
from brewatlas.functions.tags import CITY_LEVEL
from brewatlas.operators.elements import select_admin_relations, members, select_nodes
from brewatlas.operators.segments import to_undirected_edges
from brewatlas.workspace import CheckpointedFrame, save


def select_ways(elements: DataFrame) -> DataFrame:
    """Return way_id and node_ids for each way, without deduplicating."""
    return elements.filter("type = 'way'").selectExpr(
        "id AS way_id", "nds.ref AS node_ids"
    )


def get_border_members(
    elements: DataFrame, levels: Iterable[int] = (CITY_LEVEL,)
) -> CheckpointedFrame:
    """Return the way members of administrative areas: relation_id, admin_level, name, member_pos, way_id."""
    return save(members(select_admin_relations(elements, levels), "way", "way_id"))


def select_ways_by_id(elements: DataFrame, way_ids: CheckpointedFrame) -> DataFrame:
    """Return the rows of `select_ways` whose way_id is in `way_ids`."""
    return select_ways(elements).join(way_ids.for_join(), "way_id", "left_semi")


def build_way_geometries(
    elements: DataFrame, way_ids: CheckpointedFrame | None = None
) -> DataFrame:
    """Build the geometry of all ways, or only of those whose way_id is in `way_ids`.

    Returns way_id, `listed` (the length of its node list) and `vertices`, a sorted array of (pos, node_id, x, y). Nodes
    that are missing or have no position are skipped. The array is never longer than the way's original node list.

    Nodes make up most of the data and few lie on a border, so the requested ids are broadcast when their measured size
    allows it. Otherwise, nodes are shuffled once, with only their id and position.
    """
    nodes = select_nodes(elements)
    if way_ids is None:
        way_vertices = nodes.join(
            _explode_way_nodes(select_ways(elements)).hint("merge"), "node_id"
        )
    else:
        way_nodes = save(_explode_way_nodes(select_ways_by_id(elements, way_ids)))
        way_vertices = nodes.join(way_nodes.for_join(), "node_id")
    # collect_set drops duplicate node rows, which avoids a separate shuffle to deduplicate all nodes.
    sorted_vertices = expr(
        "sort_array(collect_set(struct(pos, node_id, x, y))) AS vertices"
    )
    return way_vertices.groupBy("way_id", "listed").agg(sorted_vertices)


def with_vertices(elements: DataFrame, way_members: CheckpointedFrame) -> DataFrame:
    """Add each way's `vertices` to `way_members`, joining on way_id. Rows of missing or empty ways are dropped."""
    return (
        build_way_geometries(elements, way_members)
        .drop("listed")
        .join(way_members.for_join(), "way_id")
    )


def extract_edges(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct edges between consecutive `vertices`, per value of `keys`."""
    segments = lines.selectExpr(
        *keys,
        "inline(arrays_zip(slice(vertices, 1, size(vertices) - 1), slice(vertices, 2, size(vertices)))) AS (a, b)",
    ).selectExpr(*keys, "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2")
    return to_undirected_edges(segments)


def city_edges(elements: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct city boundary edges, keyed by relation_id, name or both."""
    return extract_edges(with_vertices(elements, get_border_members(elements)), *keys)


def find_shared_borders(edges: DataFrame) -> DataFrame:
    """Group the edges common to the same set of two or more areas into shared borders.

    Returns one row per shared border and area: `stretch` (a checksum of the area ids), relation_id, first_id (the
    smallest area id), shared_edges and border_km. Areas are thus matched once per shared border, not once per edge.
    """
    shared_borders = save(
        edges.groupBy(*ENDPOINT_COLUMNS)
        .agg(
            expr("bit_xor(xxhash64(relation_id)) AS stretch"),
            expr("min(relation_id) AS first_id"),
            expr("count(1) AS areas"),
        )
        .filter("areas > 1")
        .groupBy("stretch", "first_id")
        .agg(
            expr("count(1) AS shared_edges"),
            expr(f"sum({great_circle_km()}) AS border_km"),
            expr(f"min(struct({', '.join(ENDPOINT_COLUMNS)})) AS one_edge"),
        )
        .selectExpr("* EXCEPT (one_edge)", "one_edge.*")
    )
    return edges.join(shared_borders.for_join(), list(ENDPOINT_COLUMNS)).drop(
        *ENDPOINT_COLUMNS
    )


def _explode_way_nodes(ways: DataFrame) -> DataFrame:
    """Deduplicate ways and explode their node lists into one row per entry."""
    return ways.distinct().selectExpr(
        "way_id", "size(node_ids) AS listed", "posexplode(node_ids) AS (pos, node_id)"
    )
