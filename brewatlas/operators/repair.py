"""Repair boundaries that are unclosed or self-intersecting.

1. Dangling endpoints on either side of a gap are connected by a straight edge.
2. Edges are snap-rounded (see `noding`), so that they meet only at endpoints.
3. The edges now divide the plane into regions. A region is interior if the minimum number of edges crossed to reach it
   from outside is odd. This keeps both loops of a figure of eight and both sides of an old inner border, but no holes.
4. The repaired boundary consists of the edges between interior and exterior, which drops spurs and inter-ring bridges.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.geometry import ENDPOINT_COLUMNS
from brewatlas.operators import noding
from brewatlas.operators.faces import (
    OUTER_REGION,
    find_holes,
    summarize_rings,
    get_ring_vertices,
    label_dart_regions,
    trace_rings,
    trace_walks,
    summarize_walks,
)
from brewatlas.operators.graphs import connected_components, shortest_depths_from
from brewatlas.operators.nearest import find_close_pairs
from brewatlas.operators.segments import to_undirected_edges, vertex_degrees
from brewatlas.workspace import CheckpointedFrame, save

KEY = "relation_id"

# If an area has more odd-degree vertices than this, they are paired by distributed joins until the remainder fits in a
# single task. Both code paths produce the same pairs.
ENDS_PER_TASK = 2048


@dataclass(frozen=True)
class RepairResult:
    """The defects found in a set of boundaries, and their repaired edges.

    `faults` has relation_id, name, odd_ends, gaps and crossings for each invalid area.

    `border` has the repaired edges (relation_id, x1, y1, x2, y2), oriented with the interior on their left, and the id
    of the `polygon` they bound. An area that still encloses nothing after repair has no edges.
    """

    faults: CheckpointedFrame
    border: DataFrame

    def rings(self) -> DataFrame:
        """Return ring vertices: relation_id, ring_no, pos, x, y, is_hole and shell_no (the polygon shell's ring_no)."""
        walks = trace_rings(self.border)
        summaries = summarize_rings(walks, KEY, "polygon").selectExpr(
            "*", "doubled_area < 0 AS is_hole"
        )
        vertices = get_ring_vertices(walks, summaries, KEY, "polygon", "is_hole")
        shells = vertices.where("pos = 0 AND NOT is_hole").selectExpr(
            "polygon", "ring_no AS shell_no"
        )
        return vertices.join(shells, "polygon").drop("polygon")


def repair_boundaries(edges: DataFrame) -> RepairResult:
    """Detect and repair invalid areas, given their distinct `edges` (relation_id, name, x1, y1, x2, y2)."""
    named_edges = save(edges).frame
    odd_vertices = save(vertex_degrees(named_edges, KEY).where("degree % 2 = 1")).frame
    gap_edges = save(_build_gap_edges(odd_vertices)).frame
    boxed_edges = noding.assign_edges_to_boxes(
        save(
            to_undirected_edges(
                named_edges.select(KEY, *ENDPOINT_COLUMNS).union(gap_edges)
            )
        ).frame,
        KEY,
    )
    intersection_cells = save(noding.find_intersection_cells(boxed_edges, KEY)).frame

    faults = save(
        odd_vertices.selectExpr(KEY, "'odd_ends' AS fault")
        .union(gap_edges.selectExpr(KEY, "'gaps'"))
        .union(intersection_cells.selectExpr(KEY, "'crossings'"))
        .groupBy(KEY)
        .agg(
            *(
                expr(f"count_if(fault = '{fault}') AS {fault}")
                for fault in ("odd_ends", "gaps", "crossings")
            )
        )
        .join(named_edges.select(KEY, "name").distinct(), KEY)
    )
    noded_edges = noding.snap_round(
        boxed_edges.join(faults.for_join(), KEY, "left_semi"), intersection_cells, KEY
    )
    return RepairResult(
        faults, save(_extract_boundary_edges(save(noded_edges).frame)).frame
    )


def _build_gap_edges(odd_vertices: DataFrame) -> DataFrame:
    """Build the edges that close gaps, by pairing each area's odd-degree vertices, nearest first.

    Only a pair of two dangling endpoints gets an edge; the tip of a spur pairs with its base and gets none. Mutual
    nearest neighbours are paired regardless of the other vertices, so each iteration matches all of them at once. Ties
    are broken by the smaller `lot`, a hash, so that evenly spaced vertices also converge in a few iterations.
    """
    ends = odd_vertices.selectExpr(KEY, "x", "y", "degree", "xxhash64(x, y) AS lot")
    gap_edges = ends.selectExpr(KEY, "x AS x1", "y AS y1", "x AS x2", "y AS y2").limit(
        0
    )
    while (
        large_areas := save(
            ends.groupBy(KEY).count().where(f"count > {ENDS_PER_TASK}").select(KEY)
        )
    ).rows:
        squared_distance = "double(x - x1) * (x - x1) + double(y - y1) * (y - y1)"
        pair_window = (
            f"(PARTITION BY {KEY}, least(lot, other.lot), greatest(lot, other.lot))"
        )
        nearest_pairs = save(
            find_close_pairs(
                ends.join(large_areas.for_join(), KEY, "left_semi"), "lot", KEY
            )
            .groupBy(*ends.columns)
            .agg(
                expr(
                    f"min(struct({squared_distance}, xxhash64(x1, y1) AS lot, x1, y1)) AS other"
                )
            )
            .selectExpr(
                "*",
                f"count(1) OVER {pair_window} = 2 AS mutual",
                f"max(degree) OVER {pair_window} = 1 AS loose",
            )
        ).frame
        gap_pairs = nearest_pairs.where("mutual AND loose AND lot < other.lot")
        gap_edges = gap_edges.union(
            gap_pairs.select(KEY, "x", "y", "other.x1", "other.y1")
        )
        unpaired = nearest_pairs.where("NOT mutual").select(ends.columns)
        ends = save(
            ends.join(large_areas.for_join(), KEY, "left_anti").union(unpaired)
        ).frame
    return gap_edges.union(
        ends.groupBy(KEY).applyInPandas(
            _pair_dangling_endpoints, gap_edges.schema.toNullable()
        )
    )


def _pair_dangling_endpoints(ends: pd.DataFrame) -> pd.DataFrame:
    """Run the matching from `_build_gap_edges` in memory, on a single area's distance matrix."""
    x, y, degree = ends.sort_values("lot")[["x", "y", "degree"]].to_numpy().T
    squared_distances = np.square(x - x[:, None], dtype=float) + np.square(
        y - y[:, None], dtype=float
    )
    np.fill_diagonal(squared_distances, np.inf)
    partner = np.arange(len(x))
    unpaired = np.arange(len(x))
    while len(unpaired) > 1:
        nearest = squared_distances[np.ix_(unpaired, unpaired)].argmin(axis=1)
        is_mutual = nearest[nearest] == np.arange(len(unpaired))
        partner[unpaired[is_mutual]], unpaired = (
            unpaired[nearest[is_mutual]],
            unpaired[~is_mutual],
        )
    starts = np.flatnonzero(
        (np.arange(len(x)) < partner) & (degree == 1) & (degree[partner] == 1)
    )
    return pd.DataFrame(
        {
            KEY: ends[KEY].iloc[0],
            **dict(
                zip(
                    ENDPOINT_COLUMNS,
                    (x[starts], y[starts], x[partner[starts]], y[partner[starts]]),
                )
            ),
        }
    )


def _extract_boundary_edges(edges: DataFrame) -> DataFrame:
    """Return the noded edges that have the interior on their left side only, each with its `polygon` id."""
    walks = trace_walks(edges, KEY)
    walk_summaries = summarize_walks(walks, KEY)
    darts = label_dart_regions(
        walks, walk_summaries, find_holes(walks, walk_summaries, KEY), KEY
    )
    adjacency = save(darts.select("a", "b").distinct()).frame
    interior_regions = (
        shortest_depths_from(adjacency, OUTER_REGION)
        .where("depth % 2 = 1")
        .select("id")
    )
    interior_adjacency = adjacency.join(interior_regions.toDF("a"), "a").join(
        interior_regions.toDF("b"), "b"
    )
    polygons = save(
        connected_components(
            interior_regions.selectExpr("id AS a", "id AS b").unionByName(
                interior_adjacency
            )
        )
    ).for_join()
    return (
        darts.join(polygons.toDF("a", "polygon"), "a")
        .join(polygons.selectExpr("id AS b"), "b", "left_anti")
        .select(KEY, *ENDPOINT_COLUMNS, "polygon")
    )
