import math
import random

import pytest

from brewatlas.functions.coordinates import to_units
from brewatlas.operators import noding
from brewatlas.operators import repair as repairing
from brewatlas.operators.repair import repair_boundaries
from brewatlas.operators.segments import to_undirected_edges
from brewatlas.plans.boundaries_sql import BOUNDARY_QUALITY_REPORT
from brewatlas.plans.polygons import (
    boundary_repair,
    draft_boundary_repair,
    repaired_city_breweries,
)
from tests import jts, odd_rows
from tests.brute_force import group_by_key
from tests.support import (
    EDGE_SCHEMA,
    frame,
    path_edges,
    ring_edges,
    collect_rows,
    square,
    write_tables,
)

BOX = square(0, 0, 100)
(
    SOUND,
    GAP,
    TWO_GAPS,
    SPURS,
    LINKED_HOLE,
    INNER_BORDER,
    BOW_TIE,
    INWARD_LOOP,
    OVERSHOOT,
    LINE,
    SCRIBBLE,
) = range(11)
SLIVERS = 11
KNOTS = range(20, 40)
GAP_COUNTS = (130, 235, 400)

# A ring with nearly parallel edges: rounding their intersections creates new ones unless snap rounding is used.
SLIVER_RING = [
    (6283, 2331),
    (117726, 43566),
    (15609, 5781),
    (104935, 38828),
    (4968, 1846),
    (112777, 41727),
    (2098, 778),
    (119369, 44166),
    (9871, 3652),
    (108828, 40273),
    (19488, 7216),
    (113989, 42181),
]


def circle_ring(num_vertices, centre=0):
    angles = (math.tau * i / num_vertices for i in range(num_vertices))
    return [
        (
            centre + round(10**6 * math.cos(angle)),
            centre + round(10**6 * math.sin(angle)),
        )
        for angle in angles
    ]


def build_multipolygon(spark, vertices):
    """Build a JTS multipolygon from sorted (shell_no, is_hole, ring_no, pos, x, y) rows."""
    polygons = []
    for polygon in group_by_key(vertices).values():
        rings = group_by_key(row[1:] for row in polygon).values()
        polygons.append(
            ", ".join(
                f"({', '.join(f'{x} {y}' for _, x, y in [*ring, ring[0]])})"
                for ring in rings
            )
        )
    return jts.geometry(
        spark, f"MULTIPOLYGON ({', '.join(f'({polygon})' for polygon in polygons)})"
    )


@pytest.fixture(scope="module")
def mended(spark):
    rng = random.Random(7)
    edges = [
        *ring_edges(SOUND, *BOX),
        *path_edges(GAP, *BOX, (0, 30)),
        *path_edges(TWO_GAPS, (0, 40), (0, 0), (100, 0), (100, 40)),
        *path_edges(TWO_GAPS, (0, 60), (0, 100), (100, 100), (100, 60)),
        *ring_edges(SPURS, *BOX),
        *path_edges(SPURS, (0, 0), (-5, -5)),
        *path_edges(SPURS, (100, 0), (105, -5)),
        *ring_edges(LINKED_HOLE, *BOX),
        *ring_edges(LINKED_HOLE, *square(10, 10, 50)),
        *ring_edges(LINKED_HOLE, *square(20, 20, 10)),
        *path_edges(LINKED_HOLE, (0, 0), (10, 10)),
        *ring_edges(INNER_BORDER, *BOX),
        *path_edges(INNER_BORDER, (0, 0), (100, 100)),
        *ring_edges(BOW_TIE, (0, 0), (100, 100), (100, 0), (0, 100)),
        *ring_edges(
            INWARD_LOOP,
            (0, 0),
            (30, 0),
            (60, 30),
            (40, 30),
            (70, 0),
            (100, 0),
            (100, 100),
            (0, 100),
        ),
        *path_edges(
            OVERSHOOT, (40, 0), (100, 0), (100, 100), (0, 100), (0, 0), (60, 0)
        ),
        *path_edges(LINE, (0, 0), (5, 5), (10, 10)),
        *ring_edges(
            SCRIBBLE, *((rng.randrange(10**6), rng.randrange(10**6)) for _ in range(12))
        ),
        *ring_edges(SLIVERS, *SLIVER_RING),
        *(
            edge
            for gaps in GAP_COUNTS
            for i, edge in enumerate(ring_edges(gaps, *circle_ring(4 * gaps)))
            if i % 4
        ),
    ]
    for relation_id in KNOTS:
        edges += set(
            ring_edges(
                relation_id,
                *((rng.randrange(-9, 9), rng.randrange(-9, 9)) for _ in range(10)),
            )
        )
    return repair_boundaries(
        frame(spark, edges, EDGE_SCHEMA).selectExpr("*", "'Town' AS name")
    )


@pytest.fixture(scope="module")
def shapes(spark, mended):
    vertices = collect_rows(
        mended.rings().select(
            "relation_id", "shell_no", "is_hole", "ring_no", "pos", "x", "y"
        )
    )
    return {
        relation_id: build_multipolygon(spark, rows)
        for relation_id, rows in group_by_key(vertices).items()
    }


@pytest.mark.parametrize(
    ("key", "area", "polygons"),
    [
        (GAP, 10_000, 1),
        (TWO_GAPS, 10_000, 1),
        (SPURS, 10_000, 1),
        (LINKED_HOLE, 7_600, 2),
        (INNER_BORDER, 10_000, 1),
        (BOW_TIE, 5_000, 2),
        (INWARD_LOOP, 9_500, 1),
        (OVERSHOOT, 10_000, 1),
    ],
)
def test_repairs_invalid_boundaries_into_expected_polygons(shapes, key, area, polygons):
    assert (
        shapes[key].isValid(),
        shapes[key].getArea(),
        shapes[key].getNumGeometries(),
    ) == (True, area, polygons)


def test_repairs_ring_with_many_self_intersections(shapes):
    assert shapes[SCRIBBLE].isValid()
    assert shapes[SCRIBBLE].getNumGeometries() > 2


def test_repairs_intersections_less_than_one_unit_apart(shapes):
    assert all(
        shapes[key].isValid() and shapes[key].getArea() > 0 for key in (SLIVERS, *KNOTS)
    )


@pytest.mark.parametrize("gaps", GAP_COUNTS)
def test_closes_all_gaps_in_dashed_circle(shapes, gaps):
    shape = shapes[gaps]
    assert (shape.isValid(), shape.getNumGeometries(), shape.getNumPoints()) == (
        True,
        1,
        4 * gaps + 1,
    )
    assert shape.getLength() == pytest.approx(math.tau * 10**6, rel=1e-4)


def test_gap_edges_match_between_single_task_and_join_strategies(spark, monkeypatch):
    rng = random.Random(2)
    endpoints = {
        (key, 7 * rng.randrange(20), 7 * rng.randrange(20))
        for key in (1, 2)
        for _ in range(150)
    }
    rows = [(*endpoint, rng.choice([1, 1, 1, 3])) for endpoint in endpoints]
    odd_degree_df = frame(
        spark, rows, "relation_id bigint, x bigint, y bigint, degree bigint"
    )
    single_task_edges = collect_rows(
        to_undirected_edges(repairing._build_gap_edges(odd_degree_df))
    )
    monkeypatch.setattr(repairing, "ENDS_PER_TASK", 30)
    assert (
        collect_rows(to_undirected_edges(repairing._build_gap_edges(odd_degree_df)))
        == single_task_edges
        != []
    )


def test_snap_rounding_is_independent_of_spatial_partitioning(spark, monkeypatch):
    rng, edges, results = random.Random(4), set(), []
    for _ in range(300):
        x = rng.randrange(-40, 40)
        y = rng.randrange(-40, 40)
        edges.update(
            path_edges(1, (x, y), (x + rng.randint(-6, 6), y + rng.randint(-6, 6)))
        )
    for edge_limit in (1000, 1):
        monkeypatch.setattr(noding, "CROWDED_EDGES", edge_limit)
        boxed_df = noding.assign_edges_to_boxes(
            frame(spark, edges, EDGE_SCHEMA), "relation_id"
        )
        results.append(
            collect_rows(
                noding.snap_round(
                    boxed_df,
                    noding.find_intersection_cells(boxed_df, "relation_id"),
                    "relation_id",
                )
            )
        )
    assert results[0] == results[1]
    lines = ", ".join(f"({x1} {y1}, {x2} {y2})" for _, x1, y1, x2, y2 in results[0])
    assert jts.geometry(spark, f"MULTILINESTRING ({lines})").isSimple()


def test_outlier_node_does_not_inflate_candidate_pairs(spark):
    edges_df = frame(
        spark,
        ring_edges(1, *circle_ring(10_000, centre=5 * 10**8), (0, 0)),
        EDGE_SCHEMA,
    )
    assert (
        noding.find_edge_pairs(
            noding.assign_edges_to_boxes(edges_df, "relation_id"), "relation_id"
        ).count()
        < 20 * 10_000
    )


def test_repaired_draft_boundaries_are_valid(spark, data_root):
    rings_df = draft_boundary_repair(spark, str(data_root / "sf0.1"))
    xy_exprs = to_units("lon"), to_units("lat")
    repaired = group_by_key(
        collect_rows(
            rings_df.selectExpr(
                "relation_id", "shell_no", "is_hole", "ring_no", "pos", *xy_exprs
            )
        )
    )
    assert len(repaired) > 100
    assert all(
        build_multipolygon(spark, vertices).isValid() for vertices in repaired.values()
    )


def test_reports_defects_and_skips_valid_boundaries(mended, shapes):
    defects = group_by_key(
        collect_rows(
            mended.faults.frame.select("relation_id", "odd_ends", "gaps", "crossings")
        )
    )
    assert [defects[key] for key in (SOUND, TWO_GAPS, SPURS, BOW_TIE)] == [
        [],
        [(4, 2, 0)],
        [(4, 0, 0)],
        [(0, 0, 1)],
    ]
    assert defects[LINE]
    assert not {SOUND, LINE} & set(shapes)


def test_repairs_every_open_city_boundary_with_multiple_edges(
    spark, data_dir, database
):
    rings_df = boundary_repair(spark, data_dir)
    repaired = group_by_key(
        collect_rows(
            rings_df.select(
                "relation_id", "shell_no", "is_hole", "ring_no", "pos", "lon", "lat"
            )
        )
    )
    open_boundaries = (
        database.sql(BOUNDARY_QUALITY_REPORT)
        .filter("status = 'open' AND edges > 1")
        .select("relation_id")
    )
    assert set(repaired) == {
        relation_id for (relation_id,) in open_boundaries.fetchall()
    }
    assert all(
        build_multipolygon(spark, vertices).isValid() for vertices in repaired.values()
    )


def test_counts_breweries_in_repaired_cities(spark, tmp_path):
    counts_df = repaired_city_breweries(
        spark, write_tables(tmp_path, odd_rows.tables())
    )
    assert collect_rows(counts_df.select("name", "gaps", "repaired", "breweries")) == [
        ("Gap", 1, True, 1),
        ("Halved", 0, True, 1),
        ("Line", 1, False, None),
        ("Linked", 0, True, 0),
        ("Spur", 0, True, 1),
    ]
