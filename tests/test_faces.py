import random
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest

from brewatlas.operators import faces
from brewatlas.plans.polygons import (
    boundary_loose_edges,
    boundary_rings_stitched,
    city_polygon_rings,
    city_polygons,
)
from brewatlas.plans.shared_sql import MAP_CTES
from tests import brute_force, jts
from tests.support import (
    EDGE_SCHEMA,
    assert_same_rows,
    frame,
    sort_rows,
    path_edges,
    ring_edges,
    collect_rows,
    square,
)


def to_degrees(*coords):
    return tuple(Decimal(value).scaleb(-7) for value in coords)


def make_random_lattice_edges(key, seed):
    """Return random lattice sides and diagonals that form many faces, holes, dangles and bridges but never cross."""
    rng = random.Random(seed)
    segments = [
        ((x, y), (x + dx, y + dy))
        for x in range(9)
        for y in range(9)
        for dx, dy in ((1, 0), (0, 1), (1, 1))
    ]
    return [
        edge
        for segment in segments
        if rng.random() < 0.38
        for edge in path_edges(key, *segment)
    ]


def expected_polygons(spark, edges):
    """Return (key, polygon_no, area, edges, min_y, min_x, max_y, max_x) rows for the polygons built by JTS."""
    rows = []
    for key, group_edges in brute_force.group_by_key(edges).items():
        polygons = []
        for rings in jts.polygonize(spark, group_edges):
            shell, *holes = (
                abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)))
                for ring in rings
            )
            xs, ys = zip(*rings[0])
            num_edges = sum(len(ring) - 1 for ring in rings)
            polygons.append(
                (
                    (min(ys), min(xs), max(ys), max(xs)),
                    (shell - sum(holes)) / 2e14,
                    num_edges,
                )
            )
        rows += [
            (key, no, area, num_edges, *bbox)
            for no, (bbox, area, num_edges) in enumerate(sorted(polygons), 1)
        ]
    return rows


def expected_rings(spark, edges):
    """Yield (key, polygon_no, ring_no, is_hole, pos, y, x) rows for the polygons built by JTS."""

    def doubled_area(ring):
        return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring))

    def normalize_ring(ring, sign):
        points = [
            (y, x)
            for x, y in (ring if sign * doubled_area(ring) > 0 else ring[::-1])[1:]
        ]
        return points[points.index(min(points)) :] + points[: points.index(min(points))]

    for key, group_edges in brute_force.group_by_key(edges).items():
        polygons = []
        for shell, *holes in jts.polygonize(spark, group_edges):
            xs, ys = zip(*shell)
            area = abs(doubled_area(shell)) - sum(
                abs(doubled_area(hole)) for hole in holes
            )
            rings = [
                normalize_ring(shell, 1),
                *sorted(normalize_ring(hole, -1) for hole in holes),
            ]
            polygons.append(
                (min(ys), min(xs), max(ys), max(xs), area, sum(map(len, rings)), rings)
            )
        for polygon_no, (*_, rings) in enumerate(sorted(polygons), 1):
            for ring_no, ring in enumerate(rings):
                yield from (
                    (key, polygon_no, ring_no, ring_no > 0, pos, *point)
                    for pos, point in enumerate(ring)
                )


@pytest.fixture(scope="module")
def city_edges(database):
    return brute_force.group_by_key(
        database.sql(
            f"WITH {MAP_CTES} SELECT relation_id, x1, y1, x2, y2 FROM city_edge"
        ).fetchall()
    )


def test_polygonizes_random_lattices_and_nested_rings(spark, any_size):
    edges = (
        make_random_lattice_edges(1, 1)
        + make_random_lattice_edges(None, 2)
        + ring_edges(None, *square(-1, -1, 12))
    )
    edges += [
        edge
        for inset in range(4)
        for edge in ring_edges(3, *square(inset, inset, 10 - 2 * inset))
    ]
    edges = [(key, *(10**6 * value for value in coords)) for key, *coords in edges]
    result_df = faces.polygons(frame(spark, edges, EDGE_SCHEMA), "relation_id")
    assert_same_rows(collect_rows(result_df), expected_polygons(spark, edges))


def test_city_polygons(spark, data_dir, database):
    edges = database.sql(
        f"WITH {MAP_CTES} SELECT DISTINCT name, x1, y1, x2, y2 FROM city_edge"
    ).fetchall()
    expected = [
        (*row[:4], *to_degrees(*row[4:])) for row in expected_polygons(spark, edges)
    ]
    assert_same_rows(collect_rows(city_polygons(spark, data_dir)), expected)


def test_holes_merge_on_shared_edge_but_not_on_shared_vertex(spark, any_size):
    touching_holes = [(0, 0), (3, 1), (1, 3)], [(3, 1), (6, 1), (6, 3)]
    rings = [
        square(0, 0, 20),
        *touching_holes,
        square(8, 8, 2),
        square(10, 8, 2),
        square(14, 14, 5),
        square(15, 15, 1),
    ]
    edges = {edge for ring in rings for edge in ring_edges(None, *ring)} | set(
        path_edges(None, (20, 20), (19, 19))
    )
    edges |= {
        *ring_edges(1, (0, 0), (4, 0), (9, 0), (9, 9), (4, 9), (0, 9)),
        *path_edges(1, (4, 0), (4, 9), (5, 5)),
    }
    result_df = faces.build_polygon_rings(
        frame(spark, edges, EDGE_SCHEMA), "relation_id"
    )
    assert_same_rows(
        collect_rows(result_df.select(*result_df.columns[:-2], "y", "x")),
        expected_rings(spark, edges),
    )


def test_polygon_can_combine_simple_and_branching_rings(spark, any_size):
    edges = ring_edges(None, *square(0, 0, 30)) + path_edges(
        None, (0, 0), (1, 2), (2, 2)
    )
    edges += [
        edge
        for inset in range(3)
        for edge in ring_edges(None, *square(5 + inset, 5 + inset, 8 - 2 * inset))
    ]
    edges += ring_edges(None, *square(20, 20, 2)) + ring_edges(None, *square(22, 22, 3))
    edges += path_edges(None, (15, 1), (16, 2), (17, 1)) + ring_edges(
        1, *square(0, 0, 30)
    )
    edges += ring_edges(1, *((x, x % 2 - 9) for x in range(-60, 90)), (15, 99))
    result_df = faces.build_polygon_rings(
        frame(spark, edges, EDGE_SCHEMA), "relation_id"
    )
    assert_same_rows(
        collect_rows(result_df.select(*result_df.columns[:-2], "y", "x")),
        expected_rings(spark, edges),
    )


def test_city_polygon_rings(spark, data_dir, database):
    edges = database.sql(
        f"WITH {MAP_CTES} SELECT DISTINCT name, x1, y1, x2, y2 FROM city_edge"
    ).fetchall()

    def count_shapes(rows):
        """Count polygons by name and vertices, ignoring polygon_no because ties may be numbered in any order."""
        polygons = brute_force.group_by_key(
            (row[:2], *row[2:]) for row in sort_rows(rows)
        )
        return Counter(
            (name, tuple(vertices)) for (name, _), vertices in polygons.items()
        )

    actual = collect_rows(city_polygon_rings(spark, data_dir))
    assert count_shapes(actual) == count_shapes(
        (*row[:5], *to_degrees(*row[5:])) for row in expected_rings(spark, edges)
    )
    areas = Counter()
    for (*polygon_key, _), ring in brute_force.group_by_key(
        (row[:3], *row[5:]) for row in actual
    ).items():
        areas[tuple(polygon_key)] += (
            sum(x1 * y2 - x2 * y1 for (y1, x1), (y2, x2) in pairwise(ring + ring[:1]))
            / 2
        )
    expected_areas = [row[:3] for row in expected_polygons(spark, edges)]
    assert_same_rows(
        [(*polygon_key, float(area)) for polygon_key, area in areas.items()],
        expected_areas,
    )


def test_finds_bridges_and_dangles_with_crossing_edges(spark, any_size):
    rng = random.Random(6)
    edges = set(make_random_lattice_edges(0, 3))
    for key in range(1, 9):
        points = [(rng.randrange(100), rng.randrange(100)) for _ in range(14)]
        edges |= {
            edge for _ in range(16) for edge in path_edges(key, *rng.sample(points, 2))
        }
    edges |= {*ring_edges(9, *square(0, 0, 1)), *ring_edges(9, *square(5, 5, 1))}
    edges |= {*path_edges(9, (1, 1), (2, 3), (5, 5)), *path_edges(9, (2, 3), (2, 9))}
    expected = [
        (key, *edge, kind)
        for key, group_edges in brute_force.group_by_key(edges).items()
        for edge, kind in brute_force.find_dangles_and_bridges(group_edges).items()
    ]
    assert {row[-1] for row in expected} == {"dangle", "bridge"}
    assert collect_rows(
        faces.find_bridges_and_dangles(frame(spark, edges, EDGE_SCHEMA))
    ) == sorted(expected)


def test_boundary_loose_edges(spark, data_dir, city_edges):
    expected = [
        (key, *to_degrees(y1, x1, y2, x2), kind)
        for key, group_edges in city_edges.items()
        for (x1, y1, x2, y2), kind in brute_force.find_dangles_and_bridges(
            group_edges
        ).items()
    ]
    assert collect_rows(boundary_loose_edges(spark, data_dir)) == sorted(expected)


def test_stitched_rings_start_at_smallest_vertex(spark, any_size):
    long_ring = [(x, x % 2) for x in range(150)] + [(75, 40)]
    edges = (
        ring_edges(1, *long_ring)
        + ring_edges(1, *square(70, 10, 3)[::-1])
        + ring_edges(1, *square(-9, -9, 2))
    )
    edges += ring_edges(2, (0, 0), (4, 4), (4, 0), (0, 4)) + ring_edges(
        3, (0, 0), (9, 9), (9, 0), (0, 2)
    )
    edges += (
        ring_edges(4, *square(0, 0, 2))
        + ring_edges(4, *square(2, 2, 2))
        + path_edges(5, *square(0, 0, 2))
    )
    expected = [
        (key, *row)
        for key, group_edges in brute_force.group_by_key(edges).items()
        for row in brute_force.stitch_rings(group_edges)
    ]
    assert collect_rows(faces.stitch_rings(frame(spark, edges, EDGE_SCHEMA))) == sorted(
        expected
    )


def test_boundary_rings_stitched(spark, data_dir, city_edges):
    expected = [
        (key, ring_no, pos, *to_degrees(y, x))
        for key, group_edges in city_edges.items()
        for ring_no, pos, x, y in brute_force.stitch_rings(group_edges)
    ]
    assert collect_rows(boundary_rings_stitched(spark, data_dir)) == sorted(expected)
