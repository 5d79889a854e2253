import math
import random

from brewatlas.operators.areas import Areas
from tests import brute_force
from tests.support import (
    EDGE_SCHEMA,
    POINT_SCHEMA,
    frame,
    path_edges,
    ring_edges,
    collect_rows,
    square,
)


def expected_pairs(edges, points):
    edges_by_area = brute_force.group_by_key(edges)
    return sorted(
        (id_, key)
        for id_, x, y in points
        for key, area_edges in edges_by_area.items()
        if brute_force.contains(area_edges, x, y)
    )


def locate_points(areas, points_df):
    return collect_rows(areas.locate(points_df).select("id", "relation_id"))


def test_rectangle_includes_only_west_and_north_boundaries(spark):
    points_by_name = {
        "west": (0, 5),
        "east": (10, 5),
        "south": (5, 0),
        "north": (5, 10),
        "inside": (5, 5),
        "outside": (5, 11),
    }
    points_df = frame(
        spark,
        [(name, *point) for name, point in points_by_name.items()],
        "id string, x bigint, y bigint",
    )
    areas = Areas(frame(spark, ring_edges(1, *square(0, 0, 10)), EDGE_SCHEMA))
    assert locate_points(areas, points_df) == [("inside", 1), ("north", 1), ("west", 1)]


def test_unclosed_areas_contain_no_points(spark):
    edges = (
        path_edges(1, *square(0, 0, 10))
        + ring_edges(2, *square(0, 0, 10))
        + path_edges(2, (0, 0), (-1, -1))
    )
    areas = Areas(frame(spark, edges, EDGE_SCHEMA))
    assert collect_rows(areas.assign(frame(spark, [(1, 5, 5)], POINT_SCHEMA))) == [
        (1, 5, 5, 0, None)
    ]


def test_grid_points_in_self_intersecting_rings_match_brute_force(spark, any_size):
    """Small integer coordinates put many points exactly on vertices, edges and tile boundaries."""
    rng = random.Random(1)
    edges = []
    for key in range(6):
        random_walk = [(0, 0)]
        for _ in range(150):
            random_walk.append(
                tuple(
                    max(-20, min(20, value + rng.randint(-3, 3)))
                    for value in random_walk[-1]
                )
            )
        edges += ring_edges(key, *random_walk)
    points = [(100 * x + y, x, y) for x in range(-22, 23) for y in range(-22, 23)]
    areas = Areas(frame(spark, edges, EDGE_SCHEMA))
    assert locate_points(areas, frame(spark, points, POINT_SCHEMA)) == expected_pairs(
        edges, points
    )


def test_dense_boundary_is_subdivided_into_smaller_tiles(spark, as_if_large):
    rng = random.Random(2)
    dense_ring = [
        (
            round(900 * math.cos(angle) + rng.randint(-9, 9)),
            round(900 * math.sin(angle) + rng.randint(-9, 9)),
        )
        for angle in (step * math.tau / 600 for step in range(600))
    ]
    edges = ring_edges(1, *dense_ring) + ring_edges(
        1, *square(-(10**7), -(10**7), 2 * 10**7)
    )
    edges += ring_edges(2, (-(10**6), -(10**6)), (10**6, 10**6 + 7), (300, -(10**6)))
    coordinates = dense_ring[::3] + [
        (rng.uniform(-1100, 1100), rng.uniform(-1100, 1100)) for _ in range(900)
    ]
    points = [(id_, float(x), float(y)) for id_, (x, y) in enumerate(coordinates)]
    points_df = frame(spark, points, "id bigint, x double, y double")
    areas = Areas(frame(spark, edges, EDGE_SCHEMA))

    assert locate_points(areas, points_df) == expected_pairs(edges, points)
    assert len(areas.index.cuts) > 1
    assert (
        max(
            row_count
            for _, row_count in areas.index.entries.groupBy("tile").count().collect()
        )
        < 100
    )


def test_globe_spanning_edges_do_not_lose_precision(spark):
    edges = ring_edges(
        1,
        (-1_800_000_000, -900_000_000),
        (1_800_000_000, 899_999_999),
        (-1_800_000_000, 900_000_000),
    )
    points = [(id_, 1_799_999_998, 899_999_997 + id_) for id_ in range(4)]
    pairs = locate_points(
        Areas(frame(spark, edges, EDGE_SCHEMA)), frame(spark, points, POINT_SCHEMA)
    )
    assert pairs == expected_pairs(edges, points) == [(2, 1)]


def test_points_away_from_boundaries_are_preaggregated(spark):
    circle = [
        (round(1000 * math.cos(step / 64)), round(1000 * math.sin(step / 64)))
        for step in range(402)
    ]
    edges = ring_edges(1, *circle)
    points = [
        (10_000 * x + y, x, y)
        for x in range(-1100, 1100, 30)
        for y in range(-1100, 1100, 30)
    ]
    areas = Areas(frame(spark, edges, EDGE_SCHEMA))
    aggregated_df = areas.index.bundle(frame(spark, points, POINT_SCHEMA))
    assert aggregated_df.count() < len(points) / 2
    assert collect_rows(areas.tally(aggregated_df, total="sum(points)")) == [
        (1, len(expected_pairs(edges, points)))
    ]
