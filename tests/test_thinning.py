import math
import random
from itertools import accumulate, pairwise

from brewatlas.operators import thinning
from brewatlas.plans.boundaries import boundary_ways_thinned
from brewatlas.plans.shared_sql import MAP_CTES
from tests.brute_force import group_by_key, distance_to_edge, min_vertex_count
from tests.support import frame, collect_rows

TOLERANCE = 5000


def assert_within_tolerance(points: dict[int, tuple], retained_positions: list[int]):
    assert (retained_positions[0], retained_positions[-1]) == (min(points), max(points))
    for start, end in pairwise(retained_positions):
        dropped = [point for pos, point in points.items() if start < pos < end]
        assert all(
            distance_to_edge(points[start] + points[end], *point) <= TOLERANCE
            for point in dropped
        )


def point_on_circle(centre_x, radius, turns):
    return centre_x + round(radius * math.cos(math.tau * turns)), round(
        radius * math.sin(math.tau * turns)
    )


def random_walk_line(rng, num_vertices):
    return list(
        zip(
            range(0, 200 * num_vertices, 200),
            accumulate(rng.randint(-1500, 1500) for _ in range(num_vertices)),
        )
    )


def test_simplify_lines_handles_edge_cases(spark):
    rng = random.Random(11)
    lines = [
        [(0, 0)],
        [(0, 0), (0, 0), (0, 0)],
        [(step * 1000, 0) for step in range(200)],
        [(0, 0), (50_000, 0), (100_000, 0), (50_000, 0), (0, 0)],
        [
            (round(60_000 * math.cos(step / 20)), round(60_000 * math.sin(step / 20)))
            for step in range(127)
        ],
        [(step * 3000, step % 2 * 7000) for step in range(60)],
        [
            (step * 300 + rng.randrange(2000), round(20_000 * math.sin(step / 25)))
            for step in range(200)
        ],
        *(
            [(rng.randrange(20_000), rng.randrange(20_000)) for _ in range(25)]
            for _ in range(10)
        ),
        [
            (0, 0),
            *(point_on_circle(100_000, 4500, step / 3) for step in range(12)),
            (100_000, 0),
        ],
        *(random_walk_line(rng, 120) for _ in range(12)),
    ]
    rows = [
        (way_id, [(pos, -pos, *point) for pos, point in enumerate(line)])
        for way_id, line in enumerate(lines)
    ]
    lines_df = frame(
        spark,
        rows,
        "way_id bigint, vertices array<struct<pos: int, node_id: bigint, x: bigint, y: bigint>>",
    )
    simplified = group_by_key(collect_rows(thinning.simplify_lines(lines_df)))
    for way_id, line in enumerate(lines):
        assert all(node_id == -pos for pos, node_id in simplified[way_id])
        assert_within_tolerance(
            dict(enumerate(line)), [pos for pos, _ in simplified[way_id]]
        )
        assert len(simplified[way_id]) == min_vertex_count(line, TOLERANCE)


def test_simplified_city_boundaries_have_minimum_vertex_count(
    spark, data_dir, database
):
    vertices_sql = "SELECT way_id, pos, x, y FROM vertex SEMI JOIN (FROM area_way WHERE admin_level = 8) USING (way_id)"
    ways = group_by_key(
        database.sql(f"WITH {MAP_CTES} {vertices_sql} ORDER BY ALL").fetchall()
    )
    rows = collect_rows(boundary_ways_thinned(spark, data_dir))
    simplified = group_by_key(rows)
    assert set(simplified) == set(ways)
    for way_id, vertices in ways.items():
        assert_within_tolerance(
            {pos: (x, y) for pos, x, y in vertices},
            [pos for pos, _ in simplified[way_id]],
        )
    assert len(rows) == sum(
        min_vertex_count([row[1:] for row in vertices], TOLERANCE)
        for vertices in ways.values()
    )
