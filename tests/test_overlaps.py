import math
import random
from itertools import combinations

from brewatlas.operators.areas import Areas
from brewatlas.operators.overlaps import find_overlaps
from brewatlas.plans.containment import city_overlaps
from tests import jts
from tests.support import (
    EDGE_SCHEMA,
    MapBuilder,
    assert_same_rows,
    frame,
    ring_edges,
    collect_rows,
    square,
    write_tables,
)


def random_star_polygon(rng):
    x, y = (5 * 10**8 + rng.randrange(10**6) for _ in "xy")
    polar_coords = (
        (math.tau * step / 40, rng.randrange(10**5, 5 * 10**5)) for step in range(40)
    )
    return [
        (x + round(radius * math.cos(angle)), round(radius * math.sin(angle)) - y)
        for angle, radius in polar_coords
    ]


def test_intersection_areas_match_jts(spark, any_size):
    rng = random.Random(8)
    rings = [random_star_polygon(rng) for _ in range(8)]
    polygons = [
        jts.geometry(
            spark, f"POLYGON (({', '.join(f'{x} {y}' for x, y in ring + ring[:1])}))"
        )
        for ring in rings
    ]
    intersections = [
        (a, b, polygons[a].intersection(polygons[b]).getArea() / 1e14)
        for a, b in combinations(range(8), 2)
    ]
    edges = [edge for key, ring in enumerate(rings) for edge in ring_edges(key, *ring)]
    actual = collect_rows(find_overlaps(Areas(frame(spark, edges, EDGE_SCHEMA))))
    assert 5 < len(actual) < len(intersections)
    assert_same_rows(actual, [pair for pair in intersections if pair[2]])


def test_adjacent_cities_and_enclaves_are_not_overlaps(spark, tmp_path):
    builder = MapBuilder()
    outer = builder.ring(square(0, 10, 30))
    hole = builder.ring(square(10, 20, 10))
    surrounding = builder.city("Town", outer, hole)
    enclave = builder.city("Town", hole)
    duplicate = builder.city("Twin", hole)
    contained = builder.city("Within", builder.ring(square(1, 11, 2)))
    builder.city("Below", builder.ring([(30, 10), (60, 10), (60, 20)]))
    builder.city("Above", builder.ring([(30, 10), (39, 13), (60, 20), (30, 20)]))
    builder.city("Open", builder.way(*square(0, 10, 30)))
    for x, y in [(15, 25), (16, 25), (25, 35)]:
        builder.brewery(x, y)
    result_df = city_overlaps(
        spark, write_tables(tmp_path, {"map_elements": builder.rows * 2})
    )
    assert_same_rows(
        collect_rows(result_df),
        [(surrounding, contained, 0.0004, 0), (enclave, duplicate, 0.01, 2)],
    )
