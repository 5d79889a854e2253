import random
from collections import Counter
from itertools import pairwise

import pytest

from brewatlas.errors import InputError
from brewatlas.operators import cells
from brewatlas.plans.cells import city_cell_cover, node_cells
from brewatlas.plans.rankings import brewery_counts_by_cells, planet_brewery_counts
from brewatlas.plans.shared_sql import MAP_CTES
from tests import brute_force, jts, odd_rows
from tests.support import POINT_SCHEMA, frame, open_database, collect_rows, write_tables


@pytest.mark.parametrize("resolution", [0, 7, 15])
def test_assigns_point_to_cell_with_nearest_center(spark, resolution):
    rng = random.Random(8)
    points = [
        (id_, rng.randint(-18 * 10**8, 18 * 10**8), rng.randint(-9 * 10**8, 9 * 10**8))
        for id_ in range(500)
    ]
    points += [(-1, 0, 0), (-2, 18 * 10**8, 9 * 10**8), (-3, -18 * 10**8, -9 * 10**8)]
    result_df = cells.with_cell(frame(spark, points, POINT_SCHEMA), resolution).select(
        "id", "cell"
    )
    assert collect_rows(result_df) == sorted(
        (id_, brute_force.find_nearest_cell(x, y, resolution)[0])
        for id_, x, y in points
    )


def test_rejects_out_of_range_resolution(spark, data_dir):
    with pytest.raises(InputError, match="resolution"):
        node_cells(spark, data_dir, resolution=16)


@pytest.mark.parametrize(
    ("query", "resolution"), [(brewery_counts_by_cells, 7), (planet_brewery_counts, 6)]
)
def test_counts_breweries_by_name_of_city_containing_cell_center(
    spark, data_dir, database, query, resolution
):
    edges = database.sql(
        f"WITH {MAP_CTES} SELECT DISTINCT name, x1, y1, x2, y2 FROM city_edge"
    ).fetchall()
    points = database.sql(f"WITH {MAP_CTES} SELECT x, y FROM brewery").fetchall()
    counts_by_center = Counter(
        brute_force.unproject(*brute_force.find_nearest_cell(*point, resolution)[1])
        for point in points
    )
    expected = Counter()
    for name, city_edges in brute_force.group_by_key(edges).items():
        shells = [
            [a + b for a, b in pairwise(rings[0])]
            for rings in jts.polygonize(spark, city_edges)
        ]
        for center, brewery_count in counts_by_center.items():
            if any(brute_force.contains(shell, *center) for shell in shells):
                expected[name] += brewery_count
    assert dict(collect_rows(query(spark, data_dir))) == expected


def test_cell_cover_is_complete_and_flags_only_interior_cells(spark, tmp_path):
    input_dir = write_tables(tmp_path, odd_rows.tables())
    borders = (
        open_database(input_dir)
        .sql(f"WITH {MAP_CTES} SELECT relation_id, x1, y1, x2, y2 FROM border")
        .fetchall()
    )
    covers = brute_force.group_by_key(collect_rows(city_cell_cover(spark, input_dir)))
    side_length = brute_force.hex_side_length(7)
    assert any(is_interior for cover in covers.values() for _, is_interior in cover)

    for relation_id, edges in brute_force.group_by_key(borders).items():
        cover = dict(covers[relation_id])
        for x1, y1, x2, y2 in edges:
            for step in range(201):
                boundary_cell, _ = brute_force.find_nearest_cell(
                    x1 + (x2 - x1) * step / 200, y1 + (y2 - y1) * step / 200, 7
                )
                assert cover[boundary_cell] is False
        projected_edges = [
            brute_force.project(*edge[:2]) + brute_force.project(*edge[2:])
            for edge in edges
        ]
        nearby_cells = brute_force.find_nearby_cells(*edges[0][:2], 7, reach=25)
        assert set(cover) <= set(nearby_cells)
        for cell, center in nearby_cells.items():
            is_inside = brute_force.contains(edges, *brute_force.unproject(*center))
            if (
                min(
                    brute_force.distance_to_edge(edge, *center)
                    for edge in projected_edges
                )
                > 2 * side_length
            ):
                assert cover.get(cell) is (True if is_inside else None)
            else:
                assert cell in cover if is_inside else not cover.get(cell)
