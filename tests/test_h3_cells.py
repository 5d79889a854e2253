import math
from collections import Counter

import numpy as np
import pytest

from brewatlas.functions import icosahedron
from brewatlas.operators import h3_cells
from brewatlas.plans.cells import icosahedral_cell_index
from brewatlas.plans.containment_sql import BREWERY_CITY_PAIRS
from brewatlas.plans.rankings import brewery_counts_by_cells, brewery_counts_by_h3_cells
from tests.brute_force import group_by_key
from tests.support import (
    EDGE_SCHEMA,
    MapBuilder,
    frame,
    ring_edges,
    collect_rows,
    square,
    write_tables,
)

PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def get_base_cell(cell: int) -> int:
    return cell >> 45 & 127


def digits(cell: int) -> list[int]:
    return [cell >> 3 * (15 - level) & 7 for level in range(1, (cell >> 52 & 15) + 1)]


def make_sphere_points(spark, num_points: int):
    """Generate evenly distributed points on the sphere using a Fibonacci lattice."""
    return spark.range(num_points).selectExpr(
        f"(id * {180 * (3 - math.sqrt(5))}D % 360 - 180) * 1e7 AS x",
        f"degrees(asin((2 * id + 1) / {num_points} - 1)) * 1e7 AS y",
    )


@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "published"),
    [
        (0.0, 0.0, 0, "8075fffffffffff"),
        (37.3615593, -122.0553238, 5, "85283473fffffff"),
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (-33.8688, 151.2093, 7, "87be0e35cffffff"),
        (52.516262, 13.377704, 8, f"{613036919424548863:x}"),
        (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
        (0.0, 0.0, 9, "89754e64993ffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (55.71290588, 37.79506683, 15, f"{644325524701193974:x}"),
    ],
)
def test_cell_ids_match_published_h3_ids(spark, lat, lon, resolution, published):
    point_df = frame(spark, [(lon * 1e7, lat * 1e7)], "x double, y double")
    assert f"{h3_cells.with_cell(point_df, resolution).first().cell:x}" == published


def test_faces_form_icosahedron_with_each_base_cell_on_its_home_face():
    face_centres, _ = icosahedron.frames()
    home_faces = [int(face) for face in icosahedron.HOME_FACES.split()]
    dot_products = icosahedron.base_centres() @ face_centres.T
    assert len(home_faces) == len(dot_products) == 122
    assert dot_products[np.arange(122), home_faces] == pytest.approx(
        dot_products.max(axis=1), abs=1e-12
    )
    faces_per_cell = (
        dot_products > dot_products.max(axis=1, keepdims=True) - 1e-12
    ).sum(axis=1)
    assert Counter(faces_per_cell.tolist()) == {1: 80, 2: 30, 5: 12}
    assert set(np.flatnonzero(faces_per_cell == 5)) == PENTAGON_BASE_CELLS


@pytest.mark.parametrize("resolution", [1, 2, 3])
def test_each_valid_id_maps_to_one_compact_cell(spark, resolution):
    """An incorrect rotation on any face would split a cell that spans a face edge, or merge two cells."""
    cell_count = 2 + 120 * 7**resolution
    indexed_pdf = h3_cells.with_cell(
        make_sphere_points(spark, 8 * cell_count), resolution
    ).toPandas()
    lat = np.radians(indexed_pdf["y"] / 1e7)
    lon = np.radians(indexed_pdf["x"] / 1e7)
    vectors_pdf = indexed_pdf.assign(
        a=np.cos(lat) * np.cos(lon), b=np.cos(lat) * np.sin(lon), c=np.sin(lat)
    )
    per_cell = vectors_pdf.groupby("cell")[["a", "b", "c"]]

    assert per_cell.ngroups == cell_count
    assert (per_cell.max() - per_cell.min()).to_numpy().max() < 1.16 / abs(
        icosahedron.lattice_factor(resolution)
    )
    for cell in indexed_pdf["cell"].unique().tolist():
        assert 7 not in digits(cell)
        assert (
            get_base_cell(cell) not in PENTAGON_BASE_CELLS
            or next(filter(None, digits(cell)), 0) != 1
        )


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_polyfill_of_global_tiling_returns_each_cell_once(spark, resolution):
    size = 3 * 10**8
    corners = [
        (x, y)
        for x in range(-18 * 10**8, 18 * 10**8, size)
        for y in range(-9 * 10**8, 9 * 10**8, size)
    ]
    edges = [
        edge
        for key, corner in enumerate(corners)
        for edge in ring_edges(key, *square(*corner, size))
    ]
    cells = collect_rows(
        h3_cells.cells_inside(frame(spark, edges, EDGE_SCHEMA), resolution).select(
            "cell"
        )
    )
    assert len(cells) == len(set(cells)) == 2 + 120 * 7**resolution


def test_cell_index_join_approximates_exact_spatial_join(spark, data_dir, database):
    index = group_by_key(
        collect_rows(
            icosahedral_cell_index(spark, data_dir, resolution=9).select(
                "kind", "cell_hex", "id"
            )
        )
    )
    cities_by_cell = group_by_key(index["city"])
    joined_pairs = {
        (brewery, city)
        for cell, brewery in index["brewery"]
        for (city,) in cities_by_cell[cell]
    }
    exact_pairs = set(
        database.sql(BREWERY_CITY_PAIRS).select("brewery_id", "relation_id").fetchall()
    )
    assert len(joined_pairs & exact_pairs) > 0.9 * len(joined_pairs | exact_pairs)


def test_h3_counts_include_breweries_in_holes(spark, tmp_path):
    builder = MapBuilder()
    builder.city(
        "Holed",
        builder.ring(square(400, 5200, 30)),
        builder.ring(square(410, 5210, 10)),
    )
    builder.city("Open", builder.way(*square(440, 5200, 30)))
    for x, y in [(405, 5205), (415, 5215), (455, 5215), (300, 5000)]:
        builder.brewery(x, y)
    input_dir = write_tables(tmp_path, {"map_elements": builder.rows})
    assert collect_rows(brewery_counts_by_h3_cells(spark, input_dir)) == [("Holed", 2)]


def test_h3_and_grid_counts_differ_near_boundary(spark, tmp_path):
    """The city is a speck around the middle of the published cell 87283472bffffff, and the brewery lies outside it."""
    grid_points_df = spark.range(300**2).selectExpr(
        "-1220850000 + id % 300 * 2000 AS x", "373300000 + id div 300 * 2000 AS y"
    )
    in_cell_df = h3_cells.with_cell(grid_points_df, 7).where(
        f"cell = {0x87283472BFFFFFF}"
    )
    x, y = in_cell_df.selectExpr(
        "round(avg(x) / 1e5, 2)", "round(avg(y) / 1e5, 2)"
    ).first()
    builder = MapBuilder()
    builder.city(
        "Speck",
        builder.ring(
            [
                (round(x + dx / 50, 2), round(y + dy / 50, 2))
                for dx, dy in square(-1, -1, 2)
            ]
        ),
    )
    builder.brewery(-12205.53238, 3736.15593)
    input_dir = write_tables(tmp_path, {"map_elements": builder.rows})
    assert collect_rows(brewery_counts_by_h3_cells(spark, input_dir)) == [("Speck", 1)]
    assert collect_rows(brewery_counts_by_cells(spark, input_dir)) == []


def test_southern_hemisphere_polyfill_covers_only_interior_points(spark):
    west = 1510000000
    south = -340000000
    size = 2000000
    margin = 200000
    edges_df = frame(spark, ring_edges(1, *square(west, south, size)), EDGE_SCHEMA)
    points_df = spark.range(120**2).selectExpr(
        "id % 120 * 25000 - 500000 AS dx", "id div 120 * 25000 - 500000 AS dy"
    )
    indexed_df = h3_cells.with_cell(
        points_df.selectExpr("*", f"{west} + dx AS x", f"{south} + dy AS y"), 7
    )
    classified_df = indexed_df.join(
        h3_cells.cells_inside(edges_df, 7), "cell", "left"
    ).selectExpr(
        f"least(dx, dy, {size} - dx, {size} - dy) AS depth",
        "relation_id IS NOT NULL AS owned",
    )
    unambiguous_df = (
        classified_df.where(f"abs(depth) > {margin}")
        .selectExpr("depth > 0", "owned")
        .distinct()
    )
    assert collect_rows(unambiguous_df) == [(False, False), (True, True)]
