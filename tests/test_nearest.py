import logging
import math
import random

import numpy as np
import pytest

from brewatlas.operators.nearest import (
    find_nearest_points,
    find_nearest_segment,
    find_segments_within,
)
from brewatlas.plans import containment, inference
from brewatlas.plans.shared_sql import MAP_CTES
from brewatlas.workspace import save
from tests.brute_force import group_by_key, distance_to_edge
from tests.support import (
    EDGE_SCHEMA,
    POINT_SCHEMA,
    MapBuilder,
    frame,
    ring_edges,
    collect_rows,
    write_tables,
)


def make_clustered_points(rng, count):
    """Generate equal numbers of coincident points, dense lattice points with many ties, and widely scattered points."""
    coords = [(5, 5)] * (count // 3) + [
        (rng.randrange(12), rng.randrange(12)) for _ in range(count // 3)
    ]
    coords += [(rng.randrange(10**7), rng.randrange(10**7)) for _ in range(count // 3)]
    rng.shuffle(coords)
    return [(id_, *coord) for id_, coord in enumerate(coords)]


def test_knn_handles_ties_coincident_points_and_outliers(spark, any_size):
    rng = random.Random(9)
    targets = [
        (id_, x + 17 * 10**8, y) for id_, x, y in make_clustered_points(rng, 900)
    ]
    queries = [(id_, x + 17 * 10**8, y) for id_, x, y in make_clustered_points(rng, 90)]
    queries += [(-1, -18 * 10**8, -9 * 10**8), (-2, 0, 0)]
    expected = [
        (id_, rank, target)
        for id_, x, y in queries
        for rank, (_, target) in enumerate(
            sorted(((x - tx) ** 2 + (y - ty) ** 2, t) for t, tx, ty in targets)[:5], 1
        )
    ]
    targets_df = frame(spark, targets, POINT_SCHEMA).withColumnRenamed("id", "target")
    result_df = find_nearest_points(
        frame(spark, queries, POINT_SCHEMA), "id", targets_df, "target", k=5
    )
    assert collect_rows(result_df.select("id", "rank", "target")) == sorted(expected)


def test_equidistant_centroids_tie_despite_rounding_error(spark):
    centroids = [(name, 2**28 + sign / 3, 0.0) for name, sign in (("b", -1), ("a", 1))]
    centroids += [
        (name, -(2**28) + sign / 3, 0.0) for name, sign in (("d", -1), ("c", 1))
    ]
    queries_df = frame(spark, [(1, 2**28, 0), (2, -(2**28), 0)], POINT_SCHEMA)
    result_df = find_nearest_points(
        queries_df,
        "id",
        frame(spark, centroids, "name string, x double, y double"),
        "name",
    )
    assert collect_rows(result_df.select("id", "name")) == [(1, "a"), (2, "c")]


@pytest.fixture(scope="module")
def borders():
    rng = random.Random(10)
    edges = ring_edges(9, (-(10**7), 0), (10**7, 2000), (0, -(10**7)))
    for key in range(4):
        vertices = [
            (rng.randrange(40) + 20 * step, rng.randrange(40) + 300 * key)
            for step in range(120)
        ]
        edges += ring_edges(key, *vertices)
    edges += [(7, *edge[1:]) for edge in edges if edge[0] == 2]
    points = [
        (id_, rng.randrange(-500, 3000), rng.randrange(-500, 1500))
        for id_ in range(150)
    ] + [(-1, 10**9, 10**8)]
    distances = [
        (
            id_,
            math.floor(min(distance_to_edge(edge, x, y) for edge in group_edges) + 0.5),
            key,
        )
        for id_, x, y in points
        for key, group_edges in group_by_key(edges).items()
    ]
    return edges, points, distances


def test_finds_nearest_segment_at_any_distance(spark, borders):
    edges, points, distances = borders
    result_df = find_nearest_segment(
        frame(spark, points, POINT_SCHEMA),
        "id",
        frame(spark, edges, EDGE_SCHEMA),
        "relation_id",
    )
    expected = [
        (id_, *min(candidates)) for id_, candidates in group_by_key(distances).items()
    ]
    assert collect_rows(result_df.select("id", "distance", "relation_id")) == sorted(
        expected
    )


def test_finds_all_boundaries_within_max_distance(spark, borders, any_size):
    edges, points, distances = borders
    saved_points = save(frame(spark, points, POINT_SCHEMA))
    result_df = find_segments_within(
        saved_points, "id", frame(spark, edges, EDGE_SCHEMA), "relation_id", 250
    )
    assert collect_rows(result_df.select("id", "distance", "relation_id")) == sorted(
        row for row in distances if row[1] <= 250
    )


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (inference.knn_brewery_city, (None, 0)),
        (inference.knn_brewery_city_sampled, (None, None)),
        (inference.nearest_centroid_city, (None, None, None)),
        (containment.breweries_outside_cities, (None, None, None)),
    ],
)
def test_brewery_without_neighbours_is_retained(spark, tmp_path, query, answer):
    builder = MapBuilder()
    brewery_id = builder.brewery(1, 1)
    assert collect_rows(
        query(spark, write_tables(tmp_path, {"map_elements": builder.rows}))
    ) == [(brewery_id, *answer)]


@pytest.fixture(scope="module")
def known(database):
    labelled_nodes_sql = "SELECT id, x, y, lower(trim(tags['addr:city'], ' ')) AS label FROM node WHERE lat <> 0 AND label <> ''"
    return (
        database.sql(f"WITH {MAP_CTES} {labelled_nodes_sql} ORDER BY id")
        .df()
        .set_index("id")
    )


def test_sampled_knn_is_accurate_consistent_and_deterministic(
    spark, data_dir, database, known
):
    rows = collect_rows(inference.knn_brewery_city_sampled(spark, data_dir))
    positions = group_by_key(
        database.sql(f"WITH {MAP_CTES} SELECT id, x, y FROM brewery").fetchall()
    )
    assert [row[0] for row in rows] == sorted(set(positions) - set(known.index))

    neighbour_ids = sorted({neighbour for _, neighbour, _ in rows})
    too_far_count = 0
    for brewery, neighbour, city in rows:
        ((x, y),) = positions[brewery]
        distances = np.hypot(known["x"] - x, known["y"] - y)
        assert city == known["label"][neighbour]
        assert distances[neighbour] == distances[neighbour_ids].min()
        too_far_count += (distances < distances[neighbour]).sum() > 25
    assert too_far_count <= 0.05 * len(rows)
    assert collect_rows(inference.knn_brewery_city_sampled(spark, data_dir)) == rows
    assert (
        collect_rows(inference.knn_brewery_city_sampled(spark, data_dir, seed=1))
        != rows
    )


def test_classifier_holdout_accuracy_meets_nearest_neighbour_baseline(
    spark, data_dir, known, caplog
):
    with caplog.at_level(logging.INFO, "brewatlas"):
        rows = collect_rows(inference.city_classifier_holdout(spark, data_dir))
    holdout = known[known.index % 5 == 0]
    training = known[known.index % 5 != 0]
    nearest_ids = [
        np.hypot(training["x"] - x, training["y"] - y).idxmin()
        for x, y in zip(holdout["x"], holdout["y"])
    ]
    baseline = np.mean(
        training["label"][nearest_ids].to_numpy() == holdout["label"].to_numpy()
    )
    accuracy = np.mean([label == predicted for _, label, predicted in rows])

    assert [row[:2] for row in rows] == list(holdout["label"].items())
    assert {row[2] for row in rows} <= set(training["label"])
    assert accuracy >= baseline
    assert f"{accuracy:.4f}" in caplog.text
