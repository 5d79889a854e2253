"""Test queries on a small dataset against hand-computed results, independent of both the code and its SQL statement."""

import pytest

from brewatlas.plans.catalog import get_named_queries
from brewatlas.plans.inference import city_classifier_holdout
from tests.support import (
    MapBuilder,
    assert_same_rows,
    checkin,
    feature,
    message,
    collect_rows,
    square,
    update,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables with breweries 1 to 3 in Oak, 4 in adjacent Elm, 5 in Ash (incomplete boundary), and 6 east of all cities."""
    builder = MapBuilder()
    for x, y, city in [
        (2, 12, "Oak"),
        (5, 15, "Oak"),
        (8, 18, None),
        (15, 15, "Elm"),
        (35, 15, None),
        (50, 15, "Oak"),
    ]:
        builder.brewery(x, y, city)
    south = builder.node(10, 10)
    north = builder.node(10, 20)
    shared_border = builder.way(south, north)
    builder.city("Oak", shared_border, builder.way(north, (0, 20), (0, 10), south))
    builder.city("Elm", shared_border, builder.way(north, (20, 20), (20, 10), south))
    builder.city("Ash", builder.way(*square(30, 10, 10)), 404)
    builder.city(
        "Province", builder.ring(square(-5, 5, 30)), ("relation", 1), level="4"
    )
    checkins = [
        (0, 1, "ale"),
        (5000, 1, "ale"),
        (5000, 2, "water"),
        (21_000, 1, "stout"),
        (30_000, 9, "ale"),
    ]
    tables = {
        "map_elements": builder.rows + builder.rows[:2],
        "city_features": [
            (1, feature("1", "Oak", 200_000, (0.05, 0.15))),
            (2, feature("2", "Elm", 50, (0.15, 0.15))),
        ],
        "beer_styles": [("ale",), ("stout",)],
        "checkin_history": [
            (at_ms, city, "Oak", style) for at_ms, city, style in checkins
        ],
        "checkin_messages": [
            message(offset, at_ms, checkin(city, style))
            for offset, (at_ms, city, style) in enumerate(checkins)
        ],
        "update_messages": [
            message(offset, offset, update(*pair))
            for offset, pair in enumerate([(1, 1), (2, 1), (1, 4), (2, 0)])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


EXAMPLES = {
    "brewery_city_pairs": (
        "brewery_id name",
        [(1, "Oak"), (2, "Oak"), (3, "Oak"), (4, "Elm")],
    ),
    "brewery_counts_tag_or_boundary": (
        "name tagged inferred rank",
        [("Oak", 3, 1, 1), ("Elm", 1, 0, 2)],
    ),
    "brewery_counts_by_admin_level": (
        "name breweries",
        [("Oak", 3), ("Elm", 1), ("Province", 4)],
    ),
    "top_cities_corrected_tags": ("rank name count", [(1, "Oak", 3), (2, "Elm", 1)]),
    "breweries_outside_cities": ("brewery_id", [(5,), (6,)]),
    "city_neighbours": ("shared_edges", [(1,)]),
    "unresolved_references": (
        "owner_id pos target_id reason",
        [(3, 1, 404, "missing")],
    ),
    "city_polygons": ("name area edges", [("Oak", 0.01, 4), ("Elm", 0.01, 4)]),
    "knn_brewery_city": ("brewery_id city votes", [(3, "oak", 3), (5, "oak", 3)]),
    "nearest_centroid_city": ("brewery_id city", [(3, "elm"), (5, "oak")]),
    "city_weights_load": ("city_id weight", [(1, 200_000 * 447)]),
    "sliding_count_log": (
        "at_ms count",
        [
            (0, 1),
            (5000, 2),
            (20_000, 1),
            (21_000, 2),
            (25_000, 1),
            (41_000, 0),
            (30_000, 1),
            (50_000, 0),
        ],
    ),
    "city_marker_intervals": (
        "city_id start_ms end_ms checkins",
        [(1, 0, 41_000, 3), (9, 30_000, 50_000, 1)],
    ),
    "update_log_audit": (
        "city_id jumps first_bad_offset last_count",
        [(1, 1, 2, 4), (2, 0, None, 0)],
    ),
    "marker_scale_history": ("log_offset max_count", [(0, 1), (1, 1), (2, 4), (3, 4)]),
    "stream_city_totals": ("city_id count", [(1, 3), (9, 1)]),
    "stream_retry_suppression": ("log_offset", [(0,), (2,), (3,), (4,)]),
    "stream_live_map": ("label radius", [("Oak: 4", 13.0)]),
    "stream_checkins_to_map": ("label radius", [("Oak: 1", 7.0)]),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(spark, folder, name):
    columns, expected = EXAMPLES[name]
    assert_same_rows(
        collect_rows(get_named_queries()[name](spark, folder).select(columns.split())),
        expected,
    )


def test_classifier_predicts_minority_city_next_to_majority_city(spark, tmp_path):
    builder = MapBuilder()
    for x, city in [
        (3, "Town"),
        (4, "Town"),
        (5, "Town"),
        (1, "Hamlet"),
        (0, "Hamlet"),
    ]:
        builder.node(x, 10, {"addr:city": city})
    predictions = city_classifier_holdout(
        spark, write_tables(tmp_path, {"map_elements": builder.rows})
    )
    assert collect_rows(predictions) == [(5, "hamlet", "hamlet")]
