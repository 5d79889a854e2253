"""Test the shuffle volume of full-map jobs, and that shuffle optimizations do not drop edge-case rows."""

import json

import pytest

from brewatlas import workspace
from brewatlas.jobs.extracts import cut_extracts
from brewatlas.operators import faces, graphs
from brewatlas.plans.polygons import city_polygon_rings
from brewatlas.plans.rankings import brewery_counts_by_cells
from brewatlas.sources.elements import ELEMENT_SCHEMA, write_extract
from tests.support import (
    EDGE_SCHEMA,
    MapBuilder,
    configured,
    frame,
    ring_edges,
    collect_rows,
    square,
    write_tables,
)


@pytest.fixture
def shuffled(spark, tmp_path):
    """Provide a job runner that returns the result rows and the event log's shuffle write and read record counts."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    event_log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def run(job):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            event_log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                rows = collect_rows(job())
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        records_written = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        return (
            rows,
            records_written,
            sum(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
        )

    return run


@pytest.mark.parametrize(("broadcast_bytes", "per_node"), [(2**14, 6), (0, 8)])
def test_shuffle_volume_is_bounded_for_province_interior_nodes(
    spark, shuffled, tmp_path, monkeypatch, broadcast_bytes, per_node
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", broadcast_bytes)
    builder = MapBuilder()
    builder.city("Province", builder.ring(square(0, 0, 200)), level="4")
    for y in range(1, 31):
        builder.way(*((x, y) for x in range(1, 101)))
    write_extract(frame(spark, builder.rows, ELEMENT_SCHEMA), f"{tmp_path}/map")

    rows, records_written, records_read = shuffled(
        lambda: cut_extracts(spark, f"{tmp_path}/map", f"{tmp_path}/out").select("id")
    )

    assert len(rows) == len(builder.rows)
    assert max(records_written, records_read) // len(builder.rows) <= per_node


def test_extracts_handle_null_duplicate_and_dangling_references(
    spark, any_size, tmp_path
):
    builder = MapBuilder()
    a = builder.node(2, 2)
    b = builder.node(3, 3)
    c = builder.node(22, 2)
    outside = builder.node(50, 50)
    no_coords = builder.node()
    inside_way = builder.way(a, b, a)
    crossing_way = builder.way(a, a, c)
    incomplete_way = builder.way(b, None, 404, no_coords)
    outside_way = builder.way(outside)
    empty_way = builder.way()
    city = builder.city(
        None,
        inside_way,
        inside_way,
        outside_way,
        empty_way,
        ("node", c),
        ("node", None),
        (None, a),
    )
    route = builder.relation(("node", a), inside_way, outside_way)
    west, east = (
        builder.city(None, builder.ring([(x, 0), (x + 9, 0), (x + 9, 30)]), level="4")
        for x in (0, 20)
    )
    builder.rows += [
        (90, element_type, None, None, None, None, None)
        for element_type in ("way", "relation")
    ]
    builder.rows += [
        (91, "way", None, None, None, [None, {"ref": c}], None),
        (a, "area", None, None, None, None, None),
    ]
    write_extract(frame(spark, builder.rows * 2, ELEMENT_SCHEMA), f"{tmp_path}/map")

    result_df = cut_extracts(spark, f"{tmp_path}/map", f"{tmp_path}/out").select(
        "province_id", "core", "type", "id"
    )

    expected = {
        (west, True): {
            "node": [a, b],
            "way": [inside_way, crossing_way, incomplete_way],
            "relation": [city, route],
        },
        (west, False): {
            "node": [c, outside, no_coords],
            "way": [outside_way, empty_way],
        },
        (east, True): {"node": [c], "way": [crossing_way, 91], "relation": [city]},
        (east, False): {
            "node": [a, b, outside],
            "way": [inside_way, outside_way, empty_way],
        },
    }
    assert collect_rows(result_df) == sorted(
        (*key, element_type, element_id)
        for key, ids_by_type in expected.items()
        for element_type, ids in ids_by_type.items()
        for element_id in ids
    )


def test_disjoint_rings_are_traced_once(spark, shuffled):
    edges = ring_edges(1, *((x, x % 2) for x in range(2000)), (1000, 900)) + ring_edges(
        1, *square(990, 10, 20)
    )

    rows, records_written, _ = shuffled(
        lambda: faces.build_polygon_rings(
            frame(spark, edges, EDGE_SCHEMA), "relation_id"
        )
    )

    assert len(rows) == len(edges) + 4
    # Each edge is shuffled once, and each of its two half-edges at most twice.
    assert records_written // len(edges) <= 5


def test_polygon_rings_handle_null_names_and_duplicate_and_empty_rows(spark, tmp_path):
    builder = MapBuilder()
    builder.city(
        None,
        builder.way((0, 0), (9, 0), None, builder.node(), (0, 9), 404, (0, 0)),
        builder.way((9, 0), (12, 0)),
        builder.way(),
        404,
    )
    builder.city(None, builder.ring([(1, 1), (2, 1), (1, 2)]), ("way", None))
    builder.city("Open", builder.way((20, 0), (29, 0), (29, 9)))
    builder.city("Eight", builder.ring([(30, 0), (34, 4), (34, 0), (30, 4)]))
    builder.city("")

    result_df = city_polygon_rings(
        spark, write_tables(tmp_path, {"map_elements": builder.rows * 2})
    )

    expected_rings = {
        (1, 0): [(0, 0), (9, 0), (0, 9)],
        (1, 1): [(1, 1), (1, 2), (2, 1)],
        (2, 0): [(1, 1), (2, 1), (1, 2)],
    }
    assert collect_rows(
        result_df.selectExpr(
            "name", "polygon_no", "ring_no", "pos", "int(lon * 100)", "int(lat * 100)"
        )
    ) == [
        (None, *ring_key, pos, *point)
        for ring_key, ring in expected_rings.items()
        for pos, point in enumerate(ring)
    ]


@pytest.mark.parametrize("block_rows", [2048, graphs.BLOCK_ROWS])
def test_tracing_shuffles_each_half_edge_once(spark, shuffled, monkeypatch, block_rows):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", block_rows)
    edges = ring_edges(None, *((x, x * x) for x in range(-1000, 1000)))

    rows, records_written, records_read = shuffled(
        lambda: faces.trace_outer_walks(frame(spark, edges, EDGE_SCHEMA), "relation_id")
    )

    assert len(rows) == len(edges) and len({walk_id for _, walk_id, *_ in rows}) == 1
    # Each edge is shuffled once, and each of its two half-edges once.
    assert max(records_written, records_read) // len(edges) <= 3


def test_cell_counts_handle_null_names_and_duplicate_and_empty_rows(
    spark, any_size, tmp_path
):
    builder = MapBuilder()
    zigzag = [(x, x % 2) for x in range(90)]
    builder.city(
        None,
        builder.ring([*zigzag, (90, 60), None, builder.node(), (0, 60)]),
        builder.way(),
        404,
    )
    builder.city(
        None, builder.ring(square(20, 20, 20)), builder.way((0, 60), (-30, 90))
    )
    builder.city("Town", builder.ring(square(60, 20, 60)))
    builder.city("Open", builder.way(*square(0, 0, 60)))
    builder.city("")
    for point in ((10, 30), (30, 30), (70, 30), (110, 70), (200, 30), (None, None)):
        builder.brewery(*point)

    result_df = brewery_counts_by_cells(
        spark, write_tables(tmp_path, {"map_elements": builder.rows * 2})
    )

    assert collect_rows(result_df) == [("Town", 2), (None, 3)]
