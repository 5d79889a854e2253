"""Test that full-map jobs split their input into tasks of bounded size, regardless of the core count."""

import random
import uuid

import pytest

from brewatlas import workspace
from brewatlas.operators import h3_cells
from brewatlas.plans import containment, elements, rankings
from brewatlas.sources import tables
from brewatlas.sources.elements import write_extract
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

UNREFERENCED_NODE_COUNT = 4000


@pytest.fixture(scope="module")
def map_dir(spark, tmp_path_factory) -> str:
    """Write a map as Parquet and ORC: a province, a city, a brewery, a way with a missing node, and many distant nodes."""
    builder, rng = MapBuilder(), random.Random(0)
    builder.brewery(15, 125)
    builder.way(1, 99_999)
    builder.city(
        "Town",
        builder.way((20, 100), (40, 100), (40, 140), (0, 140), (0, 100), (20, 100)),
    )
    builder.city("Province", builder.ring(square(-10, 90, 60)), level="4")
    for _ in range(UNREFERENCED_NODE_COUNT):
        builder.node(*(round(rng.uniform(500, 5000), 5) for _ in "xy"))
    output_dir = write_tables(
        tmp_path_factory.mktemp("map"), {"map_elements": builder.rows}
    )
    write_extract(tables.read_map(spark, output_dir), f"{output_dir}/map_elements.orc")
    return output_dir


@pytest.fixture
def in_many_tasks(spark, map_dir, monkeypatch):
    """Provide a job runner that targets 1 KiB per task and asserts that the map (25+ KiB) yields a stage of 25+ tasks."""
    monkeypatch.setattr(workspace, "TASK_BYTES", 1024)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def run(job):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = job(spark, map_dir)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(
                stage.numTasks
                for stage in map(tracker.getStageInfo, stage_ids)
                if stage
            )
            >= 25
        )
        return result

    return run


def test_partitions_scale_with_row_count_and_session_config_is_restored(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "PARTITION_ROWS", 10)
    settings = {
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": None,
        "spark.sql.shuffle.partitions": "8",
    }
    with configured(spark, settings):
        for num_rows, num_partitions in ((0, 8), (995, 100)):
            with pytest.raises(InterruptedError), workspace.small_tasks(
                spark.range(num_rows)
            ):
                assert [int(spark.conf.get(name)) for name in settings] == [
                    2**20,
                    workspace.TASK_BYTES,
                    num_partitions,
                ]
                raise InterruptedError
            assert {name: spark.conf.get(name, None) for name in settings} == settings


def test_node_assignment_runs_in_small_tasks(in_many_tasks):
    assignments = collect_rows(in_many_tasks(containment.node_city_assignment))
    assert len(assignments) == UNREFERENCED_NODE_COUNT + 11 and (1, 1, 1) in assignments


def test_province_extraction_runs_in_small_tasks(in_many_tasks):
    extracts_df = in_many_tasks(elements.province_extracts)
    assert collect_rows(extracts_df.filter("id = 1")) == [
        (2, element_type, 1, True) for element_type in ("node", "relation", "way")
    ]


def test_reference_resolution_runs_in_small_tasks(in_many_tasks):
    assert collect_rows(in_many_tasks(elements.unresolved_references)) == [
        ("way", 1, 1, "node", 99_999, "missing")
    ]


def test_map_export_runs_in_small_tasks(spark, map_dir, in_many_tasks, tmp_path):
    (tmp_path / "map_elements.parquet").symlink_to(f"{map_dir}/map_elements.parquet")
    exported_df = spark.read.orc(
        in_many_tasks(lambda *_: tables.extract_path(spark, str(tmp_path)))
    )
    assert collect_rows(exported_df.groupBy("type").count()) == [
        ("node", UNREFERENCED_NODE_COUNT + 11),
        ("relation", 2),
        ("way", 3),
    ]


def test_count_by_cells_runs_in_small_tasks(in_many_tasks):
    assert collect_rows(in_many_tasks(rankings.brewery_counts_by_cells)) == [
        ("Town", 1)
    ]


def test_count_by_h3_cells_runs_in_small_tasks(in_many_tasks):
    assert collect_rows(in_many_tasks(rankings.brewery_counts_by_h3_cells)) == [
        ("Town", 1)
    ]


def test_h3_polyfill_of_large_area_with_few_edges_runs_in_small_tasks(
    spark, in_many_tasks, monkeypatch
):
    monkeypatch.setattr(workspace, "PARTITION_ROWS", 4096)
    edges_df = frame(
        spark, ring_edges(1, *square(-5_000_000, -5_000_000, 10_000_000)), EDGE_SCHEMA
    ).coalesce(1)
    cells = in_many_tasks(
        lambda *_: collect_rows(h3_cells.cells_inside(edges_df, 7).select("cell"))
    )

    points_df = spark.range(221**2).selectExpr(
        "(id % 221 - 110) * 50000 AS x", "(id div 221 - 110) * 50000 AS y"
    )
    sampled_cells = collect_rows(
        h3_cells.with_cell(points_df, 7).selectExpr("cell", "greatest(abs(x), abs(y))")
    )
    interior_cells = {
        (cell,) for cell, distance in sampled_cells if distance <= 4_800_000
    }
    exterior_cells = {
        (cell,) for cell, distance in sampled_cells if distance >= 5_200_000
    }
    assert len(cells) == len(set(cells))
    assert (
        interior_cells
        <= set(cells)
        <= {(cell,) for cell, _ in sampled_cells} - exterior_cells
    )


def test_count_by_tag_or_boundary_runs_in_small_tasks(in_many_tasks):
    assert collect_rows(in_many_tasks(rankings.brewery_counts_tag_or_boundary)) == [
        ("Town", 0, 1, 1, 1)
    ]


def test_resumable_count_runs_in_small_tasks(in_many_tasks):
    assert collect_rows(in_many_tasks(rankings.planet_brewery_counts)) == [("Town", 1)]


def test_split_by_element_type_runs_in_small_tasks(in_many_tasks):
    counts_df = in_many_tasks(elements.split_elements_by_type).select(
        "type", "elements"
    )
    assert collect_rows(counts_df) == [
        ("node", UNREFERENCED_NODE_COUNT + 11),
        ("relation", 2),
        ("way", 3),
    ]


def test_city_ranking_runs_in_small_tasks(in_many_tasks):
    assert collect_rows(in_many_tasks(rankings.top_brewery_cities)) == [(1, "Town", 1)]
