"""End-to-end tests that run the jobs through the CLI with file inputs and outputs."""

import json
import logging
import os
import re
import signal
import threading
import time

import pytest

from brewatlas import cli
from brewatlas.jobs import cell_counts
from brewatlas.jobs.cell_counts import ResumableCountJob
from brewatlas.operators.messages import CHECKIN_SCHEMA
from brewatlas.sources.elements import ELEMENT_SCHEMA, read_extract, write_extract
from brewatlas.sources.stores import SnapshotTable
from brewatlas.sources.topics import FolderTopic
from tests.support import MapBuilder, feature, frame, collect_rows, square, update

EXPECTED_COUNTS = [("Large", 2), ("Small", 1)]


def run(*args) -> int:
    return cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    builder = MapBuilder()
    builder.city(
        "Small",
        builder.way((20, 100), (40, 100), (40, 140), (0, 140), (0, 100), (20, 100)),
    )
    builder.city(
        "Large",
        builder.way((70, 100), (90, 100), (90, 140), (50, 140), (50, 100), (70, 100)),
    )
    builder.city("Dry", builder.ring(square(100, 100, 40)))
    for x in (20, 65, 75):
        builder.brewery(x, 120)
    path = f"{tmp_path_factory.mktemp('extract')}/map.orc"
    write_extract(frame(spark, builder.rows + builder.rows[:5], ELEMENT_SCHEMA), path)
    return path


@pytest.fixture
def inputs(spark, tmp_path):
    """Create a style list, a gazetteer and a topic populated from an archive of three check-ins."""
    (tmp_path / "styles").write_text("ale\n")
    (tmp_path / "cities").write_text(
        f'{{"type":"FeatureCollection","features":[{feature("1", "One")}]}}'
    )
    history = [(0, 1, "One", "ale"), (0, 1, "One", "ale"), (3000, 1, "One", "ale")]
    frame(spark, history, CHECKIN_SCHEMA).write.parquet(f"{tmp_path}/history")
    assert run("publish-history", tmp_path / "history", tmp_path / "events") == 0
    return tmp_path


def test_top_cities_are_logged(extract, caplog, monkeypatch):
    monkeypatch.setattr(cli, "DEFAULT_EXTRACT", extract)
    assert run("top-cities", "default", 80) == 0
    assert [line.strip() for line in caplog.messages] == ["1. Large: 2", "2. Small: 1"]


def test_accepts_custom_tag_rules(extract, caplog):
    assert run("tag-or-boundary", extract, "--rules", "amenity=pub", "craft") == 0
    assert [line.strip() for line in caplog.messages] == ["1. Large: 2", "2. Small: 1"]


def test_missing_path_or_column_logs_error_and_fails_job(spark, tmp_path, caplog):
    spark.range(1).write.orc(f"{tmp_path}/narrow")
    assert (
        run("top-cities", tmp_path / "absent")
        == run("split", tmp_path / "narrow", tmp_path / "out")
        == 1
    )
    errors = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.ERROR
    ]
    assert "does not exist" in errors[0]
    assert "lacks the columns type, tags" in errors[1]


def test_cell_counts_overwrite_output_and_sort_descending(
    spark, extract, tmp_path, capsys
):
    spark.range(9).write.orc(f"{tmp_path}/out")
    assert run("count-by-cells", extract, tmp_path / "out", "--resolution", 8) == 0
    assert (
        list(map(tuple, spark.read.orc(f"{tmp_path}/out").collect())) == EXPECTED_COUNTS
    )
    assert "|Large|2" in capsys.readouterr().out


def test_planet_job_reuses_completed_stages_and_recomputes_incomplete_or_stale_ones(
    spark, extract, tmp_path, monkeypatch
):
    def list_cell_files():
        return sorted((tmp_path / "work" / "city_cells").glob("*.parquet"))

    def run_planet_job(*options):
        assert (
            run("planet", extract, tmp_path / "out", tmp_path / "work", *options) == 0
        )
        assert collect_rows(spark.read.orc(f"{tmp_path}/out")) == EXPECTED_COUNTS
        return list_cell_files()

    ResumableCountJob(spark, extract, f"{tmp_path}/work").city_cells()
    monkeypatch.delattr(cell_counts, "city_edges")
    original_files = list_cell_files()
    assert run_planet_job() == original_files

    (tmp_path / "work" / "city_cells" / "_stamp").unlink()
    original_files[0].write_bytes(b"half written")
    recomputed_files = run_planet_job()
    assert recomputed_files != original_files
    assert run_planet_job("--resolution", 7) != recomputed_files


def test_split_deduplicates_elements_and_writes_coordinates_as_doubles(
    spark, extract, tmp_path
):
    (tmp_path / "type=stale").mkdir()
    assert run("split", extract, tmp_path) == 0
    nodes_df = spark.read.parquet(f"{tmp_path}/type=node")
    assert (nodes_df.count(), dict(nodes_df.dtypes)["lat"]) == (19, "double")
    assert sorted(partition.name for partition in tmp_path.glob("type=*")) == [
        "type=node",
        "type=relation",
        "type=way",
    ]


def test_province_extract_includes_complete_ways_and_city_boundaries_and_overwrites_only_extracts(
    spark, tmp_path
):
    builder = MapBuilder()
    inside = builder.node(5, 0)
    no_coords = builder.node()
    outside, centre, distant, excluded = (builder.node(x, 1) for x in (15, 16, 17, 30))
    crossing = builder.way(inside, no_coords, outside, 404)
    outer = builder.way(outside, distant)
    unrelated = builder.way(distant, excluded)
    route = builder.relation(("node", inside), unrelated)
    city = builder.city(
        "Edge",
        crossing,
        outer,
        404,
        ("node", centre),
        ("relation", builder.relation(unrelated)),
    )
    province = builder.city(
        "Province", builder.ring([(0, -5), (10, -5), (10, 15)]), level="4"
    )
    builder.city("Open", builder.way((20, -5), (40, -5), (40, 15)), level="4")
    write_extract(frame(spark, builder.rows * 2, ELEMENT_SCHEMA), f"{tmp_path}/map")

    (tmp_path / "out" / "province_id=0").mkdir(parents=True)
    assert [
        run("cut-extracts", tmp_path / "map", output)
        for output in (tmp_path / "out", tmp_path)
    ] == [0, 1]
    (partition_dir,) = (tmp_path / "out").glob("province_id=*")
    assert partition_dir.name == f"province_id={province}"
    expected = {
        ("node", inside): True,
        ("way", crossing): True,
        ("relation", route): True,
        ("relation", city): True,
    }
    expected |= {("way", outer): False} | {
        ("node", node): False for node in (no_coords, outside, centre, distant)
    }
    output_df = spark.read.orc(str(partition_dir)).select("type", "id", "core")
    assert collect_rows(output_df) == sorted(
        (*element, core) for element, core in expected.items()
    )
    source_rows = read_extract(spark, f"{tmp_path}/map").collect()
    assert all(
        row in source_rows for row in read_extract(spark, str(partition_dir)).collect()
    )


def test_pipeline_produces_enriched_events_and_markers_from_archive(spark, inputs):
    assert (
        run(
            "count",
            inputs / "events",
            inputs / "styles",
            inputs / "updates",
            inputs / "counter",
            2,
            "--once",
        )
        == 0
    )
    assert (
        run(
            "enrich",
            inputs / "updates",
            inputs / "cities",
            inputs / "rich",
            inputs / "enricher",
            "--once",
        )
        == 0
    )
    assert (
        run("live-map", inputs / "updates", inputs / "cities", inputs / "map", "--once")
        == 0
    )

    events = FolderTopic(spark, f"{inputs}/rich").read().orderBy("log_offset").collect()
    assert [json.loads(row.payload)["count"] for row in events] == [1, 2, 1, 0, 1]
    assert collect_rows(
        SnapshotTable(spark, f"{inputs}/map/markers", "label string").read()
    ) == [("One: 1",)]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("assign-nodes {extract} {dir}/out", "out", 19),
        ("index-cities {extract} {dir}/out --resolution 4", "out", 3),
        ("load-gazetteer {dir}/cities {dir}/out --strict", "out/lookup", 1),
        ("load-checkins {dir}/events {dir}/out --strict", "out/checkins", 3),
        (
            "count-live {dir}/events {dir}/styles {dir}/out {dir}/job 0.01 --once --reset --also log://",
            "out",
            6,
        ),
        ("archive {dir}/events {dir}/styles {dir}/job --once", "job/checkins", 3),
        ("totals {dir}/events {dir}/styles {dir}/job --once", "job/totals", 1),
        ("window-counts {dir}/events {dir}/styles {dir}/job --once", "job/counts", 2),
        ("drop-retries {dir}/events {dir}/out {dir}/job --once", "out", 2),
        ("follow-extracts {extract} {dir}/job {extract} --once", "job/counts", 2),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_commands_write_output_tables(spark, extract, inputs, command, table, rows):
    assert (
        run(*(arg.format(extract=extract, dir=inputs) for arg in command.split())) == 0
    )
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{inputs}/{table}")
        .count()
        == rows
    )


def test_sigterm_stops_count_job_gracefully(spark, inputs, capsys):
    def send_sigterm_when_running():
        first_offset_file = inputs / "counter" / "progress-0" / "offsets" / "0"
        while not (
            first_offset_file.exists() and callable(signal.getsignal(signal.SIGTERM))
        ):
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_when_running, daemon=True).start()
    assert (
        run(
            "count",
            inputs / "events",
            inputs / "styles",
            "console://",
            inputs / "counter",
            "--drain",
        )
        == 0
    )
    assert not spark.streams.active
    assert (inputs / "counter" / "progress-0" / "commits" / "0").exists()
    printed_updates = re.findall(r"\{.*\}", capsys.readouterr().out)
    assert printed_updates == [update(1, count) for count in (1, 2, 3, 2, 1, 0)]


def test_named_query_writes_output_and_fails_if_it_exists(spark, data_root, tmp_path):
    command = (
        "run",
        "brewery_rule_counts",
        data_root / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert [run(*command), run(*command)] == [0, 1]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10
