import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from brewatlas.errors import InputError
from brewatlas.operators.areas import Areas
from brewatlas.operators.gazetteer import build_city_lookup, parse_features
from brewatlas.plans.streams import stream_live_counter_reset, stream_wall_clock_counter
from brewatlas.plans.streams_sql import STREAM_CITY_TOTALS
from brewatlas.sources import topics
from brewatlas.sources.elements import ELEMENT_SCHEMA
from brewatlas.sources.stores import AppendTable
from brewatlas.sources.topics import MESSAGE_SCHEMA, FolderTopic, stream_files
from brewatlas.streaming.breweries import BreweryCounts
from brewatlas.streaming.checkins import CheckinArchive, CityTotals, EventTimeCounts
from brewatlas.streaming.control import (
    await_input_processed,
    drain_and_stop,
    running,
    start_foreach_batch,
)
from brewatlas.streaming.counter import UPDATE_SCHEMA, SlidingCounter
from brewatlas.streaming.live_map import UpdateEnricher, LiveMap
from brewatlas.streaming.replay import MessageReplayer
from brewatlas.streaming.retries import RetryDeduplicator
from brewatlas.streaming.wall_clock import WallClockCounter, await_expiry, await_idle
from tests import brute_force
from tests.support import (
    MapBuilder,
    checkin,
    feature,
    frame,
    message,
    collect_rows,
    square,
    update,
    write_tables,
)

FAR_AHEAD_MS = 10**14


class BatchPublisher:
    """Publishes batches of (received_at, payload) pairs to a folder topic with increasing offsets."""

    def __init__(self, spark, path):
        self.topic = FolderTopic(spark, path).create()
        self.sent = 0

    def send(self, *records):
        rows = [message(offset, *record) for offset, record in enumerate(records)]
        self.topic.publish(
            frame(self.topic.spark, rows, MESSAGE_SCHEMA), self.sent, "sender"
        )
        self.sent += 1


def delete_last_commit(checkpoint_dir):
    """Delete a checkpoint's last commit to simulate a crash just before it, so the batch is replayed on restart."""
    last_commit = max(
        (
            file.name
            for file in (checkpoint_dir / "commits").iterdir()
            if file.name.isdigit()
        ),
        key=int,
    )
    for name in (last_commit, f".{last_commit}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


def published(topic):
    sorted_df = topic.read(UPDATE_SCHEMA).orderBy("city_id", "log_offset")
    return list(
        map(tuple, sorted_df.select("city_id", "at_ms", "delta", "count").collect())
    )


@pytest.fixture
def sender(spark, tmp_path):
    return BatchPublisher(spark, f"{tmp_path}/in")


@pytest.fixture
def out(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/out")


@pytest.fixture
def styles(spark):
    return frame(spark, [("ale",), ("ale",)], "style string")


@pytest.fixture
def lookup(spark):
    features = [(1, feature("1", "One")), (2, feature("2", "Two"))]
    return build_city_lookup(
        parse_features(frame(spark, features, "feature_no bigint, feature string"))
    )


def test_updates_are_independent_of_batch_boundaries_even_within_a_millisecond(
    spark, tmp_path, sender, out, styles
):
    rng = random.Random(14)
    checkins = sorted(
        ((rng.randrange(3), 5 * rng.randrange(9)) for _ in range(60)),
        key=lambda pair: pair[1],
    )
    counter = SlidingCounter(spark, f"{tmp_path}/job", out, window_ms=10)
    with running(counter.start(sender.topic.stream(), styles)) as query:
        for start in range(0, 60, 15):
            sender.send(
                *(
                    (at_ms, checkin(city))
                    for city, at_ms in checkins[start : start + 15]
                )
            )
            await_input_processed(query)
        counter.drain(query)
    assert published(out) == brute_force.build_count_log(checkins, 10)
    assert counter.live().isEmpty()


def test_counter_recovers_from_crashes_and_can_be_reset(
    spark, tmp_path, sender, out, styles, monkeypatch
):
    def new_counter():
        return SlidingCounter(spark, f"{tmp_path}/job", out, window_ms=10)

    def simulate_crash(*_, **__):
        raise OSError("machine lost")

    sender.send(
        (0, checkin(1)), (5, checkin(1)), (6, checkin(1, "water")), (10, "{broken")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", simulate_crash)
        drain_and_stop(new_counter().start(sender.topic.stream(), styles))
    assert published(out) == [(1, 0, 1, 1), (1, 5, 1, 2)]
    drain_and_stop(new_counter().start(sender.topic.stream(), styles))

    delete_last_commit(tmp_path / "job" / "progress-0")
    sender.send((3, checkin(1)))
    counter = new_counter()
    drain_and_stop(counter.start(sender.topic.stream(), styles))
    assert published(out) == [(1, 0, 1, 1), (1, 5, 1, 2), (1, 10, -1, 1), (1, 10, 1, 2)]
    assert collect_rows(counter.quarantine.read("payload string")) == [("{broken",)]

    with pytest.raises(InputError, match="reset it"):
        SlidingCounter(spark, f"{tmp_path}/job", out, window_ms=5).start(
            sender.topic.stream(), styles
        )
    counter.reset()
    drain_and_stop(counter.start(sender.topic.stream(), styles))
    assert published(out)[4:] == [
        (1, 0, 1, 1),
        (1, 3, 1, 2),
        (1, 5, 1, 3),
        (1, 10, -1, 2),
    ]


def test_small_batch_after_large_batch_updates_only_affected_state_rows(
    spark, tmp_path, sender, out, styles
):
    with running(
        SlidingCounter(spark, f"{tmp_path}/job", out).start(
            sender.topic.stream(), styles
        )
    ) as query:
        for at_ms, num_cities in ((0, 500), (1, 10)):
            sender.send(*((at_ms, checkin(city)) for city in range(num_cities)))
            await_input_processed(query)
        state_metrics = [
            progress["stateOperators"][0]
            for progress in query.recentProgress
            if progress["stateOperators"]
        ]
    assert [
        metrics["numRowsUpdated"]
        for metrics in state_metrics
        if metrics["numRowsUpdated"]
    ] == [500, 10]
    assert state_metrics[-1]["numRowsTotal"] == 500


def test_future_dated_messages_are_quarantined_without_blocking_expiry(
    spark, tmp_path, sender, out, styles
):
    counter = SlidingCounter(spark, f"{tmp_path}/job", out, window_ms=10)
    batches = [
        [(FAR_AHEAD_MS, "{broken"), (FAR_AHEAD_MS, checkin(1)), (-3, checkin(1))],
        [(5, checkin(1)), (90, None)],
    ]
    with running(counter.start(sender.topic.stream(), styles)) as query:
        for batch in batches:
            sender.send(*batch)
            await_input_processed(query)
    assert published(out) == [
        (1, -3, 1, 1),
        (1, 5, 1, 2),
        (1, 7, -1, 1),
        (1, 15, -1, 0),
    ]
    assert collect_rows(counter.quarantine.read("log_offset bigint")) == [
        (0,),
        (1,),
        (4,),
    ]


def test_two_counters_share_one_sink(spark, tmp_path, sender, out, styles):
    sender.send((0, checkin(1)))
    for name in ("first", "second"):
        drain_and_stop(
            SlidingCounter(spark, f"{tmp_path}/{name}", out).start(
                sender.topic.stream(), styles
            )
        )
    assert published(out) == [(1, 0, 1, 1)] * 2
    assert out.read().select("log_offset").distinct().count() == 2


def test_backlog_is_processed_in_order_in_bounded_batches(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(topics, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(topics, "MESSAGES_PER_FILE", 2)
    for batch_id in range(2):
        out.publish(
            spark.range(8, numPartitions=2).toDF("log_offset"), batch_id, "sender"
        )
    batches = []
    offsets_df = out.stream().select("log_offset")
    drain_and_stop(
        start_foreach_batch(
            offsets_df,
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            f"{tmp_path}/job",
        )
    )
    assert batches == [[(offset,), (offset + 1,)] for offset in range(0, 16, 2)]


def test_replay_delivers_all_messages_in_arrival_order(spark, tmp_path):
    timestamps = [*range(40), *[20] * 30]
    rows = [message(offset, at_ms, None) for offset, at_ms in enumerate(timestamps)]
    replayer = MessageReplayer(frame(spark, rows, MESSAGE_SCHEMA), min_slices=5)
    batches = []
    arrivals_df = replayer.stream().selectExpr("unix_millis(received_at) AS at_ms")
    with running(
        start_foreach_batch(
            arrivals_df,
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            str(tmp_path),
        )
    ) as query:
        replayer.deliver(query)
    assert len(batches) > 2
    assert [at_ms for batch in batches for (at_ms,) in batch] == sorted(timestamps)


def test_wall_clock_expirations_survive_restart_and_fire_without_input(
    spark, tmp_path, sender, out, styles
):
    def start_query():
        return WallClockCounter(spark, f"{tmp_path}/job", out, window_ms=8000).start(
            sender.topic.stream(), styles
        )

    sender.send((0, checkin(1)), (0, checkin(1)), (0, checkin(2)))
    with running(start_query()) as query:
        while query.lastProgress is None:
            query.awaitTermination(0.1)
    sender.send((0, checkin(1)))
    with running(start_query()) as query:
        await_expiry(query)

    log = published(out)
    for city, num_checkins in {1: 3, 2: 1}.items():
        city_log = [row[1:] for row in log if row[0] == city]
        increment_times, decrement_times = (
            [at_ms for at_ms, delta, _ in city_log if delta == sign] for sign in (1, -1)
        )
        assert len(increment_times) == len(decrement_times) == num_checkins
        assert all(
            expired_ms >= added_ms + 8000
            for added_ms, expired_ms in zip(increment_times, decrement_times)
        )
        assert [count for _, _, count in city_log] == [
            sum(row[1] for row in city_log[: i + 1]) for i in range(len(city_log))
        ]


def test_reset_silently_drops_pending_expirations_and_resumes_from_last_offset(
    spark, tmp_path, sender, out, styles
):
    counter = WallClockCounter(spark, f"{tmp_path}/job", out, window_ms=15_000)
    sender.send((0, checkin(1)), (0, checkin(1)), (0, checkin(2)))
    with running(counter.start(sender.topic.stream(), styles, trigger_ms=100)) as query:
        await_idle(query)
    counter.reset()
    sender.send((0, checkin(1)))
    with running(
        WallClockCounter(spark, counter.folder, out, 10).start(
            sender.topic.stream(), styles
        )
    ) as query:
        await_expiry(query)
    assert [(city, count) for city, _, _, count in published(out)] == [
        (1, 1),
        (1, 2),
        (1, 1),
        (1, 0),
        (2, 1),
    ]


def test_counter_reset_splits_runs_at_time_midpoint(spark, tmp_path):
    records = [
        (0, checkin(1)),
        (4.999, checkin(1)),
        (5, checkin(1)),
        (6, checkin(2)),
        (10, checkin(3, "water")),
    ]
    tables = {
        "checkin_messages": [
            message(9 - i, *record) for i, record in enumerate(records)
        ],
        "beer_styles": [("ale",)],
    }
    expected_counts = [(1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 2, 1)]
    assert collect_rows(
        stream_live_counter_reset(spark, write_tables(tmp_path, tables))
    ) == [
        (run, city, count, str(city), update(city, count))
        for run, city, count in expected_counts
    ]


def test_short_wall_clock_window_expires_all_city_counts_to_zero(
    spark, data_dir, database
):
    accepted_counts = dict(
        database.sql(STREAM_CITY_TOTALS).select("city_id", "count").fetchall()
    )
    summary = collect_rows(stream_wall_clock_counter(spark, data_dir))
    assert [row[:5] for row in summary] == [
        (city, count, count, 0, 0) for city, count in sorted(accepted_counts.items())
    ]
    assert all(1 <= peak <= increments for _, increments, *_, peak in summary)


def test_archive_and_totals_are_exactly_once_across_restarts(
    spark, tmp_path, sender, styles
):
    archive = CheckinArchive(spark, f"{tmp_path}/archive")
    totals = CityTotals(spark, f"{tmp_path}/totals")
    for batch in [(checkin(1), checkin(2), None), (checkin(1), checkin(3, "water"))]:
        sender.send(*((0, payload) for payload in batch))
        for job, name in ((archive, "archive"), (totals, "totals")):
            drain_and_stop(job.start(sender.topic.stream(), styles))
            delete_last_commit(tmp_path / name / "progress")
    assert collect_rows(archive.read().select("log_offset", "city_id")) == [
        (0, 1),
        (1, 2),
        (3, 1),
    ]
    assert collect_rows(archive.quarantine.read("log_offset bigint")) == [(2,)]
    assert collect_rows(totals.read()) == [(1, 2, 3), (2, 1, 1)]


def test_clock_skew_does_not_make_valid_messages_late_and_old_windows_are_evicted(
    spark, tmp_path, sender, styles
):
    window_counts = EventTimeCounts(
        spark, f"{tmp_path}/job", window_ms=20, slide_ms=10, tolerance_ms=60
    )
    batches = [
        [(1009, 1069), (1009, 10**15), (1009, 948)],
        [(1009, 949)],
        [(5000, 5000)],
    ]
    with running(window_counts.start(sender.topic.stream(), styles)) as query:
        for batch in batches:
            sender.send(
                *(
                    (received_ms, checkin(1, timestamp=event_ms))
                    for received_ms, event_ms in batch
                )
            )
            await_input_processed(query)
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    drain_and_stop(window_counts.start_side_output(sender.topic.stream(), styles))
    assert collect_rows(window_counts.read()) == [
        (1, start, 1) for start in (930, 940, 1050, 1060, 4990, 5000)
    ]
    assert collect_rows(
        window_counts.off_time.read("log_offset bigint, problem string")
    ) == [(1, "future"), (2, "late")]


def test_each_retry_extends_deduplication_horizon_until_state_expires(
    spark, tmp_path, sender, out
):
    deduplicator = RetryDeduplicator(spark, f"{tmp_path}/job", out, horizon_ms=300)
    reformatted_payload = json.dumps(json.loads(checkin(1)))
    batches = [
        [(0, checkin(1)), (0, checkin(1)), (0, checkin(2)), (300, checkin(3))],
        [(300, reformatted_payload), (600, checkin(1))],
        [
            (900.001, checkin(1)),
            (901, None),
            (902, checkin(2)),
            (FAR_AHEAD_MS, checkin(4)),
        ],
        [(1000, checkin(2)), (0, checkin(5)), (0, checkin(5))],
    ]
    for batch in batches:
        sender.send(*batch)
        drain_and_stop(deduplicator.start(sender.topic.stream()))
        delete_last_commit(tmp_path / "job" / "progress")
    deduplicated_df = out.read(
        "log_offset bigint, source_offset bigint, city_id bigint"
    )
    assert [row[1:] for row in collect_rows(deduplicated_df)] == [
        (0, 1),
        (2, 2),
        (3, 3),
        (6, 1),
        (8, 2),
        (9, 4),
        (11, 5),
    ]
    drain_and_stop(deduplicator.start(sender.topic.stream()))
    state_keys_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/job/progress")
        .select("key.city_id")
        .distinct()
    )
    assert collect_rows(state_keys_df) == [(1,), (2,)]


def test_enricher_attaches_full_feature_and_quarantines_invalid_updates(
    spark, tmp_path, sender, out, lookup
):
    sender.send((0, update(1, 0)), (0, update(404, 1)), (0, update(1, -1)))
    enricher = UpdateEnricher(spark, f"{tmp_path}/job", lookup, out)
    drain_and_stop(enricher.start(sender.topic.stream()))
    events = [json.loads(row.payload) for row in out.read().collect()]
    assert events == [{"count": 0, "feature": json.loads(feature("1", "One"))}]
    assert collect_rows(enricher.quarantine.read("payload string")) == [
        (update(1, -1),)
    ]


def test_markers_use_latest_offset_and_scale_by_max_count(
    spark, tmp_path, sender, lookup
):
    live_map = LiveMap(spark, f"{tmp_path}/job", lookup)
    steps = [
        ([(10, 1, 2), (11, 2, 4)], [("One: 2", 10.0), ("Two: 4", 13.0)]),
        ([(13, 2, 0)], [("One: 2", 13.0)]),
        ([(12, 2, 9), (14, 1, 1), (15, 404, 50), (16, 1, -1)], [("One: 1", 7.0)]),
    ]
    for batch_id, (batch, expected_markers) in enumerate(steps):
        rows = [
            message(offset, 0, update(city, count)) for offset, city, count in batch
        ]
        AppendTable(spark, sender.topic.path).append(
            frame(spark, rows, MESSAGE_SCHEMA), batch_id
        )
        drain_and_stop(live_map.start(sender.topic.stream()))
        delete_last_commit(tmp_path / "job" / "progress")
        assert (
            collect_rows(live_map.read().select("label", "radius")) == expected_markers
        )
    assert collect_rows(live_map.quarantine.read("log_offset bigint")) == [(16,)]


def test_brewery_counts_deduplicate_redelivered_rows(spark, tmp_path):
    builder = MapBuilder()
    builder.city("Town", builder.ring(square(0, 10, 10)))
    builder.city("Town", builder.ring(square(5, 10, 10)))
    counts = BreweryCounts(
        spark,
        f"{tmp_path}/job",
        Areas.of_map(frame(spark, builder.rows, ELEMENT_SCHEMA)),
    )
    source_table = AppendTable(spark, f"{tmp_path}/in")
    for batch_id, x in enumerate([2, 7]):
        builder.brewery(x, 15)
        source_table.append(frame(spark, builder.rows, ELEMENT_SCHEMA), batch_id)
        drain_and_stop(
            counts.start(stream_files(spark, source_table.path, ELEMENT_SCHEMA))
        )
        delete_last_commit(tmp_path / "job" / "progress")
    assert collect_rows(counts.read()) == [(1, "Town", 2), (2, "Town", 1)]
