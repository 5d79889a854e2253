"""Queries that run each streaming job on a stored copy of its input topic and read back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from brewatlas.functions.periods import DAY_MS
from brewatlas.operators.areas import Areas
from brewatlas.operators.messages import CHECKIN_SCHEMA
from brewatlas.operators.sliding import DEFAULT_WINDOW_MS
from brewatlas.sources.styles import read_styles
from brewatlas.sources.tables import (
    read_lookup,
    read_map,
    read_repartitioned,
    read_table,
    stream_repartitioned,
    stream_table,
    styles_path,
)
from brewatlas.sources.topics import FolderTopic, LogTopic, FanOutTopic
from brewatlas.streaming.breweries import BreweryCounts
from brewatlas.streaming.checkins import CheckinArchive, CityTotals, EventTimeCounts
from brewatlas.streaming.control import await_input_processed, drain_and_stop, running
from brewatlas.streaming.counter import UPDATE_SCHEMA, SlidingCounter
from brewatlas.streaming.live_map import EVENT_SCHEMA, UpdateEnricher, LiveMap
from brewatlas.streaming.replay import MessageReplayer
from brewatlas.streaming.retries import RetryDeduplicator
from brewatlas.streaming.wall_clock import WallClockCounter, await_expiry, await_idle
from brewatlas.workspace import save, new_scratch_path

BLINK_WINDOW_MS = 10
BRISK_TRIGGER_MS = 100


def stream_city_count_updates(
    spark: SparkSession, data_dir: str, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the sliding counter's increments and decrements for allowed check-ins, running until all have expired."""
    replayer = _create_replay(spark, data_dir)
    updates = _create_temp_topic(spark, "updates")
    counter = SlidingCounter(
        spark, new_scratch_path(spark, "counter"), updates, window_ms
    )
    with running(
        counter.start(
            replayer.stream(), read_styles(spark, styles_path(spark, data_dir))
        )
    ) as query:
        replayer.deliver(query)
        counter.drain(query)
    return updates.read(UPDATE_SCHEMA).select(
        "city_id", "at_ms", "delta", "count", "msg_key", "payload"
    )


def stream_counter_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize updates per city for a counter that is stopped halfway and restarted from its checkpoint."""
    replayer = _create_replay(spark, data_dir)
    updates = _create_temp_topic(spark, "updates")
    work_dir = new_scratch_path(spark, "counter")
    styles = read_table(spark, data_dir, "beer_styles")
    for fraction in (0.5, 1.0):
        counter = SlidingCounter(spark, work_dir, updates)
        with running(counter.start(replayer.stream(), styles)) as query:
            replayer.deliver(query, fraction)
            if fraction == 1.0:
                counter.drain(query)
    return _summarize_updates(
        updates,
        "max(count) AS peak",
        "sum(count) AS count_sum",
        "max(at_ms) AS last_ms",
    )


def stream_wall_clock_counter(
    spark: SparkSession, data_dir: str, window_ms: int = BLINK_WINDOW_MS
) -> DataFrame:
    """Summarize updates per city for the counter that expires check-ins by wall-clock time."""
    messages = stream_repartitioned(spark, data_dir, "checkin_messages")
    styles = read_table(spark, data_dir, "beer_styles")
    updates = _create_temp_topic(spark, "updates")
    counter = WallClockCounter(
        spark, new_scratch_path(spark, "counter"), updates, window_ms
    )
    with running(counter.start(messages, styles, BRISK_TRIGGER_MS)) as query:
        await_expiry(query)
    return _summarize_updates(
        updates,
        "min(count) AS lowest",
        "max_by(count, log_offset) AS last_count",
        "max(count) AS peak",
    )


def stream_live_counter_reset(
    spark: SparkSession, data_dir: str, window_ms: int = DAY_MS
) -> DataFrame:
    """Return the updates the live counter publishes and logs when stopped and reset halfway through the input."""
    messages = read_repartitioned(spark, data_dir, "checkin_messages")
    styles = read_table(spark, data_dir, "beer_styles")
    received_us = "unix_micros(received_at)"
    bounds = messages.selectExpr(
        "min(log_offset)", f"min({received_us})", f"max({received_us})"
    )
    min_offset, first_us, last_us = bounds.fillna(0).first()
    messages = messages.withColumn("log_offset", col("log_offset") - min_offset)
    in_first_half = f"{received_us} - {first_us}L < {last_us}L - {received_us}"
    checkins = _create_temp_topic(spark, "checkins")
    updates = _create_temp_topic(spark, "updates")
    counter = WallClockCounter(
        spark,
        new_scratch_path(spark, "counter"),
        FanOutTopic((updates, LogTopic())),
        window_ms,
    )
    for batch_id, predicate in enumerate([in_first_half, f"NOT {in_first_half}"]):
        checkins.publish(messages.filter(predicate), batch_id, "replay")
        with running(
            counter.start(checkins.stream(), styles, BRISK_TRIGGER_MS)
        ) as query:
            await_idle(query)
        counter.reset()
    return updates.read(UPDATE_SCHEMA).select(
        "run", "city_id", "count", "msg_key", "payload"
    )


def stream_enriched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid update for a known city as a JSON event for map clients, enriched with the full feature."""
    events = _create_temp_topic(spark, "events")
    enricher = UpdateEnricher(
        spark, new_scratch_path(spark, "enricher"), read_lookup(spark, data_dir), events
    )
    drain_and_stop(
        enricher.start(stream_repartitioned(spark, data_dir, "update_messages"))
    )
    return events.read(EVENT_SCHEMA).selectExpr(
        "source_offset AS log_offset",
        "city_id",
        "count",
        "feature_no",
        "name",
        "payload AS event",
    )


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live map markers (position, count, size and label) after consuming the entire update topic."""
    live_map = LiveMap(
        spark, new_scratch_path(spark, "live_map"), read_lookup(spark, data_dir)
    )
    drain_and_stop(
        live_map.start(stream_repartitioned(spark, data_dir, "update_messages"))
    )
    return live_map.read()


def stream_checkins_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counter, enricher and live map as one pipeline and return the markers as of the last check-in."""
    replayer = _create_replay(spark, data_dir)
    updates = _create_temp_topic(spark, "updates")
    events = _create_temp_topic(spark, "events")
    lookup = save(read_lookup(spark, data_dir)).frame
    counter = SlidingCounter(spark, new_scratch_path(spark, "counter"), updates)
    enricher = UpdateEnricher(
        spark, new_scratch_path(spark, "enricher"), lookup, events
    )
    live_map = LiveMap(spark, new_scratch_path(spark, "live_map"), lookup)
    with (
        running(
            counter.start(replayer.stream(), read_table(spark, data_dir, "beer_styles"))
        ) as counter_query,
        running(enricher.start(updates.stream())) as enricher_query,
        running(live_map.start(events.stream(), enriched=True)) as map_query,
    ):
        replayer.deliver(counter_query)
        await_input_processed(enricher_query)
        await_input_processed(map_query)
    return live_map.read().select("city_id", "count", "radius", "label")


def stream_style_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed archive of check-ins whose style is on the allow-list."""
    archive = CheckinArchive(spark, new_scratch_path(spark, "archive"))
    styles = read_styles(spark, styles_path(spark, data_dir))
    drain_and_stop(
        archive.start(stream_repartitioned(spark, data_dir, "checkin_messages"), styles)
    )
    return archive.read()


def stream_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cumulative count of allowed check-ins per city."""
    totals = CityTotals(spark, new_scratch_path(spark, "totals"))
    styles = read_table(spark, data_dir, "beer_styles")
    drain_and_stop(
        totals.start(stream_repartitioned(spark, data_dir, "checkin_messages"), styles)
    )
    return totals.read()


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed check-ins per city in 20-second event-time windows, excluding late and future-dated events."""
    replayer = _create_replay(spark, data_dir)
    styles = read_table(spark, data_dir, "beer_styles")
    window_counts = EventTimeCounts(spark, new_scratch_path(spark, "windows"))
    with (
        running(window_counts.start(replayer.stream(), styles)) as count_query,
        running(
            window_counts.start_side_output(replayer.stream(), styles)
        ) as side_output_query,
    ):
        replayer.deliver(count_query)
        await_input_processed(side_output_query)
    return window_counts.read()


def stream_retry_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid check-ins, dropping any that match a check-in received in the previous five minutes."""
    replayer = _create_replay(spark, data_dir)
    output_topic = _create_temp_topic(spark, "kept")
    with running(
        RetryDeduplicator(
            spark, new_scratch_path(spark, "retries"), output_topic
        ).start(replayer.stream())
    ) as query:
        replayer.deliver(query)
    return output_topic.read(
        f"source_offset bigint, {CHECKIN_SCHEMA}"
    ).withColumnRenamed("source_offset", "log_offset")


def stream_brewery_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored brewery count per city after ingesting all map files, which may overlap."""
    counts = BreweryCounts(
        spark,
        new_scratch_path(spark, "brewery_counts"),
        Areas.of_map(read_map(spark, data_dir)),
    )
    drain_and_stop(counts.start(stream_table(spark, data_dir, "map_elements")))
    return counts.read()


def _create_replay(spark: SparkSession, data_dir: str) -> MessageReplayer:
    return MessageReplayer(read_repartitioned(spark, data_dir, "checkin_messages"))


def _create_temp_topic(spark: SparkSession, label: str) -> FolderTopic:
    return FolderTopic(spark, new_scratch_path(spark, label)).create()


def _summarize_updates(updates: FolderTopic, *agg_exprs: str) -> DataFrame:
    """Count the published increments and decrements per city and compute the given aggregates."""
    agg_exprs = (
        "count_if(delta > 0) AS rises",
        "count_if(delta < 0) AS falls",
        *agg_exprs,
    )
    return updates.read(UPDATE_SCHEMA).groupBy("city_id").agg(*map(expr, agg_exprs))
