"""Batch queries over the check-in topic, the check-in history and the update log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions.markers import marker_radius, marker_scale
from brewatlas.functions.periods import DAY_MS, HOUR_MS, MINUTE_MS, period_start
from brewatlas.functions.text import normalize_text
from brewatlas.jobs.loads import load_checkins, publish_history
from brewatlas.operators import sliding
from brewatlas.operators.messages import CHECKIN_COLUMNS, decode_updates
from brewatlas.operators.ordering import get_top_n_per_group
from brewatlas.operators.sliding import (
    DEFAULT_WINDOW_MS,
    aggregate_arrivals,
    validate_window,
    compute_count_steps,
)
from brewatlas.operators.updates import audit_count_changes, with_map_state
from brewatlas.sources.styles import read_styles
from brewatlas.sources.tables import (
    read_allowed_history,
    read_lookup,
    read_repartitioned,
    read_table,
    styles_path,
)
from brewatlas.sources.topics import FolderTopic
from brewatlas.workspace import save, new_scratch_path

COMPARED_WINDOWS_MS = (10, 10_000, 20_000)
BUSIEST_CITIES = 10
FAVOURITE_STYLES = 3

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def checkins_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store raw check-in messages, then return the typed and quarantined rows with a validity flag."""
    messages = read_repartitioned(spark, data_dir, "checkin_messages")
    checkins, quarantine = load_checkins(messages, new_scratch_path(spark, "checkins"))
    return checkins.selectExpr(
        "log_offset", "true AS valid", *CHECKIN_COLUMNS
    ).unionByName(
        quarantine.selectExpr("log_offset", "false AS valid"), allowMissingColumns=True
    )


def history_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical check-ins as keyed JSON messages for replay into the counter, and return the messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "checkins"))
    publish_history(read_table(spark, data_dir, "checkin_history"), topic)
    return topic.read().select("msg_key", "payload")


def sliding_count_log(
    spark: SparkSession, data_dir: str, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Backfill the counter's log of increments and decrements from the check-in history, using event time."""
    arrivals = aggregate_arrivals(read_allowed_history(spark, data_dir))
    return sliding.explode_steps(
        compute_count_steps(arrivals, validate_window(window_ms))
    )


def window_length_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak count and the time it was first reached, for each compared window length."""
    window_expr = (
        f"explode(array({', '.join(map(str, COMPARED_WINDOWS_MS))})) AS window_ms"
    )
    steps = compute_count_steps(
        aggregate_arrivals(read_allowed_history(spark, data_dir)).selectExpr(
            "*", window_expr
        ),
        "window_ms",
    )
    return get_top_n_per_group(
        steps.filter("delta > 0"), "window_ms, city_id", "count DESC, at_ms", 1
    ).selectExpr("window_ms", "city_id", "count AS peak", "at_ms AS peak_ms")


def window_count_quantiles(
    spark: SparkSession, data_dir: str, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the p50, p95 and p99 of each city's sliding-window count, for calibrating marker sizes."""
    arrivals = aggregate_arrivals(read_allowed_history(spark, data_dir))
    return sliding.compute_count_quantiles(
        arrivals, validate_window(window_ms), [50, 95, 99]
    )


def city_marker_intervals(
    spark: SparkSession, data_dir: str, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the contiguous intervals in which each city had a positive count and its marker was visible."""
    return sliding.find_active_periods(
        read_allowed_history(spark, data_dir), validate_window(window_ms)
    )


def top_cities_each_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by sliding-window count at each minute boundary."""
    counts = (
        read_allowed_history(spark, data_dir)
        .selectExpr(
            "*", f"pmod(-(timestamp_ms % {MINUTE_MS}), {MINUTE_MS}) AS to_minute"
        )
        .filter(f"to_minute < {DEFAULT_WINDOW_MS}")
        .groupBy(expr("try_add(timestamp_ms, to_minute) AS at_ms"), "city_id")
        .count()
        .filter("at_ms IS NOT NULL")
    )
    return get_top_n_per_group(
        counts, "at_ms", "count DESC, city_id", BUSIEST_CITIES
    ).select("at_ms", "rank", "city_id", "count")


def active_cities_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins and approximate distinct cities per hour and per day.

    Daily estimates are computed by merging the hourly HyperLogLog sketches.
    """
    period_expr = f"stack(2, 'hour', hour_ms, 'day', {period_start('hour_ms', DAY_MS)}) AS (period, start_ms)"
    return (
        read_allowed_history(spark, data_dir)
        .groupBy(expr(f"{period_start('timestamp_ms', HOUR_MS)} AS hour_ms"))
        .agg(
            expr("count(1) AS checkins"),
            expr(f"hll_sketch_agg(city_id, {SKETCH_BITS}) AS sketch"),
        )
        .selectExpr("*", period_expr)
        .groupBy("period", "start_ms")
        .agg(
            expr("sum(checkins) AS checkins"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS cities"),
        )
    )


def style_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the check-in count and allow-list status of every observed or listed style.

    A near miss is a style that matches the allow-list only after text normalization.
    """
    allowed_styles = read_styles(spark, styles_path(spark, data_dir))
    return (
        read_table(spark, data_dir, "checkin_history")
        .selectExpr("style", "false AS listed")
        .union(allowed_styles.selectExpr("style", "true"))
        .groupBy("style")
        .agg(
            expr("count_if(NOT listed) AS checkins"), expr("bool_or(listed) AS allowed")
        )
        .join(
            allowed_styles.selectExpr(f"{normalize_text('style')} AS line").distinct(),
            expr(f"{normalize_text('style')} = line"),
            "left",
        )
        .selectExpr(
            "style",
            "checkins",
            "allowed",
            "line IS NOT NULL AND NOT allowed AS near_miss",
        )
    )


def top_styles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three allowed styles, with their share of its allowed check-ins."""
    counts = (
        read_allowed_history(spark, data_dir)
        .groupBy("city_id", "style")
        .agg(expr("count(1) AS checkins"))
        .selectExpr(
            "*", "checkins / sum(checkins) OVER (PARTITION BY city_id) AS share"
        )
    )
    return get_top_n_per_group(
        counts, "city_id", "checkins DESC, style", FAVOURITE_STYLES
    ).select("city_id", "rank", "style", "checkins", "share")


def marker_scale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update log and return the global maximum count, marker count and marker radius after each update."""
    known_city_ids = save(read_lookup(spark, data_dir).select("city_id")).for_join()
    updates = decode_updates(
        read_repartitioned(spark, data_dir, "update_messages")
    ).join(known_city_ids, "city_id", "left_semi")
    radius = marker_radius(marker_scale("count", "max_count"))
    return with_map_state(updates).selectExpr(
        "*", f"if(count > 0, {radius}, NULL) AS radius"
    )


def update_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each city's published count changes by exactly one per update, to detect lost or duplicate updates."""
    return audit_count_changes(
        decode_updates(read_repartitioned(spark, data_dir, "update_messages")).filter(
            "valid"
        )
    )
