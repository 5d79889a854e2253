"""Sliding-window counts: each check-in increments its city's count on arrival and decrements it one window later.

Check-ins are pre-aggregated by city and millisecond into *arrivals* (city_id, at_ms, checkins), and time is bucketed
into spans one window long. The check-ins that are active at the start of a span are exactly those that expire within
it, so each span is counted independently. This bounds skew: however busy a city is, a window partition holds at most
two rows per millisecond of one span.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.errors import InputError
from brewatlas.functions.periods import period_index
from brewatlas.operators.ordering import FULL_PARTITION_FRAME, CUMULATIVE_FRAME

DEFAULT_WINDOW_MS = 20_000

# Changes with the same timestamp are split into chunks of this size so that several tasks can write them.
PIECE_CHANGES = 2**14

SPANS_PER_BLOCK = 2**12


def validate_window(window_ms: int) -> int:
    if window_ms < 1:
        raise InputError(f"the window must be at least 1 ms long, not {window_ms} ms")
    return window_ms


def aggregate_arrivals(
    checkins: DataFrame, timestamp_expr: str = "timestamp_ms"
) -> DataFrame:
    return checkins.groupBy("city_id", expr(f"{timestamp_expr} AS at_ms")).agg(
        expr("count(1) AS checkins")
    )


def compute_count_steps(arrivals: DataFrame, window_ms: int | str) -> DataFrame:
    """Return an increment and a decrement step per input row, adding `delta` (1 or -1) and `count` after the step.

    Decrements sort before increments at equal timestamps. If `window_ms` is a column name, counts are computed
    separately for each of its values.
    """
    passthrough_cols = [name for name in arrivals.columns if name != "at_ms"]
    partition_cols = [
        "city_id",
        "span",
        *([window_ms] if window_ms in passthrough_cols else []),
    ]
    span_window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY phase, delta"
    initial_count = (
        f"sum(if(delta < 0, checkins, 0)) OVER ({span_window} {FULL_PARTITION_FRAME})"
    )
    cumulative_delta = f"sum(delta * checkins) OVER ({span_window} {CUMULATIVE_FRAME})"
    return (
        arrivals.selectExpr("*", "stack(2, 1, -1) AS delta")
        .selectExpr(
            *passthrough_cols,
            "delta",
            f"if(delta > 0, at_ms, try_add(at_ms, {window_ms})) AS at_ms",
            f"{period_index('at_ms', window_ms)} + if(delta > 0, 0, 1) AS span",
            f"pmod(at_ms, {window_ms}) AS phase",
        )
        .selectExpr(
            *arrivals.columns, "delta", f"{initial_count} + {cumulative_delta} AS count"
        )
    )


def explode_steps(steps: DataFrame) -> DataFrame:
    """Explode each step into one row per check-in, with consecutive counts: city_id, at_ms, delta, count."""
    return (
        steps.selectExpr(
            "*", f"explode(sequence(0L, checkins - 1, {PIECE_CHANGES}L)) AS piece"
        )
        .hint("rebalance", "city_id", "at_ms", "piece")
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {PIECE_CHANGES}, checkins) - 1)) AS to_come",
        )
        .selectExpr("city_id", "at_ms", "delta", "count - delta * to_come AS count")
    )


def compute_count_quantiles(
    arrivals: DataFrame, window_ms: int, percentiles: Sequence[int]
) -> DataFrame:
    """Return each city's total `checkins` and percentiles p<n> of the count at check-in time, using a histogram."""
    count_window = "PARTITION BY city_id ORDER BY count"
    percentile_exprs = [
        f"min(if(100 * up_to >= {pct} * checkins, count, NULL)) AS p{pct}"
        for pct in percentiles
    ]
    return (
        compute_count_steps(arrivals, window_ms)
        .filter("delta > 0")
        .groupBy("city_id", "count")
        .agg(expr("sum(checkins) AS seen_by"))
        .selectExpr(
            "city_id",
            "count",
            f"sum(seen_by) OVER ({count_window} {CUMULATIVE_FRAME}) AS up_to",
            f"sum(seen_by) OVER ({count_window} {FULL_PARTITION_FRAME}) AS checkins",
        )
        .groupBy("city_id", "checkins")
        .agg(*map(expr, percentile_exprs))
    )


def find_active_periods(checkins: DataFrame, window_ms: int) -> DataFrame:
    """Return the continuous periods in which each city's count is positive: city_id, start_ms, end_ms, checkins.

    Check-ins in the same span always belong to the same period. Spans are merged within blocks first, and only periods
    that touch a block boundary are then merged across blocks.
    """
    spans = checkins.groupBy(
        "city_id", expr(f"{period_index('timestamp_ms', window_ms)} AS span")
    ).agg(
        expr("min(timestamp_ms) AS first_ms"),
        expr("max(timestamp_ms) AS last_ms"),
        expr("count(1) AS checkins"),
    )
    block_periods = _merge_nearby_periods(
        spans.withColumn("block", expr(period_index("span", SPANS_PER_BLOCK))),
        window_ms,
    )
    at_boundary = (
        f"pmod({period_index('first_ms', window_ms)}, {SPANS_PER_BLOCK}) = 0"
        f" OR pmod({period_index('last_ms', window_ms)}, {SPANS_PER_BLOCK}) = {SPANS_PER_BLOCK - 1}"
    )
    return _merge_nearby_periods(
        block_periods.withColumn("block", expr(f"if({at_boundary}, NULL, block)")),
        window_ms,
    ).selectExpr(
        "city_id",
        "first_ms AS start_ms",
        f"try_add(last_ms, {window_ms}) AS end_ms",
        "checkins",
    )


def _merge_nearby_periods(periods: DataFrame, window_ms: int) -> DataFrame:
    """Merge periods that are at most one window apart, within each city and block."""
    time_window = "(PARTITION BY city_id, block ORDER BY first_ms)"
    return (
        periods.selectExpr(
            "*",
            f"try_subtract(first_ms, lag(last_ms) OVER {time_window}) <= {window_ms} AS continues",
        )
        .selectExpr(
            "*", f"count_if(continues IS NOT TRUE) OVER {time_window} AS period"
        )
        .groupBy("city_id", "block", "period")
        .agg(
            *map(
                expr,
                [
                    "min(first_ms) AS first_ms",
                    "max(last_ms) AS last_ms",
                    "sum(checkins) AS checkins",
                ],
            )
        )
        .drop("period")
    )
