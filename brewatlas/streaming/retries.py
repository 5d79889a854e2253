"""Deduplicate producer retries in the check-in stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from brewatlas.functions.periods import MINUTE_MS, period_start
from brewatlas.operators.messages import (
    CHECKIN_COLUMNS,
    decode_checkins,
    encode_checkins,
)
from brewatlas.operators.sliding import validate_window
from brewatlas.sources.topics import Topic
from brewatlas.streaming.control import start_stateful_query, get_writer_id
from brewatlas.streaming.intake import IS_FUTURE_DATED
from brewatlas.workspace import save

DEFAULT_HORIZON_MS = 5 * MINUTE_MS


class RetryDeduplicator:
    """Emits a valid check-in unless an identical one, emitted or not, was received within the preceding horizon.

    Every duplicate extends the horizon, unlike with `dropDuplicatesWithinWatermark`, and the first occurrence is
    emitted in its own micro-batch, whereas a session window would delay it. To achieve this, time is bucketed into
    periods of one horizon. Only the first occurrence in a period can be emitted, depending on the last occurrence in
    the previous period. A windowed aggregation tracks both in Spark's state store until the watermark evicts them.

    A check-in that is future-dated, or whose period has been evicted, is deduplicated within its own micro-batch only.
    A file-based topic preserves each check-in's original offset as `source_offset`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kept: Topic,
        horizon_ms: int = DEFAULT_HORIZON_MS,
    ):
        self.spark = spark
        self.folder = folder
        self.kept = kept
        self.horizon_us = 1000 * validate_window(horizon_ms)

    def start(self, messages: DataFrame) -> StreamingQuery:
        checkins_df = (
            decode_checkins(messages)
            .filter("valid")
            .selectExpr("*", "unix_micros(received_at) AS at_us")
        )
        checkins_df = checkins_df.selectExpr("*", "struct(at_us, log_offset) AS copy")
        sliding_window = window(
            "seen_at",
            f"{2 * self.horizon_us} microseconds",
            f"{self.horizon_us} microseconds",
        )
        period_expr = f"unix_micros(window.end) - {self.horizon_us}"
        period_state_df = (
            checkins_df.selectExpr(
                "*", f"if({IS_FUTURE_DATED}, NULL, received_at) AS seen_at"
            )
            .withWatermark("seen_at", f"{self.horizon_us // 10} microseconds")
            .select("*", sliding_window)
            .groupBy(*CHECKIN_COLUMNS, "window")
            .agg(
                expr(f"min(if(at_us >= {period_expr}, copy, NULL)) AS first"),
                expr(f"max(if(at_us < {period_expr}, at_us, NULL)) AS before_us"),
            )
            .filter("first IS NOT NULL")
            .selectExpr(
                *CHECKIN_COLUMNS, f"{period_expr} AS period", "first", "before_us"
            )
        )
        incoming_df = checkins_df.selectExpr(
            *CHECKIN_COLUMNS,
            f"{period_start('at_us', self.horizon_us)} AS period",
            "copy",
        )
        checkpoint_dir = f"{self.folder}/progress"
        process_batch = partial(
            self.process, writer=get_writer_id(self.spark, checkpoint_dir)
        )
        return start_stateful_query(
            period_state_df.unionByName(incoming_df, allowMissingColumns=True),
            process_batch,
            checkpoint_dir,
            "update",
        )

    def process(self, batch_df: DataFrame, batch_id: int, writer: str) -> None:
        """Deduplicate a micro-batch against the per-period state and publish the result in arrival order."""
        deduplicated = save(
            batch_df.groupBy(*CHECKIN_COLUMNS, "period")
            .agg(
                *(
                    expr(f"min({name}) AS {name}")
                    for name in ("copy", "first", "before_us")
                )
            )
            .filter(
                f"copy = nvl(first, copy) AND nvl(copy.at_us - before_us > {self.horizon_us}, true)"
            )
            .selectExpr(
                "*",
                "copy.log_offset AS source_offset",
                "timestamp_micros(copy.at_us) AS received_at",
            )
            .select("source_offset", "received_at", *CHECKIN_COLUMNS)
            .orderBy("received_at", "source_offset"),
            lowest="min(source_offset)",
        )
        if deduplicated.rows:
            messages = deduplicated.frame.selectExpr(
                "*", f"source_offset - {deduplicated.metrics['lowest']}L AS log_offset"
            )
            self.kept.publish(encode_checkins(messages), batch_id, writer)
