"""Streaming jobs that archive allowed check-ins and compute running totals and windowed counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from brewatlas.functions.periods import MINUTE_MS
from brewatlas.operators.messages import (
    CHECKIN_COLUMNS,
    CHECKIN_SCHEMA,
    MESSAGE_COLUMNS,
    decode_checkins,
    filter_allowed_styles,
)
from brewatlas.operators.sliding import DEFAULT_WINDOW_MS
from brewatlas.sources.stores import AppendTable, SnapshotTable
from brewatlas.streaming.control import start_foreach_batch, start_stateful_query
from brewatlas.streaming.intake import ingest_batch


class CheckinArchive:
    """Appends check-ins of allowed styles to `folder`/checkins, and invalid messages to `folder`/quarantine."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.checkins = AppendTable(spark, f"{folder}/checkins")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def start(self, messages: DataFrame, styles: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            allowed = filter_allowed_styles(
                ingest_batch(batch_df, self.quarantine, batch_id).frame, styles
            )
            self.checkins.append(
                allowed.select("log_offset", *CHECKIN_COLUMNS), batch_id
            )

        return start_foreach_batch(
            decode_checkins(messages), process_batch, f"{self.folder}/progress"
        )

    def read(self) -> DataFrame:
        return self.checkins.read(f"log_offset bigint, {CHECKIN_SCHEMA}")


class CityTotals:
    """Maintains each city's running total of allowed check-ins and its latest offset in `folder`/totals."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.totals = SnapshotTable(
            spark,
            f"{folder}/totals",
            "city_id bigint, count bigint, last_offset bigint",
        )

    def start(self, messages: DataFrame, styles: DataFrame) -> StreamingQuery:
        totals = (
            filter_allowed_styles(decode_checkins(messages), styles)
            .groupBy("city_id")
            .agg(expr("count(1) AS count"), expr("max(log_offset) AS last_offset"))
        )
        return start_stateful_query(
            totals, self.store, f"{self.folder}/progress", "update"
        )

    def store(self, updated_totals: DataFrame, batch_id: int) -> None:
        self.totals.upsert(updated_totals, "city_id", batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class EventTimeCounts:
    """Counts allowed check-ins in sliding event-time windows.

    A check-in is on time if its event time is within `tolerance_ms` of its arrival time. The rest are routed to
    `folder`/off_time before the watermark is applied, so a sender's clock skew can't make valid messages late. On-time
    events are out of order by at most twice the tolerance, and state for older windows is evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_ms: int = DEFAULT_WINDOW_MS,
        slide_ms: int = DEFAULT_WINDOW_MS // 2,
        tolerance_ms: int = MINUTE_MS,
    ):
        self.folder = folder
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        self.tolerance_ms = tolerance_ms
        self.revisions = AppendTable(spark, f"{folder}/counts")
        self.off_time = AppendTable(spark, f"{folder}/off_time")

    def start(self, messages: DataFrame, styles: DataFrame) -> StreamingQuery:
        """Start a query that writes each window's count whenever it changes, so open windows can also be read."""
        counts = (
            self._judged(messages, styles)
            .selectExpr(
                "city_id",
                "if(problem IS NULL, timestamp_millis(timestamp_ms), NULL) AS sent_at",
            )
            .filter("sent_at IS NOT NULL")
            .withWatermark("sent_at", f"{2 * self.tolerance_ms + 1} milliseconds")
            .groupBy(
                "city_id",
                window(
                    "sent_at",
                    f"{self.window_ms} milliseconds",
                    f"{self.slide_ms} milliseconds",
                ),
            )
            .count()
            .selectExpr("city_id", "unix_millis(window.start) AS start_ms", "count")
        )
        return start_stateful_query(
            counts, self.revisions.append, f"{self.folder}/progress", "update"
        )

    def start_side_output(
        self, messages: DataFrame, styles: DataFrame
    ) -> StreamingQuery:
        """Start a query that writes out-of-tolerance messages, with `problem` set to 'late' or 'future'."""
        rejected = (
            self._judged(messages, styles)
            .filter("problem IS NOT NULL")
            .select(*MESSAGE_COLUMNS, "problem")
        )
        return start_foreach_batch(
            rejected, self.off_time.append, f"{self.folder}/off_time_progress"
        )

    def read(self) -> DataFrame:
        """Return the current count for each window. Counts only increase, so the maximum is the latest revision."""
        revisions = self.revisions.read("city_id bigint, start_ms bigint, count bigint")
        return revisions.groupBy("city_id", "start_ms").agg(expr("max(count) AS count"))

    def _judged(self, messages: DataFrame, styles: DataFrame) -> DataFrame:
        return filter_allowed_styles(decode_checkins(messages), styles).selectExpr(
            "*",
            f"""CASE WHEN timestamp_ms < unix_millis(received_at) - {self.tolerance_ms} THEN 'late'
                     WHEN timestamp_ms > unix_millis(received_at) + {self.tolerance_ms} THEN 'future' END AS problem""",
        )
