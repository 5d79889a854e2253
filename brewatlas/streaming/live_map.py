"""Consumers of the update topic that publish events for map clients and maintain the marker table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewatlas.operators.messages import decode_events, decode_updates
from brewatlas.operators.updates import get_latest_counts, markers, with_event
from brewatlas.sources.stores import AppendTable, SnapshotTable
from brewatlas.sources.topics import MESSAGE_SCHEMA, Topic
from brewatlas.streaming.control import start_foreach_batch, get_writer_id
from brewatlas.streaming.intake import ingest_batch
from brewatlas.workspace import save

# Schema of the events stored in a `FolderTopic`. `payload` holds the event; `source_offset` is its update's offset.
EVENT_SCHEMA = f"{MESSAGE_SCHEMA}, source_offset bigint, city_id bigint, count bigint, feature_no bigint, name string"

MARKER_SCHEMA = "city_id bigint, count bigint, lat double, lon double, scale double, radius double, label string"


class UpdateEnricher:
    """Publishes {count, feature} for each valid update of a known city. Invalid updates go to `folder`/quarantine."""

    def __init__(
        self, spark: SparkSession, folder: str, lookup: DataFrame, events: Topic
    ):
        self.folder, self.events = folder, events
        self.cities = save(lookup.select("city_id", "feature_no", "name", "feature"))
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def start(self, messages: DataFrame) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/progress"
        handler = partial(
            self.process, writer=get_writer_id(messages.sparkSession, checkpoint_dir)
        )
        return start_foreach_batch(decode_updates(messages), handler, checkpoint_dir)

    def process(self, decoded: DataFrame, batch_id: int, writer: str) -> None:
        updates = ingest_batch(
            decoded, self.quarantine, batch_id, lowest="nvl(min(log_offset), 0)"
        )
        events = with_event(
            updates.frame.join(self.cities.for_join(), "city_id")
        ).selectExpr(
            f"log_offset - {updates.metrics['lowest']}L AS log_offset",
            "log_offset AS source_offset",
            "received_at",
            "string(city_id) AS msg_key",
            "event AS payload",
            "city_id",
            "count",
            "feature_no",
            "name",
        )
        self.events.publish(events, batch_id, writer)


class LiveMap:
    """Maintains `folder`/markers, with one row per known city whose latest count is above 0.

    `folder`/counts holds each city's latest update, including zero counts, so stale out-of-order updates are ignored.
    All markers are rescaled in each batch because any update can change the maximum count. Messages that fail to decode
    go to `folder`/quarantine.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        self.folder = folder
        self.cities = save(lookup.select("city_id", "name", "lat", "lon"))
        self.counts = SnapshotTable(
            spark, f"{folder}/counts", "city_id bigint, log_offset bigint, count bigint"
        )
        self.markers = SnapshotTable(spark, f"{folder}/markers", MARKER_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def start(self, messages: DataFrame, enriched: bool = False) -> StreamingQuery:
        """Start the query on the counter's updates or, if `enriched`, on the events published by an `UpdateEnricher`."""
        decoded = decode_events(messages) if enriched else decode_updates(messages)
        return start_foreach_batch(decoded, self.process, f"{self.folder}/progress")

    def process(self, decoded: DataFrame, batch_id: int) -> None:
        if not self.counts.has_batch(batch_id):
            updates = ingest_batch(decoded, self.quarantine, batch_id).frame.select(
                "city_id", "log_offset", "count"
            )
            matched_updates = updates.join(
                self.cities.for_join(), "city_id", "left_semi"
            )
            self.counts.replace(
                get_latest_counts(self.counts.read().unionByName(matched_updates)),
                batch_id,
            )
        if not self.markers.has_batch(batch_id):
            self.markers.replace(
                markers(self.counts.read(), self.cities.for_join()), batch_id
            )

    def read(self) -> DataFrame:
        return self.markers.read()
