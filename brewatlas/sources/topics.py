"""Topics of keyed messages, backed by Kafka or by a directory.

Both are read with the columns log_offset, received_at, msg_key and payload. Within each key, offsets increase in
publish order.
"""

import json
import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import parse_qsl, quote, urlsplit

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, expr

from brewatlas.errors import InputError
from brewatlas.sources import files
from brewatlas.sources.stores import AppendTable

MESSAGE_SCHEMA = (
    "log_offset bigint, received_at timestamp, msg_key string, payload string"
)

# Cap the micro-batch size when catching up on a backlog.
BYTES_PER_BATCH = 16 * 2**30
MESSAGES_PER_BATCH = 2**28
MESSAGES_PER_FILE = 2**22

_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""

    def publish(self, messages: DataFrame, batch_id: int, writer: str) -> bool:
        """Publish a writer's batch of messages. Return False if the topic detects that it was already published.

        Input log_offset values must be unique, non-negative and increasing per key. The topic assigns its own offsets.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one numbered directory per batch. Publishing is exactly-once and keeps extra columns.

    Concurrent writers use optimistic concurrency. Each directory records its writer, batch ID and end offset. A writer
    continues from the last directory, and retries if another writer claims the next sequence number first.
    """

    spark: SparkSession
    path: str

    def create(self) -> "FolderTopic":
        """Create the topic directory so that readers can start before the first message is published."""
        files.make_dir(self.spark, self.path)
        return self

    def stream(self) -> DataFrame:
        """Stream all messages. A batch that spans multiple micro-batches is read in its original partition order."""
        return stream_files(self.spark, self.path, MESSAGE_SCHEMA)

    def read(self, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        return AppendTable(self.spark, self.path).read(schema)

    def publish(self, messages: DataFrame, batch_id: int, writer: str) -> bool:
        batch = f"{quote(writer, safe='')}-{batch_id}"
        number = files.count_sequential_paths(self.spark, self._folder)
        first_attempt = int(
            files.get_or_create_text_file(
                self.spark, f"{self.path}/_attempts/{batch}", str(number)
            )
        )
        if any(self._note(i)["batch"] == batch for i in range(first_attempt, number)):
            return False
        while not files.rename_if_free(
            self.spark, self._draft(messages, batch, number), self._folder(number)
        ):
            number = files.count_sequential_paths(self.spark, self._folder)
        return True

    def _draft(self, messages: DataFrame, batch: str, number: int) -> str:
        """Stage a batch in a hidden directory, with offsets continuing from the directory before `number`."""
        previous = self._note(number - 1) if number else {"end": 0, "dated_ms": 0}
        staging_dir = f"{self.path}/_drafts/{batch}"
        observation = Observation()
        end_offset = expr(f"nvl(max(log_offset) + 1, {previous['end']}L) AS end")
        rebased = messages.withColumn(
            "log_offset", col("log_offset") + previous["end"]
        ).observe(observation, end_offset)
        rebased.write.mode("overwrite").option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        ).parquet(staging_dir)
        metadata = {
            "batch": batch,
            "dated_ms": files.set_sequential_mtimes(
                self.spark, staging_dir, previous["dated_ms"]
            ),
            **observation.get,
        }
        files.write_text_atomic(
            self.spark, f"{staging_dir}/_note", json.dumps(metadata)
        )
        return staging_dir

    def _folder(self, number: int) -> str:
        return f"{self.path}/messages-{number:010d}"

    def _note(self, number: int) -> dict[str, Any]:
        return json.loads(
            files.read_text_file(self.spark, f"{self._folder(number)}/_note")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic with at-least-once publishing. Requires Spark's Kafka connector on the classpath.

    `settings`, such as group.id, client.id or security.protocol, are passed through to the Kafka client.
    """

    spark: SparkSession
    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
        }
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **options, **self.client_options()
            )
        )

    def publish(self, messages: DataFrame, batch_id: int, writer: str) -> bool:
        to_kafka_records(messages).write.save(
            format="kafka", topic=self.name, **self.client_options()
        )
        return True

    def client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in {
                **self.settings,
                "bootstrap.servers": self.servers,
            }.items()
        }


class WriteOnlyTopic:
    """Base class for topics that can only be used as sinks."""

    def stream(self) -> DataFrame:
        raise InputError("the console and the log can only be written to")


class ConsoleTopic(WriteOnlyTopic):
    """Prints payloads to the driver's stdout in offset order, for monitoring a running job."""

    def publish(self, messages: DataFrame, batch_id: int, writer: str) -> bool:
        for message in (
            messages.orderBy("log_offset").select("payload").toLocalIterator()
        ):
            print(message.payload, flush=True)
        return True


class LogTopic(WriteOnlyTopic):
    """Prints payloads to the executor logs, which scales to high message volumes."""

    def publish(self, messages: DataFrame, batch_id: int, writer: str) -> bool:
        messages.select("payload").foreachPartition(_print_payloads)
        return True


@dataclass(frozen=True)
class FanOutTopic(WriteOnlyTopic):
    """Publishes every batch to multiple topics."""

    topics: tuple[Topic, ...]

    def publish(self, messages: DataFrame, batch_id: int, writer: str) -> bool:
        return all([topic.publish(messages, batch_id, writer) for topic in self.topics])


def open_topic(spark: SparkSession, address: str, create: bool = False) -> Topic:
    """Open the topic at `address`: console://, log://, a Kafka URL, or a directory (created if `create` is set).

    Kafka URLs have the form kafka://host:port[,host:port]/name[?setting=value&setting=value].
    """
    if address in ("console://", "log://"):
        return ConsoleTopic() if address == "console://" else LogTopic()
    if not address.startswith(_KAFKA_SCHEME):
        return (
            FolderTopic(spark, address).create()
            if create
            else FolderTopic(spark, address)
        )
    _, servers, url_path, query_string, _ = urlsplit(address)
    if not servers or not url_path[1:]:
        raise InputError(
            f"a Kafka topic is written kafka://host:port/name, not {address}"
        )
    return KafkaTopic(spark, servers, url_path[1:], dict(parse_qsl(query_string)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Kafka offsets are per partition, so log_offset encodes both to be unique."""
    return records.selectExpr(
        f"offset * {_KAFKA_PARTITIONS} + partition AS log_offset",
        "timestamp AS received_at",
        "string(key) AS msg_key",
        "string(value) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key because Kafka only preserves order within one producer."""
    partitioned = messages.repartition("msg_key").sortWithinPartitions("log_offset")
    return partitioned.selectExpr("msg_key AS key", "payload AS value")


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream a single file, or all existing and future files under a directory."""
    files.require_path(spark, path, "the stream's input")
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": BYTES_PER_BATCH}
    return spark.readStream.load(path, file_format, schema, **options)


def _print_payloads(messages: Iterable[Row]) -> None:
    sys.stderr.writelines(f"{message.payload}\n" for message in messages)
