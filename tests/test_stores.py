from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from brewatlas.errors import InputError
from brewatlas.jobs.loads import publish_history
from brewatlas.operators.messages import CHECKIN_SCHEMA
from brewatlas.sources import files, topics
from brewatlas.sources.stores import AppendTable, SnapshotTable
from tests.support import frame, message, collect_rows

SCHEMA = "key bigint, value string"


def failing_rows(spark):
    return spark.range(1).selectExpr(
        "id AS key", "string(raise_error('executor lost')) AS value"
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table")
    assert collect_rows(table.read(SCHEMA)) == []
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_rows(spark), 0)
    assert collect_rows(table.read(SCHEMA)) == []
    for batch_id, value in [(0, "first"), (0, "replayed"), (1, "second")]:
        table.append(frame(spark, [(1, value)], SCHEMA), batch_id)
    assert collect_rows(table.read(SCHEMA)) == [(1, "first"), (1, "second")]


def test_upserts_are_idempotent_and_survive_failed_write(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_id, key, value in [
        (0, 1, "a"),
        (1, 2, "b"),
        (1, 2, "replayed"),
        (4, 1, "c"),
        (5, 3, "d"),
    ]:
        table.upsert(frame(spark, [(key, value)], SCHEMA), "key", batch_id)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_rows(spark), 6)

    reopened = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(reopened.read()) == [(1, "c"), (2, "b"), (3, "d")]
    assert not reopened.has_batch(6)
    assert len(list(tmp_path.iterdir())) == SnapshotTable.SLOTS


def test_publish_history_appends_in_order_and_rejects_duplicate_name(spark, tmp_path):
    topic = topics.FolderTopic(spark, str(tmp_path))
    for city_id, name in [(1, None), (2, None), (3, "may/2024")]:
        archive_df = frame(
            spark,
            [(9, city_id, "Town", "ale"), (5, city_id, "Town", "ale")],
            CHECKIN_SCHEMA,
        )
        publish_history(archive_df, topic, name)
    with pytest.raises(InputError, match="before"):
        publish_history(archive_df, topic, name)
    stored = collect_rows(
        topic.read().selectExpr("log_offset", "msg_key", "unix_millis(received_at)")
    )
    assert stored == [
        (0, "1", 5),
        (1, "1", 9),
        (2, "2", 5),
        (3, "2", 9),
        (4, "3", 5),
        (5, "3", 9),
    ]


def test_writer_retries_after_commit_conflict_and_publishes_once(
    spark, tmp_path, monkeypatch
):
    topic = topics.FolderTopic(spark, str(tmp_path))
    rename_if_free = files.rename_if_free

    def publish(writer):
        return topic.publish(
            frame(spark, [message(0, 0, writer)], topics.MESSAGE_SCHEMA), 0, writer
        )

    def rename_after_concurrent_write(*args):
        monkeypatch.undo()
        publish("fast")
        return rename_if_free(*args)

    monkeypatch.setattr(files, "rename_if_free", rename_after_concurrent_write)
    assert [publish("slow"), publish("slow"), publish("fast")] == [True, False, False]
    assert collect_rows(topic.read().select("log_offset", "payload")) == [
        (0, "fast"),
        (1, "slow"),
    ]


def test_fan_out_publishes_full_batch_to_console_and_folder(spark, tmp_path, capsys):
    folder_topic = topics.FolderTopic(spark, str(tmp_path))
    messages_df = frame(
        spark,
        [message(99 - i, 0, str(99 - i)) for i in range(100)],
        topics.MESSAGE_SCHEMA,
    )
    topics.FanOutTopic((folder_topic, topics.ConsoleTopic())).publish(
        messages_df, 0, "writer"
    )
    assert capsys.readouterr().out.split() == list(map(str, range(100)))
    assert folder_topic.read().count() == 100


def test_uri_query_parameters_become_kafka_options(spark):
    topic = topics.open_topic(
        spark, "kafka://a:1/events?group.id=map&security.protocol=SSL"
    )
    assert (topic.name, topic.client_options()) == (
        "events",
        {
            "kafka.bootstrap.servers": "a:1",
            "kafka.group.id": "map",
            "kafka.security.protocol": "SSL",
        },
    )


def test_open_topic_parses_uri(spark):
    assert topics.open_topic(spark, "kafka://a:1,b:2/events") == topics.KafkaTopic(
        spark, "a:1,b:2", "events"
    )
    assert topics.open_topic(spark, "/data/events") == topics.FolderTopic(
        spark, "/data/events"
    )
    with pytest.raises(InputError):
        topics.open_topic(spark, "kafka://a:1")


def test_from_kafka_records_assigns_unique_offsets(spark):
    now = datetime(2024, 1, 1, tzinfo=UTC)
    records = [
        (b"7", "é".encode(), partition, offset, now)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = collect_rows(topics.from_kafka_records(frame(spark, records, schema)))
    assert len({row[0] for row in messages}) == 4
    assert {row[1:] for row in messages} == {(now, "7", "é")}


def test_to_kafka_records_sorts_by_offset(spark):
    messages_df = frame(
        spark,
        [message(offset, 0, str(offset)) for offset in (3, 1, 2)],
        topics.MESSAGE_SCHEMA,
    )
    assert [
        record.value for record in topics.to_kafka_records(messages_df).collect()
    ] == ["1", "2", "3"]
