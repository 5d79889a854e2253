from types import SimpleNamespace

import pytest

from brewatlas import workspace
from brewatlas.errors import InputError
from brewatlas.plans.elements import brewery_points
from tests.support import configured


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_save_measures_row_count_and_nested_size_and_uses_checkpoint_dir(spark):
    saved = workspace.save(
        spark.range(10).selectExpr("array(struct(repeat('x', 1000))) AS texts", "id"),
        top="max(id)",
    )
    assert (saved.rows, saved.metrics) == (10, {"top": 9})
    assert 10_000 < saved.size < 11_000
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(
        spark, "test"
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, as_if_large, monkeypatch, capsys
):
    saved = workspace.save(spark.range(100))
    assert "Broadcast" not in get_query_plan(
        spark.range(1000).join(saved.for_join(), "id"), capsys
    )
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", saved.size)
    assert "BroadcastHashJoin" in get_query_plan(
        spark.range(1000).join(saved.for_join(), "id"), capsys
    )


def test_shuffle_join_splits_skewed_key(spark, as_if_large):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    settings = {
        workspace.SPLIT_HOT_KEYS: None,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, settings):
        saved_keys = workspace.save(spark.range(1000).toDF("key"))
        grouped_df = (
            skewed_df.join(saved_keys.for_join(), "key").groupBy("key", "id").count()
        )
        partition_counts_df = (
            grouped_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(row_count for _, row_count in partition_counts_df.collect()) < 5_000


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = get_query_plan(brewery_points(spark, data_dir), capsys)
    assert "EqualTo(type,node)" in plan
    assert "members" not in plan
