"""Tests for shuffles and data skew in the query plans used for large inputs."""

import re

from brewatlas.operators import updates
from brewatlas.operators.areas import Areas
from brewatlas.plans.checkins import sliding_count_log
from tests.support import (
    EDGE_SCHEMA,
    POINT_SCHEMA,
    frame,
    ring_edges,
    collect_rows,
    square,
)


def get_shuffle_exchanges(df, capsys) -> list[tuple[str, str]]:
    """Return the first partitioning key and the shuffle origin of each Exchange in the physical plan."""
    df.explain()
    return re.findall(r"Exchange \w+\((\w+).*\), ([A-Z_]+)", capsys.readouterr().out)


def test_area_assignment_shuffles_points_once(spark, any_size, capsys):
    edges = ring_edges(1, *square(0, 0, 10)) + ring_edges(2, *square(4, 4, 10))
    points_df = frame(spark, [(1, 5, 5), (2, 1, 1), (3, 50, 50)] * 2, POINT_SCHEMA)
    assigned_df = Areas(frame(spark, edges, EDGE_SCHEMA)).assign(points_df)
    assert (
        len(
            [
                key
                for key, _ in get_shuffle_exchanges(assigned_df, capsys)
                if key != "entry_tile"
            ]
        )
        == 1
    )
    assert collect_rows(assigned_df) == [
        (1, 5, 5, 2, 1),
        (2, 1, 1, 1, 1),
        (3, 50, 50, 0, None),
    ]


def test_aqe_can_resize_all_count_log_shuffles(spark, data_dir, as_if_large, capsys):
    origins = {
        origin
        for _, origin in get_shuffle_exchanges(
            sliding_count_log(spark, data_dir), capsys
        )
    }
    assert origins == {"ENSURE_REQUIREMENTS", "REBALANCE_PARTITIONS_BY_COL"}


def test_audit_splits_skewed_city_into_bounded_blocks_despite_sparse_offsets(
    spark, as_if_large
):
    log_df = spark.range(640).selectExpr(
        "shiftleft(id, 20) AS log_offset",
        "if(id % 2 = 0, 0, id) AS city_id",
        "id div 2 + 1 AS count",
    )
    blocked_df, _ = updates.assign_blocks(log_df, "city_id", "log_offset")
    block_sizes = [
        row_count
        for _, row_count in blocked_df.filter("city_id = 0")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert (
        len(block_sizes) <= 320 // updates.BLOCK_UPDATES + 1
        and max(block_sizes) <= 2 * updates.BLOCK_UPDATES
    )
    assert collect_rows(updates.audit_count_changes(log_df).filter("city_id = 0")) == [
        (0, 320, 320, 0, 0, 0, None, 320)
    ]
