import random

from pyspark.sql.functions import desc

from brewatlas.operators import ordering
from tests.brute_force import group_by_key
from tests.support import frame, collect_rows

VALUES = random.Random(5).sample(range(-1000, 1000), 300)
ROWS = [(None if value % 3 else f"group {value % 7}", value) for value in VALUES]
SCHEMA = "name string, value bigint"


def test_rows_are_numbered_without_gaps(spark, any_size):
    numbered_df = ordering.with_row_number(
        frame(spark, ROWS, SCHEMA), [desc("value")]
    ).frame
    assert collect_rows(numbered_df.select("seq", "value")) == list(
        enumerate(sorted(VALUES, reverse=True))
    )


def test_skewed_group_is_numbered_across_partitions(spark, any_size):
    numbered_df = ordering.with_group_row_number(
        frame(spark, ROWS, SCHEMA), "name", ["value"]
    )
    rows_by_name = group_by_key(
        collect_rows(numbered_df.select("name", "seq", "value", "group_rows"))
    )
    for name, values in group_by_key(ROWS).items():
        assert rows_by_name[name] == [
            (seq, value, len(values)) for seq, (value,) in enumerate(sorted(values))
        ]
    assert (
        numbered_df.select("name", "group_id").distinct().count()
        == numbered_df.select("group_id").distinct().count()
        == 8
    )


def test_top_n_returns_ranked_rows(spark, any_size):
    top_df = ordering.get_top_n(frame(spark, ROWS, SCHEMA), ["value"], 3).select(
        "rank", "value"
    )
    assert collect_rows(top_df) == list(enumerate(sorted(VALUES)[:3], 1))


def test_duplicate_toggles_cancel_and_unpaired_toggle_leaves_interval_open(spark):
    toggles = [("a", 1), ("a", 4), ("a", 4), ("a", 6), ("a", 9), ("b", 2), ("b", 2)]
    assert collect_rows(
        ordering.toggles_to_intervals(frame(spark, toggles, SCHEMA), "value")
    ) == [("a", 1, 6), ("a", 9, None)]
