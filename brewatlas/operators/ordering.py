"""Row numbering and ranking that avoid shuffling a whole table or group into a single partition."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from brewatlas.workspace import CheckpointedFrame, save

SortOrder = Sequence[Column | str]

# Window frames.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def sort_globally(df: DataFrame, order: SortOrder) -> CheckpointedFrame:
    """Sort globally, adding the partition id `part` and a unique, increasing `slot` (consecutive in each partition)."""
    sorted_df = df.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS slot"
    )
    return save(sorted_df, parts="coalesce(max(part), 0) + 1")


def with_row_number(df: DataFrame, order: SortOrder) -> CheckpointedFrame:
    """Add `seq`, a consecutive 0-based row number in the given sort order."""
    checkpoint = sort_globally(df, order)
    offsets = [0] * checkpoint.metrics["parts"]
    if len(offsets) > 1:
        preceding_rows = 0
        for partition_id, first_slot, row_count in sorted(
            checkpoint.frame.groupBy("part").agg(F.min("slot"), count("slot")).collect()
        ):
            offsets[partition_id] = preceding_rows - first_slot
            preceding_rows += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    return replace(
        checkpoint,
        frame=checkpoint.frame.selectExpr(
            "* EXCEPT (part, slot)", f"slot + {offset_expr} AS seq"
        ),
    )


def with_group_row_number(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Number the rows within each `key` group, including the null group, regardless of group size.

    Adds `seq` (0-based within the group), `group_rows`, and `group_id`, a bigint surrogate key. A large group spans
    many partitions, and the per-group window sees only one summary row per partition.
    """
    sorted_df = sort_globally(df, [key, *order]).frame
    group_window = "PARTITION BY group_key"
    offsets = save(
        sorted_df.groupBy(expr(f"{key} AS group_key"), expr("part AS group_part"))
        .agg(expr("min(slot) AS first_slot"), expr("count(1) AS part_rows"))
        .selectExpr(
            "group_key",
            "group_part",
            f"sum(part_rows) OVER ({group_window} ORDER BY group_part) - part_rows - first_slot AS shift",
            f"sum(part_rows) OVER ({group_window}) AS group_rows",
            f"min(first_slot) OVER ({group_window}) AS group_id",
        )
    )
    return sorted_df.join(
        offsets.for_join(), expr(f"{key} <=> group_key AND part = group_part")
    ).selectExpr(*df.columns, "slot + shift AS seq", "group_rows", "group_id")


def with_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based bigint `rank` to every row."""
    return with_row_number(df, order).frame.selectExpr(
        "* EXCEPT (seq)", "seq + 1 AS rank"
    )


def get_top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows, with a 1-based int `rank` as the first column."""
    return with_rank(df.orderBy(*order).limit(limit), order).selectExpr(
        "int(rank) AS rank", "* EXCEPT (rank)"
    )


def get_top_n_per_group(df: DataFrame, keys: str, order: str, limit: int) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based `rank`. Spark also applies the limit before shuffling."""
    rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rank"
    return df.selectExpr("*", rank_expr).filter(f"rank <= {limit}")


def toggles_to_intervals(toggles: DataFrame, position_col: str) -> DataFrame:
    """Convert toggle events along an axis into the intervals in which the state is on.

    Each row toggles, at `position_col`, the state keyed by its other columns. The result has one row per half-open
    interval [`position_col`, `until`), where `until` is null if the state stays on. Pairs of toggles at the same
    position cancel out before sorting.
    """
    keys = [name for name in toggles.columns if name != position_col]
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY {position_col})"
    return (
        toggles.groupBy(*toggles.columns)
        .count()
        .filter("count % 2 = 1")
        .selectExpr(
            *keys,
            position_col,
            f"lead({position_col}) OVER {window} AS until",
            f"row_number() OVER {window} AS flip",
        )
        .filter("flip % 2 = 1")
        .drop("flip")
    )
