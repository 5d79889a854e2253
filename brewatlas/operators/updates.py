"""Derive live map state from a log of count updates (log_offset, city_id, count)."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.markers import marker_label, marker_radius, marker_scale
from brewatlas.workspace import save

BLOCK_UPDATES = 2**17


def with_event(updates: DataFrame) -> DataFrame:
    """Replace the `feature` column with `event`, the JSON payload {count, feature} sent to the map."""
    event_expr = (
        """concat('{"count":', string(count), ',"feature":', feature, '}') AS event"""
    )
    return updates.selectExpr("* EXCEPT (feature)", event_expr)


def get_latest_counts(updates: DataFrame) -> DataFrame:
    """Return the update with the highest offset for each city."""
    return updates.groupBy("city_id").agg(
        expr("max(log_offset) AS log_offset"),
        expr("max_by(count, log_offset) AS count"),
    )


def markers(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return a marker for each known city with a positive count: city_id, count, lat, lon, scale, radius, label."""
    active_cities = save(
        counts.where("count > 0").join(lookup, "city_id"), highest="nvl(max(count), 0)"
    )
    scale = marker_scale("count", f"{active_cities.metrics['highest']}L")
    return active_cities.frame.selectExpr(
        "city_id",
        "count",
        "lat",
        "lon",
        f"{scale} AS scale",
        f"{marker_radius(scale)} AS radius",
        f"{marker_label('name', 'count')} AS label",
    )


def with_map_state(updates: DataFrame) -> DataFrame:
    """Add `max_count` and `markers`: the highest current count and the number of positive counts after each update.

    The log is partitioned into blocks of roughly equal size. Each block is replayed independently, seeded with one
    carried-forward row per city that has a positive count at the start of the block. The number of such rows per block
    is bounded by the number of cities in the gazetteer.
    """
    blocked_updates, num_blocks = assign_blocks(updates, "log_offset")
    carried_forward = (
        blocked_updates.groupBy("city_id", "block")
        .agg(
            expr("max(log_offset) AS log_offset"),
            expr("max_by(count, log_offset) AS count"),
        )
        .selectExpr(
            "*",
            f"lead(block, 1, {num_blocks - 1}) OVER (PARTITION BY city_id ORDER BY block) AS until",
        )
        .where("count > 0 AND block < until")
        .selectExpr(
            "log_offset",
            "city_id",
            "count",
            "explode(sequence(block + 1, until)) AS block",
            "true AS carried",
        )
    )
    return (
        carried_forward.union(blocked_updates.selectExpr("*", "false"))
        .groupBy("block")
        .applyInPandas(
            _compute_block_state,
            "log_offset bigint, city_id bigint, count bigint, max_count bigint, markers bigint",
        )
    )


def audit_count_changes(updates: DataFrame) -> DataFrame:
    """Summarise count changes per city: updates, rises, falls, repeats, jumps, first_bad_offset and last_count.

    Deltas are first computed within blocks of roughly equal size. Each block is then aggregated to one row per city to
    compute the deltas across block boundaries, so a skewed city is never sorted in a single task.
    """
    step_conditions = {
        "rises": "step = 1",
        "falls": "step = -1",
        "repeats": "step = 0",
        "jumps": "abs(step) > 1",
    }
    first_bad_offset = "min(if(abs(step) <> 1, log_offset, NULL))"
    blocked_updates, _ = assign_blocks(updates, "city_id", "log_offset")
    block_stats = (
        blocked_updates.selectExpr(
            "*",
            "count - lag(count) OVER (PARTITION BY city_id, block ORDER BY log_offset) AS step",
        )
        .groupBy("city_id", "block")
        .agg(
            expr("count(1) AS updates"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in step_conditions.items()
            ),
            expr(f"{first_bad_offset} AS first_bad_offset"),
            expr("min_by(count, log_offset) AS first_count"),
            expr("max_by(count, log_offset) AS last_count"),
            expr("min(log_offset) AS log_offset"),
        )
    )
    cross_block_step = (
        "first_count - lag(last_count, 1, 0) OVER (PARTITION BY city_id ORDER BY block)"
    )
    return (
        block_stats.selectExpr("*", f"{cross_block_step} AS step")
        .groupBy("city_id")
        .agg(
            expr("sum(updates) AS updates"),
            *(
                expr(f"sum({name}) + count_if({condition}) AS {name}")
                for name, condition in step_conditions.items()
            ),
            expr(
                f"least(min(first_bad_offset), {first_bad_offset}) AS first_bad_offset"
            ),
            expr("max_by(last_count, block) AS last_count"),
        )
    )


def assign_blocks(updates: DataFrame, *order_cols: str) -> tuple[DataFrame, int]:
    """Range-partition the updates by `order_cols` into blocks of about BLOCK_UPDATES rows.

    Return the updates with a `block` column, and the number of blocks.
    """
    update_log = save(updates.select("log_offset", "city_id", "count"))
    num_blocks = max(1, ceil(update_log.rows / BLOCK_UPDATES))
    blocked_updates = update_log.frame.repartitionByRange(
        num_blocks, *order_cols
    ).selectExpr("*", "spark_partition_id() AS block")
    return save(blocked_updates).frame, num_blocks


def _compute_block_state(block: pd.DataFrame) -> pd.DataFrame:
    """Compute `max_count` and `markers` for one block. Each count is valid from its row until its city's next row."""
    block = block.sort_values("log_offset", ignore_index=True)
    num_rows = len(block)
    counts = block["count"].to_numpy()
    valid_from = np.arange(num_rows)
    valid_to = (
        pd.Series(valid_from)
        .groupby(block["city_id"])
        .shift(-1, fill_value=num_rows)
        .to_numpy()
    )

    # Reverse sparse table: cover each validity range with two intervals of power-of-two length, then halve the
    # intervals level by level to propagate the maxima down to individual rows.
    levels = np.log2(valid_to - valid_from).astype(int)
    max_counts = np.zeros(num_rows, dtype=np.int64)
    for level in range(levels.max(), -1, -1):
        length, level_mask = 2**level, levels == level
        max_counts[length:] = np.maximum(max_counts[length:], max_counts[:-length])
        np.maximum.at(max_counts, valid_from[level_mask], counts[level_mask])
        np.maximum.at(max_counts, valid_to[level_mask] - length, counts[level_mask])

    is_active = counts > 0
    marker_counts = np.cumsum(
        is_active - np.bincount(valid_to[is_active], minlength=num_rows + 1)[:num_rows]
    )
    block_state = block.assign(max_count=max_counts, markers=marker_counts)
    return block_state.loc[
        ~block["carried"], ["log_offset", "city_id", "count", "max_count", "markers"]
    ]
