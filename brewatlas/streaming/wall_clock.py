"""Processing-time sliding window counter: check-ins expire by wall-clock time, even when no input arrives."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from brewatlas.functions.periods import SECOND_MS
from brewatlas.operators.messages import decode_checkins, filter_allowed_styles
from brewatlas.streaming.control import (
    POLL_SECONDS,
    start_multiplexed_query,
    get_writer_id,
)
from brewatlas.streaming.counter import STATE_SCHEMA, STEP_SCHEMA, BaseCounter, Live

DEFAULT_TRIGGER_MS = SECOND_MS


class WallClockCounter(BaseCounter):
    """Publishes an increment when an allowed check-in is processed, and a decrement in the first batch after expiry.

    A city's state has one entry per unexpired micro-batch, so it doesn't grow with the city's traffic. Timeouts are
    stored in Spark's checkpoint and survive a restart. A reset preserves the source offsets.
    """

    def start(
        self,
        messages: DataFrame,
        styles: DataFrame,
        trigger_ms: int = DEFAULT_TRIGGER_MS,
    ) -> StreamingQuery:
        """Start or resume the query, checking for new input and expired check-ins every `trigger_ms`."""
        steps_df = (
            filter_allowed_styles(decode_checkins(messages), styles)
            .select("city_id")
            .mapInArrow(_count_by_city, "city_id bigint, checkins bigint")
            .groupBy("city_id")
            .applyInPandasWithState(
                partial(_update_city_state, self.window_ms, self.run),
                STEP_SCHEMA,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.ProcessingTimeTimeout,
            )
        )
        checkpoint_dir = f"{self.folder}/progress"
        publish = partial(
            self.publish_steps, writer=get_writer_id(self.spark, checkpoint_dir)
        )
        return start_multiplexed_query(
            [(steps_df, publish)], checkpoint_dir, trigger_ms=trigger_ms
        )


def await_idle(query: StreamingQuery, until_expired: bool = False) -> None:
    """Block until the query has no more input, raising its exception if it fails.

    The first batch of a run is ignored, as it may be a replay of an empty batch that the previous run didn't finish.
    """
    while not query.awaitTermination(POLL_SECONDS):
        progress = query.lastProgress
        if (
            not progress
            or progress["numInputRows"]
            or "addBatch" in progress["durationMs"]
            and len(query.recentProgress) == 1
        ):
            continue
        if not (
            until_expired
            and any(operator["numRowsTotal"] for operator in progress["stateOperators"])
        ):
            return


def await_expiry(query: StreamingQuery) -> None:
    """Block until the query has no more input and all check-ins have expired."""
    await_idle(query, until_expired=True)


def _count_by_city(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch["city_id"].value_counts().flatten(), ["city_id", "checkins"]
        )


def _update_city_state(
    window_ms: int,
    run: int,
    key: tuple,
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Advance one city's state to the batch's processing time and yield the resulting count changes."""
    now_ms = state.getCurrentProcessingTimeMs()
    new_count = sum(chunk["checkins"].to_numpy().sum() for chunk in chunks)
    at_ms, checkins = np.array(
        [[now_ms], [new_count]] if new_count else [[], []], np.int64
    )
    steps, new_state = Live.of(state, run).advance(
        key[0], at_ms, checkins, window_ms, now_ms
    )
    if new_state.due_ms:
        state.update(tuple(new_state))
        state.setTimeoutDuration(min(new_state.due_ms) - now_ms)
    else:
        state.remove()
    yield steps
