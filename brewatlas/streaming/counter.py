"""Sliding-window check-in counts per city, with one update published for every increment and decrement.

Check-ins are pre-aggregated by city and millisecond before the shuffle, and each city's unexpired check-ins are kept in
Spark's state store. A micro-batch only reads and writes state for cities with new or expiring check-ins.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from brewatlas.errors import InputError
from brewatlas.operators.messages import (
    MESSAGE_COLUMNS,
    decode_checkins,
    encode_updates,
)
from brewatlas.operators.ordering import CUMULATIVE_FRAME
from brewatlas.operators.sliding import (
    DEFAULT_WINDOW_MS,
    PIECE_CHANGES,
    validate_window,
)
from brewatlas.sources import files
from brewatlas.sources.stores import AppendTable, create_empty_df
from brewatlas.sources.topics import MESSAGE_SCHEMA, Topic, stream_files
from brewatlas.streaming.control import (
    await_input_processed,
    start_multiplexed_query,
    get_writer_id,
)
from brewatlas.streaming.intake import IS_FUTURE_DATED

# Schema of the updates stored in a `FolderTopic`. `run` is 1 until the first reset.
UPDATE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, city_id bigint, at_ms bigint, delta int, count bigint, run int"
)

STEP_COLUMNS = pd.Index(["city_id", "at_ms", "checkins", "delta", "count"])
STEP_SCHEMA = ", ".join(f"{name} bigint" for name in STEP_COLUMNS)
STATE_SCHEMA = "run int, last_ms bigint, due_ms array<bigint>, checkins array<bigint>"

# As with broker partitions, each city hashes to one key group (the `lane` column) and offsets are assigned per group.
NUM_KEY_GROUPS = 2**12

# Spark's watermark starts at 0, so timestamps are shifted forward until the initial watermark precedes all messages.
_CLOCK_SHIFT_MS = 2**42


class Live(NamedTuple):
    """Per-city state: the time of the last update, and the number of `checkins` expiring at each time in `due_ms`."""

    run: int
    last_ms: int = -_CLOCK_SHIFT_MS
    due_ms: Iterable[int] = ()
    checkins: Iterable[int] = ()

    @classmethod
    def of(cls, state: GroupState, run: int) -> "Live":
        """Load the state for `run`, ignoring any state from an earlier run."""
        return cls(*state.get) if state.exists and state.get[0] == run else cls(run)

    def advance(
        self,
        city_id: int,
        at_ms: np.ndarray,
        checkins: np.ndarray,
        window_ms: int,
        clock_ms: int,
    ) -> tuple[pd.DataFrame, "Live"]:
        """Apply arrivals and expirations up to `clock_ms`, expirations first on ties. Return the steps and new state."""
        due_ms = np.concatenate([np.array(self.due_ms, np.int64), at_ms + window_ms])
        pending = np.concatenate([np.array(self.checkins, np.int64), checkins])
        expired = due_ms <= clock_ms
        times = np.concatenate([due_ms[expired], at_ms])
        deltas = np.concatenate([-pending[expired], checkins])
        order = np.argsort(times, kind="stable")
        times, deltas = times[order], deltas[order]
        counts = sum(self.checkins) + deltas.cumsum()
        steps = np.stack(
            [
                np.full(len(times), city_id),
                times,
                np.abs(deltas),
                np.sign(deltas),
                counts,
            ],
            axis=1,
        )
        new_state = Live(
            self.run,
            int(times.max(initial=self.last_ms)),
            due_ms[~expired].tolist(),
            pending[~expired].tolist(),
        )
        return pd.DataFrame(steps, columns=STEP_COLUMNS), new_state


class BaseCounter:
    """Base class for counters. State, checkpoints and reset markers are all persisted under `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        updates: Topic,
        window_ms: int = DEFAULT_WINDOW_MS,
    ):
        self.spark = spark
        self.folder = folder
        self.updates = updates
        self.window_ms = validate_window(window_ms)

    @property
    def run(self) -> int:
        return 1 + files.count_sequential_paths(
            self.spark, lambda number: f"{self.folder}/resets/{number}"
        )

    def reset(self) -> None:
        """Discard all counts and pending expirations without publishing updates. The query must be stopped."""
        files.write_text_atomic(self.spark, f"{self.folder}/resets/{self.run - 1}", "")

    def publish_steps(self, steps: DataFrame, batch_id: int, writer: str) -> None:
        """Expand each step into one keyed JSON update per check-in and publish them, preserving per-city order."""
        window_spec = f"PARTITION BY lane ORDER BY at_ms, delta, city_id, delta * count {CUMULATIVE_FRAME}"
        changes = (
            steps.selectExpr("*", f"pmod(hash(city_id), {NUM_KEY_GROUPS}) AS lane")
            .selectExpr("*", f"sum(checkins) OVER ({window_spec}) - checkins AS before")
            .selectExpr(
                "*", f"explode(sequence(0L, checkins - 1, {PIECE_CHANGES}L)) AS piece"
            )
            .selectExpr(
                "*",
                f"explode(sequence(piece, least(piece + {PIECE_CHANGES}, checkins) - 1)) AS nth",
            )
            .selectExpr(
                f"(before + nth) * {NUM_KEY_GROUPS} + lane AS log_offset",
                "timestamp_millis(at_ms) AS received_at",
                "city_id",
                "at_ms",
                "int(delta) AS delta",
                "count - delta * (checkins - 1 - nth) AS count",
                f"{self.run} AS run",
            )
        )
        self.updates.publish(encode_updates(changes), batch_id, writer)


class SlidingCounter(BaseCounter):
    """Counts by broker timestamp, so in-order messages produce the same updates regardless of batch boundaries.

    A timestamp earlier than the city's last update is clamped to that update's time. Invalid and future-dated messages
    go to `folder`/quarantine, and future-dated ones don't advance the watermark. After a reset, the input is
    reprocessed from the beginning.
    """

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/quarantine")

    def start(self, messages: DataFrame, styles: DataFrame) -> StreamingQuery:
        """Start the query on a stream of check-in messages, resuming from the checkpoint if there is one."""
        checkpoint_dir = self._progress()
        if (
            stored_window := files.get_or_create_text_file(
                self.spark, f"{checkpoint_dir}/_window", str(self.window_ms)
            )
        ) != str(self.window_ms):
            raise InputError(
                f"{self.folder} counts over {stored_window} ms; reset it to change the window"
            )
        files.make_dir(self.spark, self._ticks())

        # Only rows without a city advance the watermark. The rest have a null `clock`, so are never dropped as late.
        decoded = decode_checkins(messages)
        steps = (
            decoded.where(f"NOT {IS_FUTURE_DATED}")
            .join(
                styles.selectExpr("style", "true AS allowed").distinct(),
                "style",
                "left",
            )
            .selectExpr(
                "if(allowed, city_id, NULL) AS city_id",
                "unix_millis(received_at) AS at_ms",
            )
            .mapInArrow(
                _count_arrivals, "city_id bigint, at_ms bigint, checkins bigint"
            )
            .unionByName(
                stream_files(self.spark, self._ticks(), "at_ms bigint"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "*",
                f"nvl2(city_id, NULL, timestamp_millis(at_ms + {_CLOCK_SHIFT_MS})) AS clock",
            )
            .withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
            .groupBy("city_id")
            .applyInPandasWithState(
                partial(_update_city_state, self.window_ms, self.run),
                STEP_SCHEMA,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        rejected = decoded.where(f"NOT valid OR {IS_FUTURE_DATED}").select(
            *MESSAGE_COLUMNS
        )
        writer = get_writer_id(self.spark, checkpoint_dir)
        routes = [(steps, self.publish_steps), (rejected, self.quarantine.append)]
        return start_multiplexed_query(
            [(stream, partial(handler, writer=writer)) for stream, handler in routes],
            checkpoint_dir,
        )

    def live(self) -> DataFrame:
        """Return the unexpired check-ins as of the last committed batch: city_id, due_ms, checkins."""
        if not any(
            name.isdigit()
            for name in files.names(self.spark, f"{self._progress()}/commits")
        ):
            return create_empty_df(
                self.spark, "city_id bigint, due_ms bigint, checkins bigint"
            )
        state = (
            self.spark.read.format("statestore")
            .load(self._progress())
            .select("key.city_id", "value.groupState.*")
        )
        return state.selectExpr("city_id", "inline(arrays_zip(due_ms, checkins))")

    def drain(self, query: StreamingQuery) -> None:
        """Advance the watermark to publish all pending expirations. Call on a running query once the input has ended."""
        query.processAllAvailable()
        last_expiration = self.live().selectExpr("max(due_ms) AS at_ms").dropna()
        last_expiration.write.mode("append").parquet(self._ticks())
        await_input_processed(query)

    def _progress(self) -> str:
        return f"{self.folder}/progress-{self.run - 1}"

    def _ticks(self) -> str:
        return f"{self.folder}/ticks-{self.run - 1}"


def _count_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count check-ins per city and millisecond, and emit a null-city row with each batch's latest timestamp."""
    for batch in batches:
        grouped = (
            pa.table(batch)
            .drop_null()
            .group_by(["city_id", "at_ms"], use_threads=False)
        )
        arrivals = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "checkins"}
        )
        yield from arrivals.to_batches()
        yield pa.record_batch(
            [[None], [pc.max(batch["at_ms"])], [0]], schema=arrivals.schema
        )


def _update_city_state(
    window_ms: int,
    run: int,
    key: tuple,
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Advance a city's state to its latest arrival or the watermark, whichever is later."""
    city_state = Live.of(state, run)
    timestamps, checkins = np.hstack(
        [[chunk["at_ms"].array, chunk["checkins"].array] for chunk in chunks]
    ).astype(np.int64)
    at_ms, inverse_indices = np.unique(
        np.maximum(timestamps, city_state.last_ms), return_inverse=True
    )
    clock_ms = at_ms.max(initial=state.getCurrentWatermarkMs() - _CLOCK_SHIFT_MS)
    steps, city_state = city_state.advance(
        key[0],
        at_ms,
        np.bincount(inverse_indices, checkins).astype(np.int64),
        window_ms,
        clock_ms,
    )
    if city_state.due_ms:
        state.update(tuple(city_state))
        # Subtract 1 ms because a timeout only fires once the watermark is strictly past it.
        state.setTimeoutTimestamp(min(city_state.due_ms) - 1 + _CLOCK_SHIFT_MS)
    else:
        state.remove()
    yield steps
