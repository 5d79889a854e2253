"""Helpers for starting, draining and stopping streaming queries."""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewatlas.sources import files
from brewatlas.sources.stores import create_empty_df
from brewatlas.workspace import save

STOP_TIMEOUT_SECONDS = 10
POLL_SECONDS = 0.05

BatchHandler = Callable[[DataFrame, int], None]


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    output_mode: str = "append",
    trigger_ms: int = 0,
) -> StreamingQuery:
    """Start a checkpointed query that calls `handler` on each micro-batch, at most once every `trigger_ms`."""
    writer = stream.writeStream.foreachBatch(handler).trigger(
        processingTime=f"{trigger_ms} milliseconds"
    )
    return writer.start(outputMode=output_mode, checkpointLocation=checkpoint_dir)


def start_stateful_query(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like `start_foreach_batch`, but for streams with a stateful operator. Empty batches are skipped."""
    return start_multiplexed_query([(stream, handler)], checkpoint_dir, output_mode)


def start_multiplexed_query(
    routes: Sequence[tuple[DataFrame, BatchHandler]],
    checkpoint_dir: str,
    output_mode: str = "append",
    trigger_ms: int = 0,
) -> StreamingQuery:
    """Run multiple stateful streams as one query, dispatching each stream's rows, if any, to its own handler.

    Spark commits state as a side effect of computing a batch, so each batch is materialized exactly once, even if a
    handler reads it twice or skips it as a replay. It is then rebound to the caller's session, because a stateful
    query's own session disables adaptive query execution (AQE), and therefore skew join handling.
    """

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = save(batch_df, routes="collect_set(route)")
        for route in sorted(materialized.metrics["routes"]):
            stream, handler = routes[route]
            caller_session_df = create_empty_df(
                stream.sparkSession, stream.schema.toNullable().toDDL()
            )
            handler(
                caller_session_df.union(
                    materialized.frame.filter(f"route = {route}").select(stream.columns)
                ),
                batch_id,
            )

    tagged_streams = (
        stream.selectExpr("*", f"{route} AS route")
        for route, (stream, _) in enumerate(routes)
    )
    merged = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return start_foreach_batch(
        merged, dispatch_batch, checkpoint_dir, output_mode, trigger_ms
    )


def get_writer_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a query's writer ID. It is stored in the checkpoint, so it has the same lifetime as the batch IDs."""
    return files.get_or_create_text_file(
        spark, f"{checkpoint_dir}/_writer", uuid.uuid4().hex
    )


def stop_gracefully(
    query: StreamingQuery, timeout: float = STOP_TIMEOUT_SECONDS
) -> None:
    """Wait up to `timeout` seconds for the in-flight batch, then stop. An interrupted batch is replayed on restart."""
    deadline = time.monotonic() + timeout
    last_batch_id = _get_last_batch_id(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if _get_last_batch_id(query) != last_batch_id:
            break
        time.sleep(POLL_SECONDS)
    query.stop()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        stop_gracefully(query)


def await_input_processed(query: StreamingQuery) -> None:
    """Block until a running query has processed newly added input.

    The first call can return early because of a source poll that began before the input arrived; the second cannot.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for a newly started query to process all available input, then stop it."""
    with running(query):
        query.processAllAvailable()


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None
