"""Replay a stored copy of a topic in arrival order."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brewatlas.sources import files
from brewatlas.sources.topics import MESSAGE_SCHEMA
from brewatlas.streaming.control import await_input_processed
from brewatlas.workspace import new_scratch_path

MESSAGES_PER_SLICE = 2**26

_NUM_QUANTILES = 1024


class MessageReplayer:
    """Partitions messages into time slices and feeds them to running queries, one slice per micro-batch.

    A table's files are unordered, but an event-time job needs ordered input. Slice boundaries are quantiles of the
    arrival time, so traffic bursts don't skew the slices and no sort is required.
    """

    def __init__(self, messages: DataFrame, min_slices: int = 2):
        self.spark = messages.sparkSession
        self._folder = new_scratch_path(self.spark, "replay")
        self._topic = f"{self._folder}/topic"
        files.make_dir(self.spark, self._topic)

        percentiles_expr = f"array({', '.join(f'{i / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES))})"
        row_count, quantiles = messages.selectExpr(
            "count(1)",
            f"percentile_approx(unix_millis(received_at), {percentiles_expr}) AS quantiles",
        ).first()
        self.slices = min(
            max(min_slices, ceil(row_count / MESSAGES_PER_SLICE)), _NUM_QUANTILES
        )
        bounds = [
            quantiles[i * _NUM_QUANTILES // self.slices] if row_count else 0
            for i in range(1, self.slices)
        ]
        sliced_df = messages.selectExpr(
            "*", f"{_slice_index_expr('unix_millis(received_at)', bounds)} AS slice"
        )
        sliced_df.write.partitionBy("slice").parquet(f"{self._folder}/waiting")
        self._delivered = 0

    def stream(self) -> DataFrame:
        """Return a stream of the delivered messages. A slice is never split, because its files are unordered."""
        return self.spark.readStream.load(
            self._topic, "parquet", MESSAGE_SCHEMA, recursiveFileLookup=True
        )

    def deliver(self, query: StreamingQuery, fraction: float = 1.0) -> None:
        """Deliver slices up to the given fraction of the total, waiting for the query to process each one."""
        while self._delivered < round(self.slices * fraction):
            staged_path = f"{self._folder}/waiting/slice={self._delivered}"
            if files.exists(self.spark, staged_path):
                files.rename(
                    self.spark, staged_path, f"{self._topic}/slice-{self._delivered}"
                )
                await_input_processed(query)
            self._delivered += 1


def _slice_index_expr(value_expr: str, bounds: list[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts how many of the ascending bounds are less than the value."""
    if not bounds:
        return str(offset)
    mid = len(bounds) // 2
    left = _slice_index_expr(value_expr, bounds[:mid], offset)
    right = _slice_index_expr(value_expr, bounds[mid + 1 :], offset + mid + 1)
    return f"if({value_expr} <= {bounds[mid]}, {left}, {right})"
