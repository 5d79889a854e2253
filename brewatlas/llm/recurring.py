"""Find the small fraction of duplicate fingerprints in a corpus with a single compact shuffle.

There is one fingerprint for every few bytes of text, so they are shuffled as arrays, one per batch and bucket, rather
than as individual rows. Each batch sends at most two occurrences of a fingerprint to its hash bucket. Any others are
known duplicates and are distributed across separate buckets. This avoids skew: a hot fingerprint adds no more to its
bucket than a partial aggregation would.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from brewatlas.llm.arrays import to_list_array, mix64, find_run_starts
from brewatlas.llm.documents import DOC_KEY

BUCKET_ROWS = 2**19
BUCKETS_PER_PARTITION = 4

Extractor = Callable[[pa.RecordBatch], tuple[np.ndarray, pa.RecordBatch]]


def find_duplicate_rows(
    docs: DataFrame, extract: Extractor, schema: str, expected_rows: int
) -> DataFrame:
    """Apply `extract` to keyed documents and return the extracted rows whose fingerprint occurs more than once.

    `extract` returns the fingerprints and their rows. The rows must include `doc_id` and have the fingerprint as their
    first column. That column may hold only the low 32 bits, which gives a false positive rate of about 1 in 8,000.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        ceil(expected_rows / BUCKET_ROWS), BUCKETS_PER_PARTITION * num_partitions
    )
    array_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in StructType.fromDDL(schema)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_by_bucket(*extract(batch), num_buckets)

    # Sort for determinism: a retried task must form the same batches to send each row to the same bucket.
    packets = docs.sortWithinPartitions(*DOC_KEY).mapInArrow(
        pack_batches, f"bucket bigint, {array_ddl}"
    )
    return packets.groupBy("bucket").applyInArrow(_find_duplicates_in_bucket, schema)


def _pack_by_bucket(
    fingerprints: np.ndarray, rows: pa.RecordBatch, num_buckets: int
) -> pa.RecordBatch:
    """Pack `rows` into one row of arrays per bucket. Known duplicates are hashed by `doc_id` into negative buckets."""
    bucket_ids = (fingerprints >> np.uint64(32)).astype(np.int64) % num_buckets
    hot_idx = np.flatnonzero(_occurs_at_least(fingerprints, 3))
    hot_idx = hot_idx[np.argsort(fingerprints[hot_idx], kind="stable")]
    overflow_idx = hot_idx[2:][fingerprints[hot_idx[2:]] == fingerprints[hot_idx[:-2]]]
    bucket_ids[overflow_idx] = (
        -1
        - mix64(rows["doc_id"].to_numpy()[overflow_idx].view(np.uint64)).view(np.int64)
        % num_buckets
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(-num_buckets - 1)), kind="stable"
    )
    starts = find_run_starts(bucket_ids[order])
    sizes = np.diff(starts, append=len(order))
    columns = {
        name: to_list_array(sizes, rows[name].take(order)) for name in rows.column_names
    }
    return pa.record_batch({"bucket": bucket_ids[order[starts]], **columns})


def _find_duplicates_in_bucket(packets: pa.Table) -> pa.Table:
    rows = pa.table(
        {
            name: pc.list_flatten(packets[name])
            for name in packets.column_names
            if name != "bucket"
        }
    )
    return (
        rows
        if packets["bucket"][0].as_py() < 0
        else rows.filter(_occurs_at_least(rows[0].to_numpy(), 2))
    )


def _occurs_at_least(values: np.ndarray, min_count: int) -> np.ndarray:
    """Return a boolean mask of the values that occur at least `min_count` times."""
    sorted_values = np.sort(values)
    shifted = sorted_values[min_count - 1 :]
    return pc.is_in(
        values, pa.array(shifted[shifted == sorted_values[: len(shifted)]])
    ).to_numpy(zero_copy_only=False)
