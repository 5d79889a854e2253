"""Shuffling a corpus into shards for training, by a two-pass external shuffle. Built-in functions only.

The first pass scatters the rows by a seeded hash into buckets that fit in memory. The second gives each bucket a
Fisher-Yates shuffle. Laid end to end, the buckets are a uniformly random order, and the shards are equal cuts of it, so
a bucket is written by the task that shuffled it. The hash covers id and text, so the copies of a text spread evenly.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.errors import InputError
from brewatlas.functions.evaluation import let
from brewatlas.llm.documents import restore_columns, alias_passthrough_columns
from brewatlas.workspace import row_size_expr, save

BUCKET_BYTES = 4 * 2**20
BUCKETS_PER_BLOCK = 2**14


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `shard` (an int from 0) and `slot`, the row's place in its shard from 0 and without gaps.

    The shards' row counts differ by at most one. The order depends on the rows and the arguments, and not on how the
    input is partitioned. Rows with nulls and repeated rows get slots like any other; rows that are equal in id and text
    may swap theirs from run to run.
    """
    if shards < 1:
        raise InputError("there must be at least one shard")
    rows = alias_passthrough_columns(docs)
    total, size = rows.selectExpr(
        "count(1)", f"coalesce(sum({row_size_expr(rows)}), 0)"
    ).first()
    buckets = max(1, ceil(size / bucket_bytes))
    scattered = rows.selectExpr(
        f"struct(xxhash64({seed}L, doc_id, text) AS lot, *) AS record"
    ).selectExpr(f"pmod(record.lot, {buckets}L) AS bucket", "record")
    # Records arrive in any order, so they are sorted before they are shuffled.
    by_lot = (
        "(a, b) -> CASE WHEN a.lot < b.lot THEN -1 WHEN a.lot > b.lot THEN 1 ELSE 0 END"
    )
    places = fisher_yates("size(records)", f"xxhash64({seed}L, bucket, step)")
    placed = (
        scattered.repartition("bucket")
        .groupBy("bucket")
        .agg(expr("collect_list(record) AS records"))
        .join(save(_compute_bucket_offsets(scattered, buckets)).for_join(), "bucket")
        .selectExpr(
            "rows_before",
            f"inline(arrays_zip(array_sort(records, {by_lot}), {places})) AS (record, place)",
        )
        .selectExpr("record.*", "rows_before + place AS position")
        .selectExpr("*", f"position * {shards} div {max(total, 1)}L AS shard")
    )
    return restore_columns(
        placed,
        docs,
        shard="int(shard)",
        slot=f"position - (shard * {total}L + {shards - 1}) div {shards}",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Store the shuffled rows as Parquet in a new folder, under `shard=N`, and return them as stored.

    Each file is sorted by slot. A shard without rows has no folder.
    """
    shuffled = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(size: str, random: str) -> str:
    """SQL for the place of each of `size` items, at least one, after a Fisher-Yates shuffle.

    Step i swaps place i with a place j <= i, drawn from `random`, a hash in terms of `step`. Arrays can't be changed in
    place, so the items are followed through the swaps instead. Item i lands on the place that step i drew. It stays
    until the next step that draws that place, which moves it to its own, where the same can happen again. Sorting the
    draws finds each next step, and pointer doubling the end of each chain, in n log n operations all told.
    """
    # Event n + j stands for place j just after step j, and sorts before the later draws of that place.
    return let(
        "transform(draws, (drawn, step) -> nvl2(successors[step], final_places[successors[step]], drawn))",
        n=size,
        draws=f"transform(sequence(0, n - 1), step -> int(pmod({random}, step + 1)))",
        events="""sort_array(flatten(transform(draws, (drawn, step) -> array(
                      named_struct('place', drawn, 'time', step, 'event', step),
                      named_struct('place', step, 'time', step, 'event', n + step)))))""",
        successors="""sort_array(transform(events, (it, i) -> named_struct(
                          'event', it.event,
                          'next', if(get(events, i + 1).place = it.place, get(events, i + 1).time, NULL)))).next""",
        final_places="""aggregate(sequence(0, int(log2(n))),
                                  transform(draws, (drawn, place) -> nvl(successors[n + place], place)),
                                  (moves, doubling) -> transform(moves, place -> moves[place]))""",
    )


def _compute_bucket_offsets(scattered: DataFrame, buckets: int) -> DataFrame:
    """The number of rows in all earlier buckets. Only one total per block of buckets is collected."""
    counts = save(
        scattered.groupBy("bucket")
        .count()
        .selectExpr("*", f"bucket div {BUCKETS_PER_BLOCK} AS block")
    ).frame
    totals = dict(counts.groupBy("block").sum("count").collect())
    before = accumulate(
        (totals.get(block, 0) for block in range(buckets // BUCKETS_PER_BLOCK)),
        initial=0,
    )
    in_block = "sum(count) OVER (PARTITION BY block ORDER BY bucket) - count"
    in_earlier_blocks = f"array({', '.join(f'{rows}L' for rows in before)})[block]"
    return counts.selectExpr(
        "bucket", f"{in_earlier_blocks} + {in_block} AS rows_before"
    )
