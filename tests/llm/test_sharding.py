import zlib
from collections import Counter

from brewatlas.llm.queries import NUM_SHARDS, shard_manifest
from brewatlas.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import DOC_SCHEMA
from tests.support import frame, sort_rows, collect_rows


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_manifest_lists_every_document_once(spark, corpus_dir, documents):
    manifest = collect_rows(shard_manifest(spark, corpus_dir))
    encoded = {doc_id: (text or "").encode() for doc_id, text in documents.items()}
    expected = sorted(
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in encoded.items()
    )
    assert [row[:4] for row in manifest] == expected
    assert_balanced_and_contiguous([row[4:6] for row in manifest], NUM_SHARDS)


def test_fisher_yates_expression_matches_in_place_shuffle(spark):
    swap_indices_expr = "transform(sequence(0, int(id) - 1), step -> pmod(xxhash64(id, step), step + 1))"
    for swap_indices, positions in (
        spark.range(1, 200)
        .selectExpr(swap_indices_expr, fisher_yates("int(id)", "xxhash64(id, step)"))
        .collect()
    ):
        items = list(range(len(swap_indices)))
        for step, swap_index in enumerate(swap_indices):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[position] for position in positions] == sorted(items)


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = spark.range(24_000).selectExpr(
        f"{fisher_yates('4', 'xxhash64(id, step)')} AS places"
    )
    counts = [count for _, count in permutations_df.groupBy("places").count().collect()]
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1120


def test_shuffle_order_depends_on_seed_not_partitioning(spark, tiny_limits):
    docs_df = spark.range(1003).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    baseline, repartitioned, reseeded = (
        collect_rows(
            shuffle_into_shards(
                docs_df.repartition(num_partitions), 7, seed, bucket_bytes=2000
            ).drop("text")
        )
        for num_partitions, seed in ((1, 1), (5, 1), (1, 2))
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_and_contiguous([row[1:] for row in baseline], 7)
    assert len({shard for _, shard, _ in baseline[:50]}) == 7


def test_write_shards_preserves_nulls_and_duplicate_rows(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, None), (2, ""), (None, "b")]
    shards_df = write_shards(frame(spark, rows, DOC_SCHEMA), f"{tmp_path}/out", 8)
    written_rows = collect_rows(shards_df.select("doc_id", "text", "shard", "slot"))
    assert [row[:2] for row in written_rows] == sort_rows(rows)
    assert_balanced_and_contiguous([row[2:] for row in written_rows], 8)
