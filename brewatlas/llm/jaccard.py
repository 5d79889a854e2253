"""Cluster near-duplicate documents with an exact, vertically partitioned Jaccard similarity join on word n-grams.

All n-grams are sorted into one global order, rarest first, which is split into fragments of equal weight (Rong et al.,
2017). Each document's set has one segment per fragment. The overlap of two sets is computed per fragment, in separate
rows and tasks, and then summed per pair.

Only candidate pairs that could change the connected components are verified. The filters have no false negatives:

- A document is pruned if too few of its n-grams occur elsewhere. Identical sets are deduplicated.
- Similar sets share an n-gram early in the global order, and their remaining lengths from that position bound their
  overlap (the prefix and positional filters of Xiao et al., 2008).
- Each set is first compared with one likely match. This connects a cluster of near-duplicates with about one pair per
  member, and pairs within a component are never enumerated.
- Across components, a parity bitmap gives a lower bound on the symmetric difference of two sets (Sandes, Teodoro and
  Melo, 2020).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from brewatlas.errors import InputError
from brewatlas.llm import arrays
from brewatlas.llm.arrays import Texts
from brewatlas.llm.documents import (
    DOC_KEY,
    join_by_doc_key,
    select_keyed_texts,
    restore_columns,
    alias_passthrough_columns,
    total_text_bytes,
)
from brewatlas.llm.recurring import find_duplicate_rows
from brewatlas.operators.graphs import connected_components
from brewatlas.workspace import CheckpointedFrame, save

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
FRAGMENTS = 8
TILE_SETS = 512
COMPARISONS_PER_POSTING = 64

_BYTES_PER_WORD = 6
_BITMAP_WORDS = 8
# An n-gram's rank packs its 6-bit frequency class above 57 bits of its hash.
_HASH_BITS = 57
_HISTOGRAM_SHIFT = 51


def find_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest document ID in each document's connected component.

    Each document is represented by the hashes of its distinct `shingle`-word n-grams, after ASCII lowercasing. A
    shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is at least `percent`%.

    Null texts and texts without words have no shingles and no links. Rows with the same ID belong to one component,
    which includes the links of all their texts. Rows with a null ID are not matched and get nulls in both columns.
    """
    if shingle < 1 or not 0 < percent <= 100:
        raise InputError(
            "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    aliased_docs = alias_passthrough_columns(docs)
    doc_shingles = save(
        _build_shingle_sets(select_keyed_texts(aliased_docs), shingle, percent)
    ).frame
    candidates = doc_shingles.filter("size(shingles) > 0")
    sets = save(
        candidates.groupBy("digest")
        .agg(expr("min(doc_id) AS first_id"), expr("any_value(shingles) AS shingles"))
        .withColumn("set_id", monotonically_increasing_id())
    ).frame
    exact_links = candidates.join(
        sets.select("digest", "first_id"), "digest"
    ).selectExpr("first_id AS a", "doc_id AS b")
    components = connected_components(
        _find_connecting_links(_apply_global_order(sets, percent)).union(
            exact_links.filter("a <> b")
        )
    )
    doc_components = (
        doc_shingles.groupBy(*DOC_KEY)
        .agg(expr("max(n_shingles) AS n_shingles"))
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    )
    return restore_columns(
        join_by_doc_key(aliased_docs, save(doc_components).frame),
        docs,
        n_shingles="nvl2(doc_id, nvl(n_shingles, 0L), NULL)",
        component_id="nvl(component, doc_id)",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Keep rows with the smallest ID in their component and rows with a null ID, leaving their columns unchanged."""
    return restore_columns(
        find_near_duplicates(alias_passthrough_columns(docs), shingle, percent).filter(
            "doc_id <=> component_id"
        ),
        docs,
    )


@dataclass(frozen=True)
class _OrderedSets:
    """Distinct shingle sets (set_id, first_id, size, ranks) and the pivots that split the global order into fragments.

    `ranks` omits n-grams that are unique to one set. They sort first in the global order and never add to an overlap.
    """

    frame: DataFrame
    pivots: list[int]
    percent: int

    def postings(self) -> DataFrame:
        """Return one posting per n-gram in each set's prefix.

        `largest` is an upper bound on the size of a matching set whose overlap starts at that n-gram.
        """
        prefix = f"slice(ranks, 1, int(size(ranks) - (size * {self.percent} + 99) div 100 + 1))"
        max_match_size = (
            f"(shared - place) * {100 + self.percent}L div {self.percent} - size"
        )
        return self.frame.selectExpr(
            "set_id",
            "first_id",
            "size",
            "size(ranks) AS shared",
            f"posexplode({prefix}) AS (place, rank)",
        ).selectExpr(
            "rank", "set_id", "first_id", "size", f"{max_match_size} AS largest"
        )

    def bitmaps(self, set_ids: DataFrame) -> DataFrame:
        """Return a parity bitmap for each set in `set_ids`. A bit is 1 if its hash bucket has an odd n-gram count."""
        word_exprs = (
            f"aggregate(ranks, 0L, (bits, rank) -> if(rank div 64 % {_BITMAP_WORDS} = {word}, "
            "bits ^ shiftleft(1L, int(rank % 64)), bits))"
            for word in range(_BITMAP_WORDS)
        )
        return self.frame.join(
            set_ids.select("set_id").distinct(), "set_id", "left_semi"
        ).selectExpr(
            "set_id",
            "size - size(ranks) AS unshared",
            f"array({', '.join(word_exprs)}) AS bitmap",
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs (set_a, set_b) and return the `first_id`s (a, b) of those that meet the threshold."""
        fragments = pairwise(self.pivots)
        filters = ", ".join(
            f"filter(ranks, rank -> rank >= {low}L AND rank <= {high - 1}L)"
            for low, high in fragments
        )

        def explode_segments(side: str) -> DataFrame:
            columns = (
                f"set_id AS set_{side}",
                f"first_id AS {side}",
                f"size AS size_{side}",
            )
            exploded = self.frame.selectExpr(
                *columns, f"posexplode(array({filters})) AS (fragment, segment_{side})"
            )
            return exploded.filter(f"size(segment_{side}) > 0")

        return (
            pairs.join(explode_segments("a"), "set_a")
            .join(explode_segments("b"), ["set_b", "fragment"])
            .groupBy("set_a", "set_b", "a", "b", "size_a", "size_b")
            .agg(expr("sum(size(array_intersect(segment_a, segment_b))) AS overlap"))
            .filter(f"100 * overlap >= {self.percent} * (size_a + size_b - overlap)")
            .select("a", "b")
        )


def _apply_global_order(sets: DataFrame, percent: int) -> _OrderedSets:
    set_shingles = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    frequency_class = "least(bigint(2 * log2(count)), 63)"
    rank = f"shiftleft({frequency_class}, {_HASH_BITS}) | shiftrightunsigned(shingle, {64 - _HASH_BITS})"
    counts = save(set_shingles.groupBy("shingle").count().filter("count > 1")).frame
    ordered = (
        set_shingles.join(counts, "shingle")
        .groupBy("set_id")
        .agg(expr(f"sort_array(collect_list({rank})) AS ranks"))
        .join(
            sets.selectExpr("set_id", "first_id", "bigint(size(shingles)) AS size"),
            "set_id",
        )
        .filter(f"100L * size(ranks) >= {percent} * size")
    )
    histogram = sorted(
        counts.groupBy(expr(f"shiftright({rank}, {_HISTOGRAM_SHIFT})"))
        .sum("count")
        .collect()
    )
    cumulative_weights = np.cumsum([0, *(weight for _, weight in histogram)])
    starts = arrays.find_run_starts(
        cumulative_weights[:-1] * FRAGMENTS // max(cumulative_weights[-1], 1)
    )[1:]
    pivots = [0, *(histogram[start][0] << _HISTOGRAM_SHIFT for start in starts), 2**63]
    return _OrderedSets(save(ordered).frame, pivots, percent)


def _find_connecting_links(sets: _OrderedSets) -> DataFrame:
    """Return a subset of the links that yields the same connected components as the full similarity graph."""
    unresolved = _find_unresolved_postings(
        sets.postings().withColumn("component", col("first_id")), "largest / size"
    )
    comparison_budget = COMPARISONS_PER_POSTING * unresolved.rows
    links = None
    comparisons = [unresolved.metrics["comparisons"]]
    for iteration in count(1):
        new_links = save(sets.links(_get_leader_pairs(unresolved.frame))).frame
        links = new_links if links is None else links.union(new_links)
        components = save(connected_components(links).toDF("first_id", "reached")).frame
        postings = unresolved.frame.join(components, "first_id", "left").selectExpr(
            "rank",
            "set_id",
            "first_id",
            "size",
            "largest",
            "nvl(reached, first_id) AS component",
        )
        unresolved = _find_unresolved_postings(
            save(postings).frame, f"xxhash64(first_id, {iteration})"
        )
        comparisons.append(unresolved.metrics["comparisons"])
        # Resample leaders until the remaining comparisons fit the budget or two iterations fail to halve them.
        if (
            comparisons[-1] <= comparison_budget
            or iteration > 2
            and 2 * comparisons[-1] > comparisons[-3]
        ):
            break
    return (
        links.union(sets.links(_get_remaining_pairs(unresolved.frame, sets)))
        if unresolved.rows
        else links
    )


def _find_unresolved_postings(
    postings: DataFrame, score_expr: str
) -> CheckpointedFrame:
    """Return the postings that could still link two components, joined with per-n-gram statistics.

    `leader` is the set with the highest `score_expr`, and `main` is the component with the most of the n-gram's `sets`.
    """
    # The smaller set of a matching pair always satisfies largest >= size.
    ngram_stats = (
        postings.groupBy("rank", "component")
        .agg(
            expr("count(1) AS sets"),
            expr("min(if(largest >= size, size, NULL)) AS smallest"),
            expr(
                f"max(struct({score_expr} AS merit, set_id, size, largest, component)) AS leader"
            ),
        )
        .groupBy("rank")
        .agg(
            expr("count(1) AS components"),
            expr("sum(sets) AS sets"),
            expr("max(struct(sets, component)).component AS main"),
            expr("min(smallest) AS smallest"),
            expr("max(leader) AS leader"),
        )
        .filter("components > 1 AND smallest IS NOT NULL")
    )
    unresolved = (
        postings.join(save(ngram_stats).frame, "rank")
        .filter("largest >= smallest")
        .drop("components", "smallest")
    )
    return save(
        unresolved,
        comparisons="coalesce(sum(if(component <> main, double(sets), 0)), 0)",
    )


def _get_leader_pairs(unresolved: DataFrame) -> DataFrame:
    """Pair each set with the highest-scoring leader from another component that passes the size bounds."""
    return (
        unresolved.filter(
            "component <> leader.component AND size <= leader.largest AND leader.size <= largest"
        )
        .groupBy("set_id")
        .agg(expr("max(leader).set_id AS partner"))
        .selectExpr(
            "least(set_id, partner) AS set_a", "greatest(set_id, partner) AS set_b"
        )
        .distinct()
    )


def _get_remaining_pairs(unresolved: DataFrame, sets: _OrderedSets) -> DataFrame:
    """Return all cross-component pairs that pass the filters. Frequent n-grams are tiled to limit join skew."""
    postings = save(
        unresolved.drop("leader").join(sets.bitmaps(unresolved), "set_id")
    ).frame
    num_tiles = f"(sets div {TILE_SETS} + 1)"
    replicated = postings.filter("component <> main").selectExpr(
        "*", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    tiled = postings.selectExpr(
        "rank", f"pmod(xxhash64(set_id), {num_tiles}) AS tile", "struct(*) AS other"
    )
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{word}] ^ other.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return (
        replicated.join(tiled, ["rank", "tile"])
        .filter("(other.component = main OR other.component < component)")
        .filter("size <= other.largest AND other.size <= largest")
        .filter(
            f"(unshared + other.unshared + {hamming_distance}) * {100 + sets.percent}"
            f" <= (size + other.size) * {100 - sets.percent}"
        )
        .selectExpr(
            "least(set_id, other.set_id) AS set_a",
            "greatest(set_id, other.set_id) AS set_b",
        )
        .distinct()
    )


def _build_shingle_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Return each document's key, `n_shingles`, `shingles` and their digest.

    `shingles` is empty if too few of them occur elsewhere for the document to meet the similarity threshold.
    """
    duplicate_shingles = find_duplicate_rows(
        docs,
        partial(_extract_postings, shingle=shingle),
        "shingle int, doc_id bigint",
        total_text_bytes(docs) // _BYTES_PER_WORD,
    )
    counts = save(
        duplicate_shingles.groupBy("doc_id").agg(expr("count(1) AS n_recurring"))
    ).frame

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes = _hash_column_shingles(batch["text"], shingle)
            is_candidate = (
                100 * batch["n_recurring"].fill_null(0).to_numpy() >= percent * sizes
            )
            shingles = arrays.to_list_array(
                sizes * is_candidate,
                hashes[np.repeat(is_candidate, sizes)].view(np.int64),
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOC_KEY},
                    "n_shingles": sizes,
                    "shingles": shingles,
                }
            )

    return (
        docs.join(counts, "doc_id", "left")
        .mapInArrow(
            build_set_batches,
            "doc_id bigint, text_tag int, n_shingles bigint, shingles array<bigint>",
        )
        .selectExpr(
            "*",
            "struct(xxhash64(1, shingles) AS high, xxhash64(2, shingles) AS low) AS digest",
        )
    )


def _extract_postings(
    batch: pa.RecordBatch, shingle: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    sizes, hashes = _hash_column_shingles(batch["text"], shingle)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
    return hashes, pa.record_batch(
        {"shingle": hashes.astype(np.int32), "doc_id": doc_ids}
    )


def _hash_column_shingles(column: pa.Array, shingle: int) -> tuple[np.ndarray, ...]:
    return tuple(
        map(
            np.concatenate,
            zip(
                *(_hash_shingles(texts, shingle) for _, texts in arrays.slices(column))
            ),
        )
    )


def _hash_shingles(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and a flat array of the sets' hashes, sorted within each set."""
    words = texts.lower().words()
    word_hashes = words.fingerprints()
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - shingle + 1, lengths > 0)
    text_idx = arrays.owners(counts)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    hashes = arrays.ngram_fingerprints(np.pad(word_hashes, (0, shingle)), shingle)[
        starts
    ]
    short_idx = np.flatnonzero(lengths[text_idx] < shingle)
    hashes[short_idx] = arrays.fingerprints(
        word_hashes.tobytes(), 8 * starts[short_idx], 8 * lengths[text_idx[short_idx]]
    )
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(hashes, text_idx)
    return (
        np.bincount(text_idx[distinct_mask], minlength=len(texts)),
        hashes[distinct_mask],
    )
