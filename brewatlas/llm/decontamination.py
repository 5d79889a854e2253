"""Find benchmark passages in training documents, and remove either the passages or the documents.

The benchmark's n-grams are broadcast as a set of hashes, together with its words. Each task hashes every window of its
documents and verifies the few candidate matches word by word. The corpus is not shuffled. A benchmark that is too large
for one broadcast is split into chunks of bounded size, each of which costs one more scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, sha2

from brewatlas.errors import InputError
from brewatlas.llm import arrays
from brewatlas.llm.arrays import ALPHANUMERIC, Texts, Words
from brewatlas.llm.documents import (
    SPANS_TYPE,
    text_outside_spans,
    restore_columns,
    alias_passthrough_columns,
)
from brewatlas.workspace import save

NGRAM_WORDS = 13
CONTAMINATED_PERCENT = 5
PART_BYTES = 8 * 2**20

_BYTES_PER_ITEM = 16
_FILTER_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Flag the words of each document that are part of an n-gram shared with a benchmark item (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An item shorter
    than `ngram_size` words is a single n-gram. Adds `n_words`, `n_hit`, `spans` (runs of matched words, as half-open
    UTF-8 byte ranges), `item_ids` (sorted) and `contaminated` (at least one word and at least `percent` percent of all
    words match).

    Each row is evaluated on its own text, so document ids and duplicate rows have no effect. A null or empty text is
    clean. Items without words match nothing, items that share an id count as one, and an item with a null id can match
    but is not listed.
    """
    if ngram_size < 1:
        raise InputError("an n-gram must have at least one word")
    rows = alias_passthrough_columns(docs).withColumn(
        "earlier",
        expr(f"CAST(NULL AS struct<spans {SPANS_TYPE}, item_ids array<bigint>>)"),
    )
    chunk_hits = []
    for chunk, next_chunk in pairwise(
        chain(_split_benchmark(benchmark, ngram_size), [None])
    ):
        if next_chunk is not None:
            hits = rows.select(
                sha2("text", 256).alias("digest"),
                _scan_for_matches(rows, chunk).alias("scan"),
            )
            chunk_hits.append(
                save(
                    hits.filter("scan.n_hit > 0").select(
                        "digest", "scan.spans", "scan.item_ids"
                    )
                ).frame
            )
    if chunk_hits:
        merge_sql = "struct(flatten(collect_set(spans)) AS spans, flatten(collect_set(item_ids)) AS item_ids) AS earlier"
        prior_hits = save(
            reduce(DataFrame.union, chunk_hits).groupBy("digest").agg(expr(merge_sql))
        )
        rows = (
            rows.drop("earlier")
            .withColumn("digest", sha2("text", 256))
            .join(prior_hits.for_join(), "digest", "left")
        )
    return restore_columns(
        rows.withColumn("scan", _scan_for_matches(rows, chunk)),
        docs,
        n_words="scan.n_words",
        n_hit="scan.n_hit",
        spans="scan.spans",
        item_ids="sort_array(array_compact(array_union(scan.item_ids, nvl(earlier.item_ids, array()))))",
        contaminated=f"scan.n_hit > 0 AND 100 * scan.n_hit >= {percent} * scan.n_words",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, and return the rest unchanged."""
    return restore_columns(
        find_contamination(
            alias_passthrough_columns(docs), benchmark, ngram_size, percent
        ).filter("NOT contaminated"),
        docs,
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_WORDS
) -> DataFrame:
    """Return all rows, with the spans that `find_contamination` reports removed from `text`."""
    flagged = find_contamination(alias_passthrough_columns(docs), benchmark, ngram_size)
    return restore_columns(
        flagged,
        docs,
        text=f"if(n_hit = 0, text, array_join({text_outside_spans('text', 'spans')}, ''))",
    )


@dataclass(frozen=True)
class _NgramSet:
    """The distinct n-grams of benchmark items, sorted by hash. N-gram i is words[firsts[i]:firsts[i] + lengths[i]]."""

    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray
    words: pa.Array
    distinct_lengths: list[int]
    has_prefix: np.ndarray

    @classmethod
    def of(
        cls, item_ids: list[int | None], texts: list[bytes], ngram_size: int
    ) -> "_NgramSet":
        words = _tokenize(Texts.of(pa.array(texts, pa.binary())))
        word_hashes = words.fingerprints()
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
        item_idx = arrays.owners(ngram_counts)
        ngram_starts = arrays.concat_ranges(words.bounds[:-1], ngram_counts)
        lengths = np.minimum(word_counts, ngram_size)[item_idx]
        distinct_lengths = np.unique(lengths).tolist()
        # A secondary hash distinguishes n-grams that collide on the first one.
        hashes, secondary_hashes = np.zeros((2, len(ngram_starts)), np.uint64)
        for length in distinct_lengths:
            mask = lengths == length
            hashes[mask] = arrays.ngram_fingerprints(word_hashes, length)[
                ngram_starts[mask]
            ]
            secondary_hashes[mask] = arrays.ngram_fingerprints(
                arrays.mix64(word_hashes), length
            )[ngram_starts[mask]]
        order = np.lexsort((secondary_hashes, hashes))
        run_starts = arrays.find_run_starts(hashes[order], secondary_hashes[order])
        items = arrays.to_list_array(
            np.diff(run_starts, append=len(order)),
            pa.array(item_ids, pa.int64()).take(item_idx[order]),
        )
        has_prefix = np.zeros(2**_FILTER_BITS, bool)
        has_prefix[_hash_prefix(hashes)] = True
        unique_idx = order[run_starts]
        ngram_starts = ngram_starts[unique_idx].astype(np.int32)
        lengths = lengths[unique_idx].astype(np.int32)
        return cls(
            hashes[unique_idx],
            ngram_starts,
            lengths,
            items,
            words.spelled(),
            distinct_lengths,
            has_prefix,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and n-gram index of each match in `words`."""
        word_hashes = words.fingerprints()
        matches = [np.zeros((3, 0), np.int64)]
        for length in self.distinct_lengths:
            hashes = arrays.ngram_fingerprints(word_hashes, length)
            positions = np.flatnonzero(self.has_prefix[_hash_prefix(hashes)])
            low, high = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            positions, ngram_idx = np.repeat(
                positions, high - low
            ), arrays.concat_ranges(low, high - low)
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            is_valid = (positions + length <= words.bounds[text_idx + 1]) & (
                self.lengths[ngram_idx] == length
            )
            candidates = np.stack([text_idx, positions, ngram_idx])[:, is_valid]
            offsets = np.arange(length)
            expected_words = self.words.take(
                (self.firsts[candidates[2], None] + offsets).ravel()
            )
            is_equal = pc.equal(
                words.spelled((candidates[1, :, None] + offsets).ravel()),
                expected_words,
            )
            matches.append(
                candidates[
                    :,
                    is_equal.to_numpy(zero_copy_only=False)
                    .reshape(-1, length)
                    .all(axis=1),
                ]
            )
        return tuple(np.concatenate(matches, axis=1))


def _hash_prefix(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _tokenize(texts: Texts) -> Words:
    return texts.lower().words(ALPHANUMERIC)


def _split_benchmark(benchmark: DataFrame, ngram_size: int) -> Iterator[_NgramSet]:
    """Yield the benchmark as one or more n-gram sets, each built from at most PART_BYTES of text or a single item."""
    item_ids, texts, size = [], [], 0
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "bigint(item_id)", "binary(text)"
    )
    for item_id, text in items.toLocalIterator():
        if texts and size + len(text) > PART_BYTES:
            yield _NgramSet.of(item_ids, texts, ngram_size)
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        size += len(text) + _BYTES_PER_ITEM
    yield _NgramSet.of(item_ids, texts, ngram_size)


def _scan_for_matches(rows: DataFrame, ngram_set: _NgramSet) -> Column:
    """Return a column of each text's matches against one n-gram set, merged with the spans in `earlier`."""
    broadcast_ngrams = rows.sparkSession.sparkContext.broadcast(ngram_set)

    @arrow_udf(
        f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<bigint>"
    )
    def scan(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _match_ngrams(batch, prior_spans[row_slice], broadcast_ngrams.value)
                for row_slice, batch in arrays.slices(texts)
            ]
        )

    # Marking the UDF nondeterministic stops the optimizer from evaluating it again in a filter on its result.
    return scan.asNondeterministic()("text", "earlier.spans")


def _match_ngrams(
    texts: Texts, prior_spans: pa.ListArray, ngram_set: _NgramSet
) -> pa.StructArray:
    words = _tokenize(texts)
    text_idx, match_starts, ngram_idx = ngram_set.occurrences(words)
    text_offsets = np.repeat(
        texts.bounds[:-1], pc.list_value_length(prior_spans).fill_null(0).to_numpy()
    )
    prior_ranges = [
        np.searchsorted(words.starts, text_offsets + endpoints.to_numpy())
        for endpoints in prior_spans.flatten().flatten()
    ]
    hit_mask = arrays.coverage_mask(
        len(words.starts),
        *np.hstack(
            [prior_ranges, [match_starts, match_starts + ngram_set.lengths[ngram_idx]]]
        ),
    )

    span_text_idx, start, stop = words.spans(hit_mask)
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), stop.astype(np.int32)], ["start", "stop"]
    )
    text_idx, ngram_idx = np.divmod(np.unique(text_idx << 32 | ngram_idx), 2**32)
    items = ngram_set.items.take(ngram_idx)
    item_counts = np.bincount(
        np.repeat(text_idx, pc.list_value_length(items).to_numpy()),
        minlength=len(texts),
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": np.diff(arrays.lengths_to_offsets(hit_mask)[words.bounds]),
        "spans": arrays.to_list_array(
            np.bincount(span_text_idx, minlength=len(texts)), spans
        ),
        "item_ids": arrays.to_list_array(item_counts, items.flatten()),
    }
    return pa.record_batch(columns).to_struct_array()
