"""Find repeated byte strings using the longest common prefix (LCP) interval trees of enhanced suffix arrays.

The corpus suffix array is built in independent partitions, one per seed (see `segments`): suffixes that share their
first `min_bytes` bytes always fall into the same partition. A stack-based scan traverses each partition's LCP interval
tree bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004). Every interval is right-maximal. If its suffixes are not all
preceded by the same byte, it is also left-maximal and lists all occurrences of a maximal repeat.

Suffixes are truncated at the end of their segment, which bounds the tree depth. Longer repeats are reported as a chain
of overlapping ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewatlas.errors import InputError
from brewatlas.functions.evaluation import once
from brewatlas.llm import arrays
from brewatlas.llm.arrays import Texts
from brewatlas.llm.documents import (
    DOC_KEY,
    with_merged_spans,
    select_keyed_texts,
    text_outside_spans,
    restore_columns,
    alias_passthrough_columns,
)
from brewatlas.llm.segments import (
    PERIODIC_WINDOWS,
    SegmentBatch,
    SharedSegments,
    find_shared_segments,
    winnow,
)
from brewatlas.workspace import save

MIN_BYTES = 100
STRETCH_BYTES = 2**18
MEMBERS_PER_BATCH = 2**16

_MEMBER_SCHEMA = (
    "seed bigint, variant bigint, doc_id bigint, text_tag int, start int, offset bigint, length bigint, "
    "first_doc_id bigint, first_start bigint, n_occurrences bigint, is_first boolean"
)
_STEP = 7
_HIGH_BYTES = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(_STEP + 1)], dtype=np.uint64
)
_BYTE_VALUES = np.array([256**exponent for exponent in range(8)], dtype=np.uint64)


def find_repeat_groups(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return one row per occurrence (doc_id, start) of each maximal repeat of at least `min_bytes` UTF-8 bytes.

    A group is keyed by its earliest occurrence and its length (`first_doc_id`, `first_start`, `length`) and has
    `n_occurrences` rows. Rows with a null id or text are ignored; duplicate rows count as multiple occurrences at the
    same position.
    """
    segments, members = _find_variant_groups(
        alias_passthrough_columns(docs), min_bytes, periodic_windows=1
    )
    group_columns = ["first_doc_id", "first_start", "length", "n_occurrences"]
    members = save(members.select("seed", "variant", "offset", *group_columns)).frame
    return segments.sites.join(members, ["seed", "variant"]).selectExpr(
        *group_columns, "doc_id", "start + offset AS start"
    )


def remove_later_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove all but the first occurrence, by document id and offset, of every sequence of `min_bytes` UTF-8 bytes.

    Adds `kept` (the remaining bytes), `n_bytes` (before removal), `n_removed` and `spans`, the maximal removed runs as
    half-open byte ranges. `text` is replaced by the remaining text, dropping any partially removed characters.

    Null, empty and shorter texts are unchanged. Rows with a null id are excluded from matching. Duplicate rows tie, so
    they all get the same result. Different texts with the same id are ordered by their hashes.
    """
    rows = alias_passthrough_columns(docs)
    segments, members = _find_variant_groups(rows, min_bytes, PERIODIC_WINDOWS)
    later_occurrences = (
        members.filter("NOT is_first")
        .selectExpr(*DOC_KEY, "start + offset AS start", "length")
        .union(segments.later)
    )
    rows_with_spans = with_merged_spans(
        rows,
        later_occurrences.selectExpr(
            *DOC_KEY, "int(start) AS start", "int(start + length) AS stop"
        ),
    )
    valid_utf8_expr = r"array_join(transform(stretches, it -> btrim(make_valid_utf8(it), '\uFFFD')), '')"
    return restore_columns(
        rows_with_spans.selectExpr(
            "*", once(stretches=text_outside_spans("text", "spans"))
        ),
        docs,
        text=f"if(size(spans) = 0, text, {valid_utf8_expr})",
        kept="binary(array_join(stretches, ''))",
        n_bytes="bigint(nvl(octet_length(text), 0))",
        n_removed="aggregate(spans, 0L, (total, it) -> total + it.stop - it.start)",
        spans="spans",
    )


def build_enhanced_suffix_array(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each run of equal `parts`, and return the suffix array and the LCP array.

    Each pass splits the groups that are still tied by their next seven bytes, and records the LCP at each split.
    """
    uint64_view = arrays.sliding_int_view(data, ">u8")
    suffix_array = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied = suffix_array.copy()
    is_group_start = arrays.run_start_mask(parts)
    depth = 0
    while tied.size:
        suffixes = suffix_array[tied]
        key_lengths = np.minimum(lengths[suffixes] - depth, _STEP)
        keys = uint64_view[starts[suffixes] + depth] & _HIGH_BYTES[
            key_lengths
        ] | key_lengths.astype(np.uint64)
        group_ids = np.cumsum(is_group_start)
        unsorted = np.flatnonzero(
            np.isin(
                group_ids,
                group_ids[1:][~is_group_start[1:] & (keys[1:] < keys[:-1])],
                kind="table",
            )
        )
        reordered = unsorted[np.lexsort((keys[unsorted], group_ids[unsorted]))]
        suffix_array[tied[unsorted]], keys[unsorted], key_lengths[unsorted] = (
            suffixes[reordered],
            keys[reordered],
            key_lengths[reordered],
        )

        splits = 1 + np.flatnonzero(
            ~is_group_start[1:] & ((keys[1:] != keys[:-1]) | (key_lengths[1:] < _STEP))
        )
        equal_bytes = 8 - np.searchsorted(
            _BYTE_VALUES, keys[splits] ^ keys[splits - 1], "right"
        )
        lcp[tied[splits]] = depth + np.minimum(
            equal_bytes, np.minimum(key_lengths[splits], key_lengths[splits - 1])
        )
        is_group_start[splits] = True
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        is_group_start = is_group_start[still_tied]
        depth = depth + _STEP
    return suffix_array, lcp


def find_maximal_intervals(
    lcp: np.ndarray, preceding_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return (first rank, suffix count, prefix length) for each LCP interval whose `preceding_bytes` are not all equal."""
    run_ids = np.cumsum(arrays.run_start_mask(preceding_bytes))
    # Skip subtrees whose suffixes are all preceded by the same byte, since they contain no maximal repeat.
    roots = np.flatnonzero(lcp < min_length)
    sizes = np.diff(roots, append=len(lcp))
    is_left_diverse = np.repeat(run_ids[roots + sizes - 1] > run_ids[roots], sizes)
    depths = np.append(np.where(is_left_diverse & (lcp >= min_length), lcp, 0), 0)
    change_ranks = arrays.find_run_starts(depths)
    intervals = np.fromiter(
        _iter_lcp_intervals(change_ranks.tolist(), depths[change_ranks].tolist()),
        np.dtype((np.int64, 3)),
    )
    first_rank, count, _ = intervals.T
    return intervals[run_ids[first_rank + count - 1] > run_ids[first_rank]]


def _iter_lcp_intervals(
    ranks: list[int], depths: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, given the ranks at which the LCP value changes."""
    stack = [(0, 0)]
    for rank, depth in zip(ranks, depths):
        first_rank = rank - 1
        while stack[-1][1] > depth:
            first_rank, length = stack.pop()
            yield first_rank, rank - first_rank, length
        if stack[-1][1] < depth:
            stack.append((first_rank, depth))


def _find_variant_groups(
    rows: DataFrame, min_bytes: int, periodic_windows: int
) -> tuple[SharedSegments, DataFrame]:
    if min_bytes < 1:
        raise InputError("a repeat must have at least one byte")
    segmenter = partial(
        _segment_texts, window=min_bytes, periodic_windows=periodic_windows
    )
    segments = find_shared_segments(
        select_keyed_texts(rows), segmenter, min(-(-min_bytes // 3), 32), min_bytes
    )
    return segments, segments.compare(
        partial(_find_group_members, window=min_bytes), _MEMBER_SCHEMA
    )


def _segment_texts(
    texts: Texts, gram: int, window: int, periodic_windows: int
) -> SegmentBatch:
    """Segment a slice of texts. Only its last text can be long, so that text is hashed in chunks to bound memory use.

    A chunk may end partway through its last segment, so that segment is deferred to the next chunk.
    """
    parts, chunk_start = [], 0
    for chunk_end in [
        *range(texts.bounds[-2] + STRETCH_BYTES, len(texts.data), STRETCH_BYTES),
        None,
    ]:
        chunk = texts.data[chunk_start:chunk_end]
        ngram_hashes = arrays.byte_ngram_fingerprints(chunk, gram)
        bounds = (texts.bounds - chunk_start).clip(0, len(chunk))
        text_idx, start, length, seed = winnow(
            ngram_hashes, bounds, gram, window, periodic_windows
        )
        columns = (
            text_idx,
            chunk_start + start,
            length,
            seed,
            arrays.fingerprints(chunk, start, length),
        )
        parts.append([column[: -1 if chunk_end else None] for column in columns])
        chunk_start += start.max(initial=0)
    return SegmentBatch(*map(np.concatenate, zip(*parts)))


def _find_group_members(block: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the maximal repeats of a block, with one row per occurrence within a variant."""
    texts = Texts.of(block["content"])
    variant_idx, starts = arrays.find_window_starts(texts.bounds, window)
    offsets = starts - texts.bounds[variant_idx]
    lengths = texts.bounds[variant_idx + 1] - starts
    seeds, doc_ids, segment_starts, copies = (
        block[name].to_numpy() for name in ("seed", "doc_id", "start", "copies")
    )
    suffix_array, lcp = build_enhanced_suffix_array(
        texts.data, starts, lengths, seeds[variant_idx]
    )
    preceding_bytes = np.where(
        offsets > 0, np.frombuffer(texts.data, np.uint8)[starts - 1], -1 - variant_idx
    )[suffix_array]

    # Variants are deduplicated, so an interval formed only by the copies of one variant appears as a leaf.
    leaves = np.flatnonzero(preceding_bytes < 0)
    max_lcp = np.maximum(lcp[leaves], np.append(lcp, 0)[leaves + 1])
    leaves = leaves[
        (copies[variant_idx[suffix_array[leaves]]] > 1)
        & (max_lcp < lengths[suffix_array[leaves]])
    ]
    leaf_intervals = np.stack(
        [leaves, np.ones_like(leaves), lengths[suffix_array[leaves]]], axis=1
    )
    groups = np.concatenate(
        [find_maximal_intervals(lcp, preceding_bytes, window), leaf_intervals]
    )

    for group_batch in arrays.batch_by_size(groups[:, 1], MEMBERS_PER_BATCH):
        first_rank, count, length = groups[group_batch].T
        members, group_ids, group_starts = (
            suffix_array[arrays.concat_ranges(first_rank, count)],
            arrays.owners(count),
            np.cumsum(count) - count,
        )
        # Each seed's variants are sorted by position, so the lowest suffix index is the earliest occurrence.
        earliest = np.minimum.reduceat(members, group_starts)[group_ids]
        yield pa.record_batch(
            {
                **{
                    name: block[name].take(variant_idx[members])
                    for name in ("seed", "variant", *DOC_KEY, "start")
                },
                "offset": offsets[members],
                "length": length[group_ids],
                "first_doc_id": doc_ids[variant_idx[earliest]],
                "first_start": segment_starts[variant_idx[earliest]]
                + offsets[earliest],
                "n_occurrences": np.add.reduceat(
                    copies[variant_idx[members]], group_starts
                )[group_ids],
                "is_first": members == earliest,
            }
        )
