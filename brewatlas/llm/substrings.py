"""Remove repeated word sequences using seed-and-extend matching.

Document segments are grouped by winnowed anchors (see `segments`). Matches are extended from each anchor word by word
in both directions. All occurrences of an anchor are extended as one group, which splits where their words differ, so
the cost scales with the number of occurrences rather than the number of pairs. Matches that reach the threshold are
merged into maximal repeats.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewatlas.errors import InputError
from brewatlas.functions.evaluation import let, once
from brewatlas.llm.arrays import (
    Texts,
    coverage_mask,
    fingerprints,
    ngram_fingerprints,
    find_run_starts,
    find_window_starts,
)
from brewatlas.llm.documents import (
    DOC_KEY,
    with_merged_spans,
    select_keyed_texts,
    text_outside_spans,
    restore_columns,
    alias_passthrough_columns,
    split_on_whitespace,
)
from brewatlas.llm.segments import SegmentBatch, find_shared_segments, winnow

MIN_WORDS = 35


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove all occurrences, including the first, of every `min_words`-word sequence that appears more than once.

    Words are compared exactly, ignoring the whitespace between them. Occurrences may be in the same document and may
    overlap. `text` is replaced by the remaining text, with its formatting preserved. Adds `n_words` (before removal),
    `n_removed` and `spans`, the maximal repeats as half-open ranges of the original UTF-8 bytes.

    Null, empty and shorter texts are unchanged. Rows with a null id are excluded from matching. Duplicate rows count as
    copies of each other, and rows that share only an id are treated as separate documents.
    """
    if min_words < 1:
        raise InputError("a repeat must have at least one word")
    rows = alias_passthrough_columns(docs)
    # A third of the threshold is long enough to make chance matches rare, and yields about one anchor per 12 words.
    anchor_length = -(-min_words // 3)
    segments = find_shared_segments(
        select_keyed_texts(rows),
        partial(_segment_texts, window=min_words),
        anchor_length,
        min_words,
    )
    matches = segments.compare(
        partial(_extend_matches, anchor=anchor_length, window=min_words),
        "doc_id bigint, text_tag int, start bigint, stop bigint",
    )
    spans = matches.union(
        segments.later.selectExpr(*DOC_KEY, "start", "start + length")
    )
    removed_text_expr = let(
        "array_join(transform(spans, it -> string(substring(bytes, it.start + 1, it.stop - it.start))), ' ')",
        bytes="binary(text)",
    )
    remaining_text_expr = (
        f"nvl2(text, array_join({text_outside_spans('text', 'spans')}, ''), NULL)"
    )
    return restore_columns(
        with_merged_spans(rows, spans).selectExpr("*", once(kept=remaining_text_expr)),
        docs,
        text="kept",
        n_words=f"bigint(size({split_on_whitespace('text')}))",
        n_removed=f"bigint(size({split_on_whitespace(removed_text_expr)}))",
        spans="spans",
    )


def _segment_texts(texts: Texts, gram: int, window: int) -> SegmentBatch:
    words = texts.words()
    hashes = words.fingerprints()
    text_idx, first_word, word_count, seed = winnow(
        ngram_fingerprints(hashes, gram), words.bounds, gram, window
    )
    start = words.starts[first_word]
    end = words.ends[first_word + word_count - 1]
    return SegmentBatch(
        text_idx,
        start,
        end - start,
        seed,
        fingerprints(hashes.tobytes(), 8 * first_word, 8 * word_count),
    )


def _extend_matches(
    block: pa.RecordBatch, anchor: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a block's variants that are covered by matches of at least `window` words."""
    words = Texts.of(block["content"]).words()
    word_ids = words.spelled().dictionary_encode().indices.to_numpy()
    variant_idx, positions = find_window_starts(words.bounds, anchor)
    ngram_hashes = ngram_fingerprints(words.fingerprints(), anchor)[positions]
    is_anchor = (
        ngram_hashes
        == np.minimum.reduceat(ngram_hashes, find_run_starts(variant_idx))[variant_idx]
    )
    variant_idx, positions = variant_idx[is_anchor], positions[is_anchor]

    def extend_groups(group_ids: np.ndarray, offset: int) -> np.ndarray:
        return _refine_groups(group_ids, word_ids.take(positions + offset, mode="clip"))

    # Element n groups anchors by the n preceding words (left) or by the n words starting at the anchor (right).
    initial_groups = np.zeros(len(positions), np.int64)
    left_groups = accumulate(
        range(-1, anchor - window - 1, -1), extend_groups, initial=initial_groups
    )
    right_groups = list(
        accumulate(range(window), extend_groups, initial=initial_groups)
    )

    copies = block["copies"].to_numpy()[variant_idx]
    match_starts = []
    for left_length, left_ids in enumerate(left_groups):
        first_word = positions - left_length
        in_bounds = (first_word >= words.bounds[variant_idx]) & (
            first_word + window <= words.bounds[variant_idx + 1]
        )
        group_ids = _refine_groups(left_ids, right_groups[window - left_length])
        match_starts.append(
            first_word[
                in_bounds & (np.bincount(group_ids, copies * in_bounds)[group_ids] > 1)
            ]
        )
    first_word = np.concatenate(match_starts)
    variant_idx, start, stop = words.spans(
        coverage_mask(len(word_ids), first_word, first_word + window)
    )
    segment_start = block["start"].to_numpy()[variant_idx]
    key_columns = {name: block[name].take(variant_idx) for name in DOC_KEY}
    yield pa.record_batch(
        {**key_columns, "start": segment_start + start, "stop": segment_start + stop}
    )


def _refine_groups(group_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Split groups by their members' labels and return the new group ids."""
    return np.unique(group_ids << 32 | labels, return_inverse=True)[1]
