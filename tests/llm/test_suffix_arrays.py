from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewatlas.llm.queries import later_repeat_report
from brewatlas.llm.suffix_arrays import (
    build_enhanced_suffix_array,
    find_maximal_intervals,
    remove_later_repeats,
    find_repeat_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_text, generate_repetitive_texts
from tests.support import frame, collect_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"abababab"]), min_size=1, max_size=14
).map(b"".join)


def index(data):
    starts = np.arange(len(data))
    return build_enhanced_suffix_array(
        data, starts, len(data) - starts, np.zeros(len(data))
    )


@settings(deadline=None)
@given(repetitive_bytes)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_array, lcp = index(data)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 4))
def test_lcp_intervals_match_maximal_repeats_and_their_occurrences(data, min_length):
    starts_by_substring = defaultdict(list)
    for start in range(len(data)):
        for stop in range(start + min_length, len(data) + 1):
            starts_by_substring[data[start:stop]].append(start)
    maximal_repeats = [
        (len(repeat), starts)
        for repeat, starts in starts_by_substring.items()
        if len({data[:start][-1:] for start in starts})
        > 1
        < len({data[start + len(repeat) :][:1] for start in starts})
    ]
    suffix_array, lcp = index(data)
    intervals = find_maximal_intervals(
        lcp, np.array([-1, *data])[suffix_array], min_length
    )
    actual = [
        (length, sorted(suffix_array[first : first + count]))
        for first, count, length in intervals
    ]
    assert sorted(actual) == sorted(maximal_repeats)


def test_later_repeat_report_matches_brute_force(spark, corpus_dir, documents):
    expected = [
        (*counts, brute_force.sha256(kept_bytes))
        for *counts, kept_bytes in brute_force.remove_repeated_substrings(documents)
    ]
    assert sum(n_spans > 1 for _, _, _, n_spans, _ in expected) > 5
    assert collect_rows(later_repeat_report(spark, corpus_dir)) == expected


@pytest.mark.parametrize("size", [1, 25])
def test_nested_and_overlapping_repeats_match_brute_force(spark, any_limits, size):
    texts = generate_repetitive_texts(size)
    result_df = remove_later_repeats(frame(spark, texts.items(), DOC_SCHEMA), size)
    actual = collect_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )
    assert actual == list(brute_force.remove_repeated_substrings(texts, size))


def test_each_repeat_group_lists_all_occurrences(spark, any_limits):
    texts = {
        doc_id: text.encode()
        for doc_id, text in generate_repetitive_texts(3, count=20).items()
    }
    groups = defaultdict(list)
    for *group_key, doc_id, start in collect_rows(
        find_repeat_groups(frame(spark, texts.items(), DOC_SCHEMA), 20)
    ):
        groups[tuple(group_key)].append((doc_id, start))
    assert max(map(len, groups.values())) > 2
    for (first_id, first_start, length, count), occurrences in groups.items():
        repeat = texts[first_id][first_start : first_start + length]
        expected = [
            (text_id, offset)
            for text_id in sorted(texts)
            for offset in range(len(texts[text_id]))
            if texts[text_id].startswith(repeat, offset)
        ]
        assert (occurrences, count, occurrences[0]) == (
            expected,
            len(expected),
            (first_id, first_start),
        )


def test_periodic_text_yields_fewer_occurrences_than_bytes(spark):
    text = (generate_text(1, 8) + "\n") * 400
    assert (
        0
        < find_repeat_groups(frame(spark, [(1, text)], DOC_SCHEMA)).count()
        < len(text)
    )


def test_handles_split_utf8_characters_and_null_or_duplicate_ids(spark):
    rows = [(1, "abcé"), (1, "abcé"), (2, "xabcèy"), (None, "abcé"), (3, None)]
    result_df = remove_later_repeats(frame(spark, rows, DOC_SCHEMA), 4).select(
        "doc_id", "text", "kept"
    )
    unchanged = ("abcé", "abcé".encode())
    assert collect_rows(result_df) == [
        (1, *unchanged),
        (1, *unchanged),
        (2, "xy", b"x\xa8y"),
        (3, None, b""),
        (None, *unchanged),
    ]
