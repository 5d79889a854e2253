"""All passwords, keys and tokens in this file are made up for the tests."""

from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewatlas.llm import guessing
from brewatlas.llm.guessing import (
    find_min_cost_segmentation,
    guess_bits,
    build_word_ranks,
)
from tests.support import frame

WORD_RANKS = build_word_ranks(["horse"])
PASSWORD_FRAGMENTS = ["horse", "T3st", "1999", "0102", "asdf", "aa", "Z", "é", "İ", "-"]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("horse31.12.1999", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("x7Kx7Kx7Kx7K", ["brute", "repeat"]),
        ("q8#Vz0~tL", ["brute"]),
        ("", []),
    ],
)
def test_detects_each_password_pattern(value, patterns):
    assert [
        segment.pattern for segment in find_min_cost_segmentation(value, WORD_RANKS)
    ] == patterns


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=6).map("".join))
def test_segmentation_has_minimum_cost(value):
    matches = list(guessing.find_pattern_matches(value, WORD_RANKS))

    @cache
    def min_cost_from(start):
        candidates = [
            (match.stop, match.bits) for match in matches if match.start == start
        ]
        candidates += enumerate(
            accumulate(map(guessing.character_bits, value[start:])), start + 1
        )
        return min(
            (
                guessing.SEGMENT_BITS + bits + min_cost_from(stop)
                for stop, bits in candidates
            ),
            default=0,
        )

    segments = find_min_cost_segmentation(value, WORD_RANKS)
    assert "".join(value[segment.start : segment.stop] for segment in segments) == value
    assert guess_bits(segments) == pytest.approx(min_cost_from(0))
