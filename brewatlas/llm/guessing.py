"""Estimate password strength by finding the minimum-cost segmentation into patterns with dynamic programming.

Based on Wheeler (2016). Costs are measured in bits (log2 of the number of guesses), so they are additive across
segments. Runtime is linear in the length of the input.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise
from math import inf, log2
from typing import NamedTuple

MAX_WORD_LENGTH = 24
MAX_REPEAT_PERIOD = 16
MAX_WALK_LENGTH = 16

# Per-segment cost of choosing one of the five pattern types.
SEGMENT_BITS = log2(5)

# Well-known weak passwords and placeholder values, most common first.
COMMON_PASSWORDS = (
    "password",
    "123456",
    "qwerty",
    "admin",
    "secret",
    "changeme",
    "example",
    "test",
    "your",
    "here",
    "token",
    "key",
    "api",
    "none",
    "null",
    "true",
    "false",
    "default",
    "required",
    "optional",
    "invalid",
    "incorrect",
    "expired",
    "missing",
    "hidden",
    "redacted",
    "placeholder",
    "string",
    "value",
    "user",
    "root",
    "login",
    "guest",
    "letmein",
    "welcome",
    "iloveyou",
    "monkey",
    "dragon",
    "master",
    "sunshine",
    "princess",
    "football",
    "baseball",
    "shadow",
    "summer",
    "winter",
    "spring",
    "autumn",
    "abc",
)

# US keyboard layout, unshifted and shifted.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for shifted, rows in enumerate((_KEYBOARD_ROWS, _SHIFTED_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map leetspeak digits and symbols back to letters.
_LEET_TRANSLATION = str.maketrans("013457@$!", "oieastasi")

_YEAR = r"(?:19|20)?\d\d"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_FULL_YEAR = re.compile(r"(?:19|20)[0-9]{2}")
_DATE_START = re.compile(r"(?=[0-9][-./_0-9]{3})")


class Segment(NamedTuple):
    pattern: str
    start: int
    stop: int
    bits: float


def build_word_ranks(words: Iterable[str] = ()) -> dict[str, int]:
    """Map each word to its 1-based guess rank, with common passwords ranked ahead of `words`."""
    return {
        word: rank
        for rank, word in enumerate(
            dict.fromkeys(chain(COMMON_PASSWORDS, map(str.lower, words))), 1
        )
    }


def guess_bits(segments: Iterable[Segment]) -> float:
    return sum(SEGMENT_BITS + segment.bits for segment in segments)


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the segmentation of `value` that minimizes `guess_bits`."""
    matches_by_stop = defaultdict(list)
    for match in find_pattern_matches(value, ranks):
        matches_by_stop[match.stop].append(match)

    # Track the minimum cost and last segment of each prefix, plus the best open brute-force span.
    costs = [0.0]
    last_segments = [None]
    span = Segment("brute", 0, 0, inf)
    for pos, character in enumerate(value):
        if costs[pos] < costs[span.start] + span.bits:
            span = Segment("brute", pos, pos, 0.0)
        span = Segment(
            "brute", span.start, pos + 1, span.bits + character_bits(character)
        )
        best = min(
            [span, *matches_by_stop.pop(pos + 1, ())],
            key=lambda segment: costs[segment.start] + segment.bits,
        )
        costs.append(costs[best.start] + SEGMENT_BITS + best.bits)
        last_segments.append(best)

    segments, stop = [], len(value)
    while stop:
        segments.append(last_segments[stop])
        stop = last_segments[stop].start
    return segments[::-1]


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield a segment for every dictionary word, date, repeat and keyboard walk in `value`."""
    return chain(
        _match_words(value, ranks),
        _match_dates(value),
        _match_repeats(value),
        _match_keyboard_walks(value),
    )


def character_bits(character: str) -> float:
    """Return the cost in bits of brute-forcing one character, based on its character class."""
    if not character.isascii():
        return log2(100)
    return log2(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches, costing log2(rank) plus one bit per uppercase letter or leetspeak substitution."""
    lowercased = "".join(character.lower()[0] for character in value)
    for normalized in dict.fromkeys(
        [lowercased, lowercased.translate(_LEET_TRANSLATION)]
    ):
        for start in range(len(value)):
            for stop in range(start + 3, min(start + MAX_WORD_LENGTH, len(value)) + 1):
                if rank := ranks.get(word := normalized[start:stop]):
                    original = value[start:stop]
                    changes = (
                        1
                        if original == word.upper() != word
                        else sum(a != b for a, b in zip(original, word))
                    )
                    yield Segment("word", start, stop, log2(rank) + changes)


def _match_dates(value: str) -> Iterator[Segment]:
    """Yield year and date matches.

    A year has 200 possible values. A date has a century of days times three field orders, times four separators
    unless it is all digits.
    """
    for start in (match.start() for match in _DATE_START.finditer(value)):
        if _FULL_YEAR.match(value, start):
            yield Segment("date", start, start + 4, log2(200))
        for stop in range(start + 6, min(start + 10, len(value)) + 1):
            if _DATE.fullmatch(value, start, stop):
                yield Segment(
                    "date",
                    start,
                    stop,
                    log2(36500 * 3 * (1 if value[start:stop].isdigit() else 4)),
                )


def _match_repeats(value: str) -> Iterator[Segment]:
    """Yield spans that repeat the preceding characters for at least one full period, scored by period and length."""
    for period in range(1, min(MAX_REPEAT_PERIOD, len(value) // 2) + 1):
        length = 0
        for stop, (previous, character) in enumerate(
            zip(value, value[period:]), period + 1
        ):
            length = length + 1 if character == previous else 0
            if length >= period:
                yield Segment("repeat", stop - length, stop, log2(period * length) + 1)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift key changes."""
    keys = [_KEY_POSITIONS.get(character) for character in value]
    for start, first_key in enumerate(keys):
        if first_key is None:
            continue
        bits, direction = log2(len(_KEY_POSITIONS)), None
        for length, (prev, curr) in enumerate(
            pairwise(keys[start : start + MAX_WALK_LENGTH]), 2
        ):
            step = curr and (curr[0] - prev[0], curr[1] - prev[1])
            if step not in _NEIGHBOUR_OFFSETS:
                break
            bits = (
                bits
                + (step != direction) * log2(len(_NEIGHBOUR_OFFSETS))
                + (prev[2] != curr[2])
            )
            direction = step
            if length >= 3:
                yield Segment("walk", start, start + length, bits + log2(length))
