r"""Pre-tokenize texts into the words that BPE encodes separately, equivalent to the regex used with the rank files:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends on only a few neighbouring characters, so splitting is vectorized over a whole batch. This is
several times faster than regex matching.
"""

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from brewatlas.llm.arrays import Texts, slices

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using Python's Unicode database."""
    class_by_category = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_lookup = np.fromiter(
        (class_by_category.get(category[0], OTHER) for category in categories), np.uint8
    )
    class_lookup[list(b"\t\n\v\f\r\x85")] = SPACE
    return class_lookup


def split_words(
    column: pa.Array, class_lookup: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the word count of each text and a flat binary array of all the words."""
    counts, words = zip(
        *(_split_texts(texts, class_lookup) for _, texts in slices(column))
    )
    return np.concatenate(counts), pa.concat_arrays(words)


def _split_texts(texts: Texts, class_lookup: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    byte_offsets = np.flatnonzero(
        np.frombuffer(texts.data + b" ", np.uint8) & 0xC0 != 0x80
    )
    code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), np.uint32)
    text_bounds = np.searchsorted(byte_offsets, texts.bounds)
    char_classes = class_lookup[code_points]
    is_text_boundary = np.zeros(len(byte_offsets), bool)
    is_text_boundary[text_bounds] = True

    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # The last whitespace character before a word is its own token, unless it is a space, which prefixes the word.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    word_bounds = np.flatnonzero(is_word_start)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_bounds].astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return np.diff(np.searchsorted(word_bounds, text_bounds)), pa.Array.from_buffers(
        pa.binary(), len(word_bounds) - 1, buffers
    )
