"""Vectorized word splitting and fingerprinting on the raw bytes of a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**18

NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one buffer: text i is data[bounds[i]:bounds[i + 1]]."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "Texts":
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def words(self, word_byte_table: bytes = NOT_SPACE) -> "Words":
        """Split into words: maximal runs of the bytes flagged in the lookup table `word_byte_table`."""
        starts, ends = find_marked_runs(
            np.frombuffer(self.data.translate(word_byte_table), bool), self.bounds
        )
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given byte ranges of the buffer as a binary column."""
        data = np.frombuffer(self.data, np.uint8)[concat_ranges(starts, lengths)]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


@dataclass(frozen=True)
class Words:
    """Word offsets: word j is texts.data[starts[j]:ends[j]], and text i has the words in [bounds[i], bounds[i + 1])."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def fingerprints(self) -> np.ndarray:
        return fingerprints(self.texts.data, self.starts, self.ends - self.starts)

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        return self.texts.excerpts(
            self.starts[indices], self.ends[indices] - self.starts[indices]
        )

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and stop byte offsets in that text for each run of words set in `mask`."""
        run_starts, run_ends = find_marked_runs(mask, self.bounds)
        text_idx = np.searchsorted(self.bounds, run_starts, "right") - 1
        return (
            text_idx,
            self.starts[run_starts] - self.texts.bounds[text_idx],
            self.ends[run_ends - 1] - self.texts.bounds[text_idx],
        )


def slices(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Split a column into chunks of whole texts sized for the CPU cache, yielding each with its row slice."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in batch_by_size(sizes, SLICE_BYTES):
        yield row_slice, Texts.of(column[row_slice])


def batch_by_size(sizes: np.ndarray, total: int) -> list[slice]:
    """Group consecutive items into batches whose sizes, excluding the last item, sum to less than `total`."""
    starts = find_run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // total
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first item and wherever any key differs from the previous item's."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*keys))


def find_marked_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in `mask`, split at `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the range that each element of `concat_ranges` belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true at positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def sliding_int_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the integer starting at each byte offset from 0 to len(data) inclusive, zero-padding past the end."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=(1,))


def fingerprints(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, computed in 8-byte blocks."""
    blocks = sliding_int_view(data)
    hashes = mix64(
        blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    if (long_idx := np.flatnonzero(lengths > 8)).size:
        counts = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, counts)
        range_idx = np.repeat(long_idx, counts)
        tail_blocks = (
            blocks[starts[range_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tail_blocks) + offsets.astype(np.uint64)),
            np.cumsum(counts) - counts,
        )
    return mix64(hashes)


def byte_ngram_fingerprints(data: bytes, length: int) -> np.ndarray:
    """Hash every sliding window of `length` bytes."""
    width = min(length, 8)
    return ngram_fingerprints(
        mix64((sliding_int_view(data)[:-width] & _LOW_BYTES[width]) + _GOLDEN),
        length,
        width,
    )


def ngram_fingerprints(hashes: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Combine hashes of `width`-unit windows into hashes of `length`-unit windows, ignoring text boundaries."""
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:] + np.uint64(step))
        width = width + step
    return hashes


def find_window_starts(
    bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every window of `length` units that lies within a single text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return owners(counts), concat_ranges(bounds[:-1], counts)
