"""Vectorized NumPy helpers for tokenizing and hashing a batch of texts within a task."""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerlab.functions.arrays import to_lists

# Lookup tables of word bytes. Both include all non-ASCII bytes, so multi-byte characters are never split.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across texts. Null texts have no words."""

    def __init__(
        self, texts: pa.Array, is_word_byte: np.ndarray, lower_ascii: bool = False
    ):
        self.data, self.text_offsets = text_bytes(texts)
        if lower_ascii:
            self.data = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        self._inside = is_word_byte[self.data]
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self.starts, self.text_offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def strings(self) -> pa.LargeBinaryArray:
        return from_bytes(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing its 8-byte chunks, each mixed with its distance from the word's end."""
        n_chunks = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining = (np.repeat(self.ends, n_chunks) - chunk_starts).astype(np.uint64)
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(
            remaining.view(np.int64), mode="clip"
        )
        return np.add.reduceat(
            combine_hashes(remaining, chunks), lengths_to_offsets(n_chunks)[:-1]
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the starting word index of every window of ``window_size`` words that fits within one text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - window_size + 1, 0))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the bytes of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of similar total size. None exceeds ``target_size`` by more than its last element."""
    offsets = lengths_to_offsets(sizes)
    n_slices = max(1, -(-offsets[-1] // target_size))
    split_points = np.searchsorted(
        offsets[:-1], np.arange(n_slices) * (offsets[-1] / n_slices)
    )
    for start, stop in pairwise(np.unique([*split_points, len(sizes)]).tolist()):
        yield slice(start, stop)


def join_words(
    words: pa.LargeBinaryArray, starts: np.ndarray, lengths: np.ndarray
) -> pa.LargeBinaryArray:
    """Join each range of words with single spaces."""
    return pc.binary_join(
        to_lists(words.take(concat_ranges(starts, lengths)), lengths),
        pa.scalar(b" ", words.type),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = left * _GOLDEN_RATIO_64 + right
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values by repeatedly combining pairs of shorter windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span. Ends are exclusive."""
    depth_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth_deltas[:size]) > 0


def find_consecutive_runs(
    positions: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive ``positions`` within a row.

    ``rows`` maps each position to its row index.
    """
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1)
        | (np.diff(rows[positions], prepend=-1) != 0)
    )
    return positions[run_starts], np.diff(run_starts, append=len(positions))


def to_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row. Elements must already be sorted by ``row_indices``."""
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_lists(elements, np.bincount(row_indices, minlength=n_rows))
