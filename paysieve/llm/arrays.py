"""Executor-side NumPy and Arrow helpers for size-bounded slicing, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokenizer lookup tables: one flag per byte value, set if that byte is part of a word.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Split `texts` into consecutive slices that exceed `max_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = [
        *run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def concat_results(chunks: Iterator[pa.Array]) -> pa.Array:
    """Concatenate per-slice results and immediately release unused Arrow memory to the OS."""
    result = pa.concat_arrays(list(chunks))
    pa.default_memory_pool().release_unused()
    return result


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def count_distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and the count of each."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position in its group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the polynomial hash of the window of `length` words at each index in `starts`."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes[starts]


@dataclass(frozen=True)
class TokenizedWords:
    """A batch of texts tokenized into words, with A-Z lowercased. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `data[text_starts[t]]` and has the
    words from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes
    ) -> TokenizedWords:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).lower()
        in_word = np.frombuffer(data.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx, chunk_idx = expand_group_indices(extra_chunk_counts)
        word_idx = long_word_idx[word_idx]
        byte_offsets = 8 * chunk_idx + 8
        chunks = uint64_view[self.starts[word_idx] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        chunk_hashes = mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every n-gram of `length` words.

        A non-empty text with fewer words yields a single window covering all of them.
        """
        counts, word_hashes = self.counts, self.hashes()
        text_idx, positions = expand_group_indices(
            np.maximum(counts - length + 1, counts > 0)
        )
        starts = self.offsets[text_idx] + positions
        widths = np.minimum(counts, length)
        hashes = np.zeros(len(starts), np.uint64)
        for width in np.unique(widths[widths > 0]).tolist():
            mask = (widths == width)[text_idx]
            hashes[mask] = window_hashes(word_hashes, starts[mask], width)
        return text_idx, starts, hashes
