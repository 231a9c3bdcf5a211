"""Vectorized word and shingle hashing for a batch of texts within a task, avoiding a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_SLICE_BYTES = 2**19

# Tables for bytes.translate that lowercase ASCII letters and replace word separators with spaces.
_WHITE_SPACE_TO_SPACE = bytes(
    _SPACE if chr(byte) in whitespace else byte for byte in range(256)
).lower()
_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b) in ascii_letters + digits else _SPACE for b in range(256)
).lower()
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, stored as flat values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> "Ragged":
        """Build a ragged array from a list of hash arrays."""
        return cls(
            np.concatenate(rows or [np.empty(0, np.uint64)]),
            _offsets([len(row) for row in rows]),
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, counts: np.ndarray, step: int = 1) -> "Ragged":
        """Build one range per row, with ``counts[i]`` values from ``starts[i]`` in increments of ``step``."""
        offsets = _offsets(counts)
        return cls(
            np.repeat(starts - offsets[:-1] * step, counts)
            + np.arange(offsets[-1]) * step,
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index."""
        indices = Ragged.ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return Ragged(self.values[indices.values], indices.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(_offsets(mask)[self.offsets])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each row."""
        sorted_values = Ragged.of(
            [np.sort(self[row]) for row in range(len(self))]
        ).values
        is_first = np.ones(len(sorted_values) + 1, bool)
        is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_first[self.offsets] = True
        return Ragged(sorted_values[is_first[:-1]], _offsets(self.count(is_first[:-1])))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about 512 KiB of text each, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Hash the tokens delimited by ASCII whitespace, after lowercasing ASCII letters."""
    return _word_hashes(texts, _WHITE_SPACE_TO_SPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> Ragged:
    """Hash lowercased alphanumeric tokens, so that case, punctuation and whitespace are ignored."""
    return _word_hashes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
        _NON_ALNUM_TO_SPACE,
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words, in order. A shorter text is hashed as one shingle of its own length."""
    lengths = words.lengths
    padded_indices = Ragged.ranges(
        words.offsets[:-1] + np.arange(len(words)) * width, lengths
    )
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[padded_indices.values] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in reversed(range(width)):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_starts = Ragged.ranges(
        words.offsets[:-1] + np.arange(len(words)) * width, counts
    )
    return Ragged(mix(hashes[shingle_starts.values]), shingle_starts.offsets)


def _word_hashes(texts: pa.Array, translation_table: bytes) -> Ragged:
    """Hash each word by summing the hashes of its 8-byte chunks, each salted with its end offset within the word."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    chunks = Ragged.ranges(starts, (ends - starts + 7) // 8, step=8)
    word_indices = chunks.owners
    chunk_ends = np.minimum(chunks.values + 8, ends[word_indices])
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_data = uint64_view[chunks.values] << (
        8 * (chunks.values + 8 - chunk_ends)
    ).view(np.uint64)
    chunk_hashes = mix(
        chunk_data + (chunk_ends - starts[word_indices]).view(np.uint64) * GOLDEN_GAMMA
    )

    text_starts = _offsets([len(text) + 1 for text in encoded])
    return Ragged(
        np.diff(_offsets(chunk_hashes, np.uint64)[chunks.offsets]),
        np.searchsorted(starts, text_starts),
    )


def _offsets(counts: np.ndarray | list[int], dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading 0."""
    offsets = np.zeros(len(counts) + 1, dtype)
    np.cumsum(counts, dtype=dtype, out=offsets[1:])
    return offsets
