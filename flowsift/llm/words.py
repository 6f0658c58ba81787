"""Vectorized word tokenization and hashing for batches of texts within a task.

A word is a run of characters other than ASCII whitespace (space, tab, line and page breaks), with
A-Z lowercased. Words and phrases are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_IS_WHITESPACE = bytes(b in b" \t\n\v\f\r" for b in range(256))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Flattened word hashes and byte lengths for a batch of texts, plus the word count per text."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def combine_hashes(parts: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    """Compute one hash per sequence, where `parts[i]` holds element `i` of every sequence."""
    combined = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        combined *= GOLDEN_RATIO_64
        combined += part
    return mix64(combined)


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize each text on whitespace and hash its words."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    is_whitespace = np.frombuffer(data.translate(_IS_WHITESPACE), np.bool_)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    word_counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    return TokenizedTexts(_hash_slices(data, starts, lengths), lengths, word_counts)


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_windows[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
