"""Bit-level text model using logistic context mixing (Mahoney, "Data Compression Explained").

Each predictor uses the last few bytes as its context and derives log odds for the next bit from
corpus counts. A mixer combines them with gate-selected weights, and an adaptive map calibrates the
result. The weights and the map are reset for each text and updated online after every block of
`BLOCK_SIZE` bytes, so a text's cost is independent of the other texts being scored.

The mixer works with the log odds of the observed bit. Every step is an odd function of them, so
the probabilities of the two possible bit values sum to 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from flowsift.llm.words import GOLDEN_RATIO_64, mix64, lengths_to_offsets

BLOCK_SIZE = 128
# This byte never occurs in UTF-8. It terminates a text and pads the context before its start.
END_MARKER = b"\xff"
# Number of nodes in the binary tree that predicts the four bits of a nibble.
NUM_TREE_NODES = 15

_NUM_LANES = 32
_LOG_ODDS_SCALE = np.float32(1 / 16)
_PRIOR_COUNT = 0.4
_MIXER_RATE = 0.004
_MAP_RATE = 0.002
_MAX_STEP = 0.1
_GATES, _LEVELS = 4, 12

_BYTES = np.arange(256, dtype=np.uint64)
_BYTE_HASHES = mix64(_BYTES + 1)
_NIBBLES = np.stack([_BYTES >> 4, _BYTES & 15], axis=1).astype(np.int8)
# A byte's high nibble is part of the context for its low nibble.
_NIBBLE_CONTEXTS = np.stack([np.zeros_like(_BYTES), (_BYTES >> 4) + 1], axis=1)
# For each bit of each byte: its node in the byte's two trees, and its sign (+1 for 0, -1 for 1).
_HALF, _DEPTH = np.divmod(np.arange(8), 4)
_PATHS = (
    NUM_TREE_NODES * _HALF + (1 << _DEPTH) - 1 + (_NIBBLES[:, _HALF] >> (4 - _DEPTH))
)
_SIGNS = 1 - 2 * np.unpackbits(_BYTES.astype(np.uint8)[:, None], axis=1).astype(np.int8)


class _ByteStream:
    """Concatenated texts with end markers, and a view of the eight bytes before each position."""

    def __init__(self, texts: Sequence[bytes]):
        data = (END_MARKER * 8).join([b"", *texts, END_MARKER * BLOCK_SIZE])
        self.bytes = np.frombuffer(data, np.uint8, offset=8)
        self.history = np.ndarray(len(self.bytes), "<u8", data, strides=(1,))
        self.lengths = np.array([len(text) + 1 for text in texts])
        self.starts = lengths_to_offsets(self.lengths + 7)[:-1]

    def positions(self) -> np.ndarray:
        """Return the positions of all text bytes and end markers, excluding padding."""
        padding = np.repeat(7 * np.arange(len(self.lengths)), self.lengths)
        return padding + np.arange(len(padding))


@dataclass(frozen=True)
class ContextOdds:
    """Lookup table mapping distinct context keys to rows produced by `to_log_odds`."""

    keys: np.ndarray
    log_odds: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        return self._index.get_indexer(keys.ravel()).reshape(keys.shape)


def _lookup_log_odds(keys: np.ndarray, tables: Sequence[ContextOdds]) -> np.ndarray:
    """Return each key's log odds from the first table containing it, or zeros if none does."""
    tables = [table for table in tables if len(table.keys)]
    if not tables:
        return np.zeros((*keys.shape, NUM_TREE_NODES), np.int8)
    row_indices = tables[0].find(keys)
    log_odds = tables[0].log_odds.take(row_indices, axis=0)
    is_missing = row_indices < 0
    log_odds[is_missing] = _lookup_log_odds(keys[is_missing], tables[1:])
    return log_odds


@dataclass(frozen=True)
class ContextPredictors:
    """One predictor per context length in `orders`, each from 1 to 8 bytes.

    Each context has a 64-bit key and 16 counts, one per value of the next nibble. The counts form
    a tree of four bit predictions, so one lookup covers four bits. An n-gram is a byte plus its
    longest history, which determines all of its contexts.
    """

    orders: tuple[int, ...] = (1, 2, 3, 5)

    def _key(
        self,
        predictor: int,
        nibble_idx: int,
        history: np.ndarray,
        next_bytes: np.ndarray,
    ) -> np.ndarray:
        keys = history >> (64 - 8 * self.orders[predictor])
        keys *= GOLDEN_RATIO_64
        keys += mix64(_NIBBLE_CONTEXTS[:, nibble_idx] + 32 * (predictor + 1)).take(
            next_bytes
        )
        return keys.view(np.int64)

    def _keys(self, history: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the context keys for both nibbles of each byte, per predictor."""
        keys = np.empty((len(self.orders), len(history), 2), np.int64)
        for predictor, nibble_idx in np.ndindex(len(self.orders), 2):
            keys[predictor, :, nibble_idx] = self._key(
                predictor, nibble_idx, history, next_bytes
            )
        return keys

    def _grams(
        self, history: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each distinct n-gram's history and next byte, and each position's n-gram id."""
        unused_bits = 64 - 8 * max(self.orders)
        hashes = history >> unused_bits
        hashes *= GOLDEN_RATIO_64
        hashes += _BYTE_HASHES[next_bytes]
        ngram_ids, hashes = pd.factorize(hashes)
        positions = np.empty(len(hashes), np.intp)
        positions[ngram_ids] = np.arange(len(ngram_ids))
        return (
            history[positions] >> unused_bits << unused_bits,
            next_bytes[positions],
            ngram_ids,
        )

    def count(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Return the history, next byte and count of each distinct n-gram in the texts."""
        stream = _ByteStream(texts)
        history, next_bytes, ngram_ids = self._grams(stream.history, stream.bytes)
        counts = np.bincount(ngram_ids[stream.positions()], minlength=len(history))
        return history[counts > 0], next_bytes[counts > 0], counts[counts > 0]

    def total(
        self, partial_counts: Sequence[tuple[np.ndarray, ...]]
    ) -> tuple[np.ndarray, ...]:
        """Merge several `count` results by summing the counts per n-gram."""
        history, next_bytes, counts = map(np.concatenate, zip(*partial_counts))
        history, next_bytes, ngram_ids = self._grams(history, next_bytes)
        return history, next_bytes, np.bincount(ngram_ids, counts).astype(np.int64)

    def cells(
        self, history: np.ndarray, next_bytes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand n-gram counts into flat arrays of context keys, next nibbles and counts."""
        arrays = self._keys(history, next_bytes), _NIBBLES[next_bytes], counts[:, None]
        return tuple(array.ravel() for array in np.broadcast_arrays(*arrays))

    def missing(
        self, texts: Sequence[bytes], frequent: ContextOdds
    ) -> tuple[np.ndarray, ...]:
        """Return per-text counts and concatenated keys of distinct contexts not in `frequent`.

        The table must contain every context at or above some count threshold. A context is never
        more frequent than its subcontexts, so if a byte's longest context is in the table, all of
        its shorter ones are too.
        """
        stream = _ByteStream(texts)
        longest_idx = self.orders.index(max(self.orders))
        is_frequent = (
            frequent.find(self._key(longest_idx, 1, stream.history, stream.bytes)) >= 0
        )
        positions = stream.positions()
        positions = positions[~is_frequent[positions]]
        keys = self._keys(stream.history[positions], stream.bytes[positions]).swapaxes(
            0, 1
        )
        is_missing = frequent.find(keys) < 0
        text_idx = np.searchsorted(stream.starts, positions, "right") - 1
        missing_df = pd.DataFrame(
            {
                "text": text_idx.repeat(is_missing.sum(axis=(1, 2))),
                "key": keys[is_missing],
            }
        )
        missing_df = missing_df.drop_duplicates()
        return (
            np.bincount(missing_df["text"], minlength=len(texts)),
            missing_df["key"].to_numpy(),
        )

    def _inputs(
        self, history: np.ndarray, next_bytes: np.ndarray, tables: Sequence[ContextOdds]
    ) -> np.ndarray:
        """Return the log odds of each byte's eight bits, per predictor."""
        inputs = np.empty((len(self.orders), len(history), 8), np.int8)
        for start in range(0, len(history), _NUM_LANES * BLOCK_SIZE):
            chunk = slice(start, start + _NUM_LANES * BLOCK_SIZE)
            chunk_bytes = next_bytes[chunk]
            trees = _lookup_log_odds(
                self._keys(history[chunk], chunk_bytes), tables
            ).reshape(len(inputs), -1)
            nodes = 2 * NUM_TREE_NODES * np.arange(len(chunk_bytes))[
                :, None
            ] + _PATHS.take(chunk_bytes, axis=0)
            inputs[:, chunk] = trees.take(nodes, axis=1) * _SIGNS.take(
                chunk_bytes, axis=0
            )
        return inputs

    def costs(self, texts: Sequence[bytes], *tables: ContextOdds) -> np.ndarray:
        """Return the cost in bits of encoding each text, including its end marker.

        Together, `tables` must contain every counted context that occurs in the texts.
        """
        stream = _ByteStream(texts)
        nats = np.zeros(len(texts))
        *ngrams, ngram_ids = self._grams(stream.history, stream.bytes)
        log_odds = self._inputs(*ngrams, tables)
        longest_first = np.argsort(-stream.lengths)
        offsets = np.arange(BLOCK_SIZE)
        for batch_start in range(0, len(texts), _NUM_LANES):
            lanes = longest_first[batch_start : batch_start + _NUM_LANES]
            mixer = _Mixer(self.orders, len(lanes))
            for block_start in range(0, stream.lengths[lanes[0]], BLOCK_SIZE):
                lanes = lanes[stream.lengths[lanes] > block_start]
                positions = (stream.starts[lanes] + block_start)[:, None] + offsets
                history = stream.history[positions]
                inputs = log_odds.take(ngram_ids.take(positions), axis=1).astype(
                    np.float32
                )
                in_text = offsets < (stream.lengths[lanes] - block_start)[:, None]
                losses = in_text[:, None].astype(np.float32) @ mixer.step(
                    inputs, _word_position_gates(history)
                )
                nats[lanes] += losses.sum(axis=(1, 2))
        return nats / np.log(2)


def to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert rows of 16 nibble counts to int8 log odds of a zero bit at each tree node."""
    levels = []
    for depth in range(4):
        log_counts = np.log(
            counts.reshape(-1, 1 << depth, 2, 8 >> depth).sum(axis=3) + _PRIOR_COUNT
        )
        levels.append(log_counts[..., 0] - log_counts[..., 1])
    return np.rint(np.hstack(levels) / _LOG_ODDS_SCALE).clip(-127, 127).astype(np.int8)


def _word_position_gates(history: np.ndarray) -> np.ndarray:
    """Return the byte offset within the current word, capped at three."""
    recent_bytes = history.view(np.uint8).reshape(*history.shape, 8)
    last, second_last, third_last = (recent_bytes[..., i] > ord(" ") for i in (7, 6, 5))
    return last * (1 + second_last * (1 + third_last))


class _Mixer:
    """Online learning state for a batch of texts processed in parallel, one per lane."""

    def __init__(self, orders: Sequence[int], n_lanes: int):
        # Longer contexts get higher initial weights. Weights are stored per gate and bit position.
        priors = np.square(orders, dtype=np.float32)
        self._weights = np.tile(
            (priors / priors.sum())[:, None, None], (1, n_lanes * _GATES, 8)
        )
        # The map rescales log odds based on the past accuracy of those with similar magnitude.
        self._map = np.ones(n_lanes * _LEVELS, np.float32)

    def step(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Score the next block of the first `len(gates)` lanes in nats per bit, then train on it."""
        lanes = np.arange(len(gates))[:, None]
        terms = self._weights.take(lanes * _GATES + gates, axis=1)
        terms *= inputs
        logits = (terms.sum(axis=0) * _LOG_ODDS_SCALE).clip(
            0.5 - _LEVELS, _LEVELS - 0.5
        )
        levels = np.abs(logits).astype(np.intp)
        levels += lanes[:, None] * _LEVELS
        inv_probs = 1 + np.exp(-logits * self._map.take(levels))

        np.multiply(
            inputs, _MIXER_RATE * _LOG_ODDS_SCALE / (1 + np.exp(logits)), out=terms
        )
        gate_updates = (gates[:, None] == np.arange(_GATES)[:, None]).astype(
            np.float32
        ) @ terms
        weight_delta = gate_updates.reshape(len(inputs), -1, 8).clip(
            -_MAX_STEP, _MAX_STEP
        )
        self._weights[:, : weight_delta.shape[1]] += weight_delta
        map_grad = np.bincount(
            levels.ravel(), (logits - logits / inv_probs).ravel(), len(self._map)
        )
        self._map[:] = (
            self._map + (_MAP_RATE * map_grad).clip(-_MAX_STEP, _MAX_STEP)
        ).clip(0.25, 2)
        return np.log(inv_probs)
