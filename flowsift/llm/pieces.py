"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Encoding starts from characters and keeps a priority queue of adjacent pairs that form a piece. It
merges the highest-scoring pair (leftmost on ties) and enqueues the two resulting pairs. With
dropout (Provilkov et al., "BPE-Dropout", 2020), a candidate is skipped if a hash of the seed,
document key, position and piece falls below the dropout rate. Tokenisation is therefore
deterministic across executors and task retries, and varies with the seed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowsift.llm.frames import Columns, with_arrow_columns, text_of
from flowsift.llm.words import GOLDEN_RATIO_64, mix64, lengths_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_MERGED_AWAY = -1
# Length bucket boundaries, in characters, for vectorised merging. Longer spans use a heap.
_LENGTH_STEPS = (1, 4, 8, 16, 64)


class Vocabulary:
    """Lookup tables for the pieces of a BPE model. `none` is the sentinel id for a missing piece."""

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Sequence[float],
        piece_ids: dict[str, int],
        byte_ids: Sequence[int],
        prefix: str,
    ):
        self.none = len(surfaces)
        self.prefix = prefix
        self.surfaces = pa.array([*surfaces, "�".encode()], pa.binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.ranks = np.unique([*np.negative(scores), np.inf], return_inverse=True)[
            1
        ].astype("i4")

        code_point_ids = {
            ord(piece): i for piece, i in piece_ids.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_ids) + 2, self.none, np.int32)
        self.character_ids[list(code_point_ids)] = list(code_point_ids.values())

        merges = {
            self.pair_key(piece_ids[piece[:split]], piece_ids[piece[split:]]): i
            for piece, i in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self.pairs = pd.Index(list(merges))
        self.pair_results = np.array([*merges.values(), self.none], np.int32)

        # Record the character bigrams that occur within a piece. Merges never cross any other pair.
        bigrams = {(a, b) for piece in piece_ids for a, b in pairwise(piece)}
        bigrams = [
            (piece_ids[a], piece_ids[b])
            for a, b in bigrams
            if {a, b} <= piece_ids.keys()
        ]
        alphabet, alphabet_idx = np.unique(bigrams, return_inverse=True)
        self.letter_numbers = np.full(self.none + 1, len(alphabet), np.int32)
        self.letter_numbers[alphabet] = np.arange(len(alphabet))
        self.adjoins = np.zeros((len(alphabet) + 1,) * 2, np.bool_)
        self.adjoins[tuple(alphabet_idx.reshape(-1, 2).T)] = True

    def pair_key(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        """Pack two piece ids into a single integer key."""
        return left * (self.none + 1) + right

    @cached_property
    def merges(self) -> dict[int, int]:
        """A mapping from pair key to merged piece id."""
        return dict(zip(self.pairs.tolist(), self.pair_results.tolist()))

    @cached_property
    def piece_hashes(self) -> np.ndarray:
        """A deterministic 64-bit hash of each piece id."""
        return mix64(np.arange(self.none + 1, dtype=np.uint64))


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece BPE model, by default `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`.

    The file is only needed on the driver. Lossless decoding requires a model that has byte
    fallback pieces and does not normalise text.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
    )
    model = SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "ﬁ  A\t"
    prefix, unchanged, _ = (
        model.normalize(probe).replace(_SPACE_MARK, " ").partition(probe)
    )
    if not unchanged or not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} normalises text or lacks byte pieces, so it loses text"
        )

    ids = range(model.vocab_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
    piece_ids = {model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in normal_ids}
    surfaces = {i: piece.encode() for piece, i in piece_ids.items()}
    surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
    surfaces[model.unk_id()] = "�".encode()
    scores = [model.get_score(i) for i in ids]
    return Vocabulary(
        [surfaces.get(i, b"") for i in ids], scores, piece_ids, byte_ids, prefix
    )


class _Segmentation:
    """Text as a doubly linked list of pieces, each stored at the index of its first character."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        text: str,
        position_keys: np.ndarray,
        dropout: float,
    ):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ids = vocabulary.character_ids.take(code_points, mode="clip")
        self.pieces = np.append(ids, np.int32(vocabulary.none))
        self._vocabulary = vocabulary
        self._position_keys = position_keys
        self._skip_below = min(int(dropout * 2**64), 2**64 - 1)
        self._next = np.arange(1, len(ids) + 2)
        self._previous = np.arange(-1, len(ids))
        self._candidates = self._propose(slice(len(ids)), slice(1, None))

    def merge_all(self) -> None:
        """Split the text at boundaries no piece can cross and merge each span independently."""
        alphabet_idx = self._vocabulary.letter_numbers.take(self.pieces)
        adjacency = self._vocabulary.adjoins
        ends = (
            np.flatnonzero(
                ~adjacency.take(alphabet_idx[:-1] * len(adjacency) + alphabet_idx[1:])
            )
            + 1
        )
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for lower, upper in pairwise(_LENGTH_STEPS):
            span_idx = np.flatnonzero((lengths > lower) & (lengths <= upper))
            self._merge_side_by_side(starts[span_idx], lengths[span_idx], upper)
        for i in np.flatnonzero(lengths > _LENGTH_STEPS[-1]):
            self._merge_with_heap(int(starts[i]), int(ends[i]))

    def _propose(
        self, left: np.ndarray | slice, right: np.ndarray | slice
    ) -> np.ndarray:
        """Return each pair's merged piece id, or `none` if no merge exists or dropout skips it."""
        vocabulary = self._vocabulary
        keys = vocabulary.pair_key(
            self.pieces[left].astype(np.int64), self.pieces[right]
        )
        merged = vocabulary.pair_results.take(vocabulary.pairs.get_indexer(keys))
        draws = (
            self._position_keys[left] ^ vocabulary.piece_hashes.take(merged)
        ) * GOLDEN_RATIO_64
        merged[draws < self._skip_below] = vocabulary.none
        return merged

    def _join(self, left: np.ndarray | int) -> np.ndarray | int:
        """Merge the pieces at `left` with their successors and return the successors' positions."""
        right = self._next[left]
        new_next = self._next[right]
        self.pieces[left], self.pieces[right] = self._candidates[left], _MERGED_AWAY
        self._next[left], self._previous[new_next] = new_next, left
        return right

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short spans in vectorised steps, using one matrix row as each span's queue."""
        ranks = self._vocabulary.ranks
        columns = np.arange(width)
        queues = ranks.take(
            self._candidates.take(starts[:, None] + columns, mode="clip")
        )
        queues[columns >= lengths[:, None]] = ranks[-1]
        while len(starts):
            best = queues.argmin(axis=1)
            active = np.flatnonzero(
                queues.take(np.arange(0, queues.size, width) + best) < ranks[-1]
            )
            queues = queues.take(active, axis=0)
            starts = starts[active]
            best = best[active]
            flat_offsets = np.arange(0, queues.size, width) - starts
            left = starts + best
            rows_with_prev = np.flatnonzero(best)
            queues.put(self._join(left) + flat_offsets, ranks[-1])
            for pos, offset in (
                (left, flat_offsets),
                (self._previous[left[rows_with_prev]], flat_offsets[rows_with_prev]),
            ):
                self._candidates[pos] = merged = self._propose(pos, self._next[pos])
                queues.put(pos + offset, ranks.take(merged))

    def _merge_with_heap(self, start: int, end: int) -> None:
        """Merge one long span, using a heap to keep the running time near linear."""
        vocabulary = self._vocabulary
        pieces = self.pieces
        candidates = self._candidates
        none_id = vocabulary.none
        get_rank = vocabulary.ranks.item
        initial = enumerate(candidates[start:end].tolist(), start)
        heap = [
            (get_rank(merged), pos, merged)
            for pos, merged in initial
            if merged != none_id
        ]
        heapify(heap)
        while heap:
            _, left, merged = heappop(heap)
            if pieces.item(left) == _MERGED_AWAY or candidates.item(left) != merged:
                continue
            self._join(left)
            for pos in (left, self._previous.item(left)) if left > start else (left,):
                key = vocabulary.pair_key(
                    pieces.item(pos), pieces.item(self._next.item(pos))
                )
                candidates[pos] = merged = vocabulary.merges.get(key, none_id)
                draw = self._position_keys.item(pos) ^ vocabulary.piece_hashes.item(
                    merged
                )
                if (
                    merged != none_id
                    and draw * int(GOLDEN_RATIO_64) % 2**64 >= self._skip_below
                ):
                    heappush(heap, (get_rank(merged), pos, merged))


def _encode_chunk(
    vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    # End each text with an out-of-vocabulary separator so merges cannot cross document boundaries.
    texts = [(text and vocabulary.prefix + text) + _SPACE_MARK for text in texts]
    lengths = [len(text) for text in texts]
    offsets = lengths_to_offsets(lengths)
    joined = "".join(texts)
    position_seeds = np.repeat(keys - offsets[:-1], lengths) + np.arange(len(joined))
    segmentation = _Segmentation(
        vocabulary, joined, mix64(position_seeds.view(np.uint64)), dropout
    )
    segmentation.merge_all()
    segmentation.pieces[offsets[1:] - 1] = _MERGED_AWAY

    # Emit each piece at its first byte. Out-of-vocabulary characters fall back to one id per byte.
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    is_lead_byte = utf8_bytes & 0xC0 != 0x80
    char_idx = np.cumsum(is_lead_byte, dtype=np.int32) - 1
    pieces = segmentation.pieces.take(char_idx)
    token_starts = np.flatnonzero(
        (pieces == vocabulary.none) | (is_lead_byte & (pieces != _MERGED_AWAY))
    )
    ids = pieces[token_starts]
    unknown_idx = np.flatnonzero(ids == vocabulary.none)
    ids[unknown_idx] = vocabulary.byte_ids[utf8_bytes[token_starts[unknown_idx]]]
    return pa.ListArray.from_arrays(
        np.searchsorted(char_idx[token_starts], offsets), ids
    )


def _decode_chunk(vocabulary: Vocabulary, lists: pa.ListArray) -> list[str]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where((ids < 0) | (ids > vocabulary.none), vocabulary.none, ids)
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.surfaces.take(lookup_ids)), b""
    )
    texts = (utf8_bytes.decode(errors="replace") for utf8_bytes in joined.to_pylist())
    return [text.removeprefix(vocabulary.prefix) for text in texts]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Without dropout the ids match SentencePiece, except that a literal U+2581 is encoded as bytes
    so that it does not decode to a space. No shuffle is required.

    All rows are preserved regardless of length, and empty input gives empty output. Null or empty
    text produces no ids. Rows with the same text and key, including null keys, get the same ids.
    Existing columns with the output names are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> Columns:
        originals = texts.to_pylist()
        ids = _encode_chunk(vocabulary, originals, keys.to_numpy(), dropout)
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "round_trip": [
                a == b for a, b in zip(_decode_chunk(vocabulary, ids), originals)
            ],
        }

    inputs = [text_of(text_col), F.xxhash64(F.lit(seed), F.col(key_col).cast("string"))]
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_arrow_columns(docs, inputs, encode_batch, schema, chunk_size=1 << 18)


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each list of token ids into `text_col`, overwriting that column if it exists.

    Null lists and control ids decode to an empty string. Null ids, unknown ids and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def decode_batch(lists: pa.ListArray) -> Columns:
        return {text_col: _decode_chunk(vocabulary, lists)}

    return with_arrow_columns(
        encoded, [F.col(ids_col)], decode_batch, f"`{text_col}` string"
    )
