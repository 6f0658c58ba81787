"""Score document quality line by line with a conditional random field (CRF).

Each line is classified as good or bad from its surface features and those of its two neighbours.
The document score is the length-weighted mean of each line's probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.llm import chain_crf
from flowsift.llm.frames import Columns, with_arrow_columns, text_of
from flowsift.llm.labelled import sample_labelled_docs
from flowsift.llm.words import lengths_to_offsets, split_words, to_utf8_bytes
from flowsift.sources.scratch import materialize

# Byte-level character classes. Non-ASCII letters count as lowercase to avoid bias against any script.
_LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE, _SYMBOL, _CONTINUATION = _KINDS = range(
    8
)
_CHAR_CLASS_BYTES = {
    _LOWER: ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    _UPPER: ascii_uppercase.encode(),
    _DIGIT: digits.encode(),
    _BLANK: b" \t\n\v\f\r",
    _STOP: b".!?",
    _PAUSE: b",;:'\"()-",
    _CONTINUATION: bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CHAR_CLASS = bytes(
    next((k for k, v in _CHAR_CLASS_BYTES.items() if b in v), _SYMBOL)
    for b in range(256)
)


def _extract_line_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-line features, roughly in [0, 1], and line lengths including the newline."""
    data = b"\n".join([*lines, b""])
    byte_values, char_classes = (
        np.frombuffer(d, np.uint8) for d in (data, data.translate(_BYTE_TO_CHAR_CLASS))
    )
    byte_lengths = np.array([len(line) + 1 for line in lines], np.int64)
    offsets = lengths_to_offsets(byte_lengths)
    byte_to_line = np.repeat(np.arange(len(lines)), byte_lengths)
    class_counts = np.bincount(
        byte_to_line * len(_KINDS) + char_classes, minlength=len(lines) * len(_KINDS)
    )
    class_counts = class_counts.reshape(-1, len(_KINDS))[:, :_CONTINUATION]
    line_lengths = class_counts.sum(axis=1)

    def count_per_line(line_numbers: np.ndarray) -> np.ndarray:
        return np.bincount(line_numbers, minlength=len(lines))

    is_punct = (char_classes >= _STOP) & (char_classes <= _SYMBOL)
    repeated_punct = count_per_line(
        byte_to_line[1:][is_punct[1:] & (byte_values[1:] == byte_values[:-1])]
    )
    words = split_words(lines)
    word_to_line = words.text_numbers
    n_words = np.maximum(words.per_text, 1)
    line_word_keys = np.sort(word_to_line << 32 | (words.hashes >> 32).view(np.int64))
    repeated_words = count_per_line(
        line_word_keys[1:][line_word_keys[1:] == line_word_keys[:-1]] >> 32
    )
    features = [
        np.sqrt(class_counts / line_lengths[:, None]),
        np.sqrt(repeated_punct / line_lengths),
        np.log(line_lengths) / 8,
        np.log(line_lengths / n_words) / 3,
        count_per_line(word_to_line[words.lengths == 1]) / n_words,
        count_per_line(word_to_line[(words.lengths > 1) & (words.lengths <= 3)])
        / n_words,
        repeated_words / n_words,
        char_classes[offsets[:-1]] == _UPPER,
        char_classes[np.maximum(offsets[1:] - 2, offsets[:-1])] == _STOP,
        words.per_text == 0,
    ]
    return np.column_stack(features).astype(np.float32), line_lengths


def _split_lines(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    lines_by_text = [
        text.replace(b"\r\n", b"\n").split(b"\n") for text in to_utf8_bytes(texts)
    ]
    return [line for lines in lines_by_text for line in lines], np.array(
        list(map(len, lines_by_text))
    )


def _add_neighbour_features(features: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """Append previous and next line deltas, first and last line flags, and a bias term."""
    offsets = lengths_to_offsets(n_lines)
    prev_delta, next_delta = (
        np.roll(features, shift, axis=0) - features for shift in (1, -1)
    )
    prev_delta[offsets[:-1]] = next_delta[offsets[1:] - 1] = 0
    flags = np.zeros((len(features), 3), features.dtype)
    flags[offsets[:-1], 0] = flags[offsets[1:] - 1, 1] = flags[:, 2] = 1
    return np.hstack([features, prev_delta, next_delta, flags])


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line and neighbour features, and the coupling between adjacent labels."""

    weights: tuple[float, ...]
    coupling: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_docs: int = 8_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit the CRF on up to `max_docs` whole labelled documents, totalling at most `max_lines` lines.

    Each line inherits its document's label (1 for good). Every fourth document is concatenated with
    the previous one so the model also sees transitions between good and bad lines. Features are
    computed on the executors, so no text is collected to the driver. Null and conflicting labels
    are ignored, and duplicates count once. With no labelled text, the model scores everything 0.5.
    """

    def featurize_batch(texts: pa.Array) -> Columns:
        lines, n_lines = _split_lines(texts)
        features, _ = _extract_line_features(lines)
        flat_features = pa.ListArray.from_arrays(
            lengths_to_offsets(n_lines) * features.shape[1], features.ravel()
        )
        return {"n_lines": n_lines, "features": flat_features}

    sample_df = sample_labelled_docs(
        docs, labels, label_col, max_docs, id_col, text_col
    )
    features_df = materialize(
        with_arrow_columns(
            sample_df,
            [F.col("text")],
            featurize_batch,
            "n_lines long, features array<float>",
        )
        .filter(F.col("n_lines") <= max_lines)
        .select(
            F.xxhash64("text", "label").alias("draw"), "label", "n_lines", "features"
        )
    )
    selected_keys_df = (
        features_df.select(
            "draw", F.sum("n_lines").over(Window.orderBy("draw")).alias("so_far")
        )
        .filter(F.col("so_far") <= max_lines)
        .select("draw")
    )
    train_table = (
        features_df.join(F.broadcast(selected_keys_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )

    n_lines = train_table["n_lines"].to_numpy()
    n_features = _extract_line_features([b""])[0].shape[1]
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    chain_lengths = np.add.reduceat(
        n_lines, np.flatnonzero(np.arange(len(n_lines)) % 4 != 3)
    )
    weights, coupling = chain_crf.fit(
        _add_neighbour_features(features.astype(np.float64), chain_lengths),
        np.repeat(train_table["label"].to_numpy(), n_lines).astype(np.float64),
        chain_lengths,
        penalty,
    )
    return QualityModel(tuple(weights.tolist()), coupling)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `line_scores` and their length-weighted mean `score`, from 0 (low quality) to 1 (high).

    Scoring uses only the text, without truncation or a shuffle. All rows are preserved, including
    duplicates, and empty input returns no rows. Null or empty text is treated as one blank line.
    Existing columns with the output names are overwritten.
    """
    weights = np.array(model.weights)

    def score_batch(texts: pa.Array) -> Columns:
        lines, n_lines = _split_lines(texts)
        features, line_lengths = _extract_line_features(lines)
        unary_scores = np.einsum(
            "lf,f->l", _add_neighbour_features(features, n_lines), weights
        )
        line_scores = chain_crf.marginals(unary_scores, n_lines, model.coupling)
        offsets = lengths_to_offsets(n_lines)
        weighted_sums, doc_lengths = np.add.reduceat(
            [line_scores * line_lengths, line_lengths], offsets[:-1], axis=1
        )
        return {
            "score": weighted_sums / doc_lengths,
            "line_scores": pa.ListArray.from_arrays(offsets, line_scores),
        }

    return with_arrow_columns(
        docs,
        [text_of(text_col)],
        score_batch,
        "score double, line_scores array<double>",
    )
