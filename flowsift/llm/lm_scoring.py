"""Score texts with a byte-level context-mixing model and a word unigram baseline.

Both models are trained on the full text of every document, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowsift.llm.context_mixing import (
    NUM_TREE_NODES,
    ContextOdds,
    ContextPredictors,
    to_log_odds,
)
from flowsift.llm.frames import (
    BATCH_BYTES,
    Columns,
    with_arrow_columns,
    iter_chunk_slices,
    find_frequency_cutoff,
    broadcast_if_small,
    text_of,
    limit_arrow_batch_size,
)
from flowsift.llm.words import lengths_to_offsets, split_words, to_utf8_bytes
from flowsift.operators.bloom import CANDIDATE, mark_candidates
from flowsift.sources.scratch import materialize

_LARGE_CHUNK_BYTES = 2 * BATCH_BYTES
_NGRAM_CHUNK_BYTES = BATCH_BYTES // 4
_NGRAMS_PER_FLUSH = 1 << 20
_NGRAMS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model returned by `fit_language_model`.

    The broadcast variables are bounded by the `max_broadcast_*` parameters. The remaining data
    grows with the corpus and stays in DataFrames: `rare_contexts` (`context`, `log_odds`) and
    `rare_words` (`word`, `n`).
    """

    predictors: ContextPredictors
    log_odds: Broadcast
    rare_contexts: DataFrame
    frequent_words: Broadcast
    rare_words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _LARGE_CHUNK_BYTES):
            texts = batch["text"][chunk]
            hashes = np.concatenate(
                [
                    split_words(to_utf8_bytes(texts[s])).hashes
                    for s in iter_chunk_slices(texts)
                ]
            )
            words, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": words, "n": counts})


def _fit_log_odds(texts: DataFrame, predictors: ContextPredictors) -> DataFrame:
    """Return one (`context`, `n`, `log_odds`) row per context that occurs in the texts."""

    def to_record_batches(ngram_counts: tuple[np.ndarray, ...]) -> list[pa.RecordBatch]:
        history, next_bytes, counts = ngram_counts
        columns = {
            "history": history.view(np.int64),
            "byte": next_bytes.view(np.int8),
            "n": counts,
        }
        return pa.table(columns).to_batches(_NGRAMS_PER_BATCH)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _NGRAM_CHUNK_BYTES):
                chunk_counts = predictors.count(
                    _to_lowercase_bytes(batch["text"][chunk])
                )
                totals = (
                    predictors.total([totals, chunk_counts]) if totals else chunk_counts
                )
                if len(totals[0]) > _NGRAMS_PER_FLUSH:
                    yield from to_record_batches(totals)
                    totals = None
        if totals:
            yield from to_record_batches(totals)

    def expand_to_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history, next_bytes, counts = (
                column.to_numpy() for column in batch.columns
            )
            cells = predictors.cells(
                history.view(np.uint64), next_bytes.view(np.uint8), counts
            )
            yield pa.record_batch(dict(zip(("context", "nibble", "n"), cells)))

    def compute_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy().reshape(-1, 16)
            offsets = NUM_TREE_NODES * np.arange(len(counts) + 1)
            trees = pa.ListArray.from_arrays(offsets, to_log_odds(counts).ravel())
            yield pa.record_batch(
                {
                    "context": batch["context"],
                    "n": counts.sum(axis=1),
                    "log_odds": trees,
                }
            )

    nibble_sums = (
        F.sum(F.when(F.col("nibble") == i, F.col("n")).otherwise(0)) for i in range(16)
    )
    return (
        texts.mapInArrow(count_ngrams, "history long, byte tinyint, n long")
        .groupBy("history", "byte")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(expand_to_contexts, "context long, nibble tinyint, n long")
        .groupBy("context")
        .agg(F.array(*nibble_sums).alias("counts"))
        .mapInArrow(compute_log_odds, "context long, n long, log_odds array<tinyint>")
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return [text.lower() for text in to_utf8_bytes(texts)]


def _build_context_odds(contexts: pa.Array, log_odds: pa.Array) -> ContextOdds:
    keys, first_idx = np.unique(contexts.to_numpy(), return_index=True)
    return ContextOdds(
        keys,
        pc.list_flatten(log_odds).to_numpy().reshape(-1, NUM_TREE_NODES)[first_idx],
    )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    predictors: ContextPredictors = ContextPredictors(),
    max_broadcast_words: int = 1 << 20,
    max_broadcast_contexts: int = 1 << 20,
) -> LanguageModel:
    """Fit both models by counting byte contexts and words across all documents.

    Up to `max_broadcast_words` of the most frequent words and `max_broadcast_contexts` of the most
    frequent contexts (23 bytes each) are broadcast, so scoring never shuffles hot keys. The rest
    are looked up with a join; scores do not depend on the split. Null text is treated as empty,
    and duplicate rows are each counted. Empty input gives a uniform initial byte distribution.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text_of(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, n long")
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, n_distinct = word_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    is_frequent_word = F.col("n") >= find_frequency_cutoff(
        word_counts, F.col("n"), max_broadcast_words
    )
    contexts = materialize(_fit_log_odds(texts, predictors))
    is_frequent_context = F.col("n") >= find_frequency_cutoff(
        contexts, F.col("n"), max_broadcast_contexts
    )
    log_odds = _build_context_odds(
        *contexts.where(is_frequent_context).drop("n").toArrow().columns
    )
    n_texts = docs.count()
    return LanguageModel(
        predictors=predictors,
        log_odds=sc.broadcast(log_odds),
        rare_contexts=contexts.where(~is_frequent_context).drop("n"),
        frequent_words=sc.broadcast(
            word_counts.where(is_frequent_word).toArrow().combine_chunks()
        ),
        rare_words=word_counts.where(~is_frequent_word),
        n_texts=n_texts,
        n_tokens=n_words + n_texts,
        n_distinct=n_distinct + (n_texts > 0),
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores bytes and frequent words within a task and emits the remaining words for a join."""

    predictors: ContextPredictors
    log_odds: Broadcast
    frequent_words: Broadcast

    @cached_property
    def _gains(self) -> tuple[pd.Index, np.ndarray]:
        """The frequent-word index and each word's log10 probability ratio to an unseen word.

        A trailing 0 is the gain for words missing from the index.
        """
        table = self.frequent_words.value
        gains = np.log10(2 * table["n"].to_numpy() + 1)
        return pd.Index(table["word"].to_numpy()), np.append(gains, 0)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        word_index, gains = self._gains
        words = split_words(to_utf8_bytes(texts))
        hashes = words.hashes.view(np.int64)
        text_idx = words.text_numbers
        positions = word_index.get_indexer(hashes)
        return (
            words.per_text,
            np.bincount(text_idx, gains[positions], len(texts)),
            np.bincount(text_idx[positions < 0], minlength=len(texts)),
            hashes[positions < 0],
        )

    def _bits(self, texts: pa.Array, rare_contexts: pa.Array) -> np.ndarray:
        # Sort by length so each vectorised batch has as few idle lanes as possible.
        order = np.argsort(-pc.binary_length(texts).to_numpy())
        texts, bits = texts.take(order), np.empty(len(texts))
        for chunk in iter_chunk_slices(texts, _NGRAM_CHUNK_BYTES):
            rare_odds = _build_context_odds(
                *rare_contexts.take(order[chunk]).flatten().flatten()
            )
            lowercased = _to_lowercase_bytes(texts[chunk])
            bits[order[chunk]] = self.predictors.costs(
                lowercased, self.log_odds.value, rare_odds
            )
        return bits

    def __call__(self, texts: pa.Array, rare_contexts: pa.Array) -> Columns:
        chunk_stats = (self._words(texts[chunk]) for chunk in iter_chunk_slices(texts))
        n_words, gain, n_unmatched, unmatched_words = map(
            np.concatenate, zip(*chunk_stats)
        )
        return {
            "n_bytes": pc.binary_length(texts),
            "bits": self._bits(texts, rare_contexts),
            "n_words": n_words,
            "gain": gain,
            "others": pa.ListArray.from_arrays(
                lengths_to_offsets(n_unmatched), unmatched_words
            ),
        }


def _with_rare_contexts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `rare` column with the model rows for each text's non-broadcast contexts.

    The join key is a hash of the text. Collisions are harmless, as the extra rows are never used.
    Texts that need no rare contexts bypass the join and are scored without a shuffle.
    """
    null_contexts = F.lit(None).cast(ArrayType(model.rare_contexts.schema))
    if model.rare_contexts.isEmpty():
        return texts.withColumn("rare", null_contexts)
    predictors = model.predictors
    log_odds = model.log_odds

    def find_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                keys_per_text, keys = predictors.missing(
                    _to_lowercase_bytes(batch["text"][chunk]), log_odds.value
                )
                digests = np.repeat(batch["digest"][chunk].to_numpy(), keys_per_text)
                yield pa.record_batch({"digest": digests, "context": keys})

    texts = texts.withColumn("digest", F.xxhash64("text"))
    contexts_by_digest = materialize(
        texts.select("digest", "text")
        .mapInArrow(find_missing_contexts, "digest long, context long")
        .join(model.rare_contexts, "context")
        .dropDuplicates(["digest", "context"])
        .groupBy("digest")
        .agg(F.collect_list(F.struct("context", "log_odds")).alias("rare"))
    )
    marked = mark_candidates(texts, contexts_by_digest, F.col("digest"))
    joined = marked.where(CANDIDATE).join(contexts_by_digest, "digest", "left")
    non_candidates = marked.where(~F.col(CANDIDATE)).withColumn("rare", null_contexts)
    return non_candidates.unionByName(joined).drop("digest", CANDIDATE)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its score under both models and its baseline vocabulary coverage.

    `score` is the context-mixing log10 probability of the bytes plus an end-of-text marker.
    `bits_per_byte` is the corresponding cross-entropy, counting the marker as one byte.
    `base_score` is the log10 probability of the `n_tokens` tokens (words plus the marker) under
    the unigram model with add-0.5 smoothing. `n_known` is the number of those tokens seen in
    training, and `train_tokens` is the total number of training tokens.

    Null text is treated as empty, so only its marker is scored. Texts are never truncated. Rows
    with null or duplicate ids are preserved, and empty input gives empty output. Other columns are
    ignored.
    """
    scorer = _Scorer(model.predictors, model.log_odds, model.frequent_words)
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    schema = "n_bytes long, bits double, n_words long, gain double, others array<long>"
    inputs = [F.col("text"), F.col("rare")]
    partial_scores = materialize(
        with_arrow_columns(
            _with_rare_contexts(texts, model),
            inputs,
            scorer,
            schema,
            _LARGE_CHUNK_BYTES,
        )
        .drop("text", "rare")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = materialize(
        partial_scores.select("row", F.explode("others").alias("word"))
        .join(model.rare_words, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(2 * F.col("n") + 1)).alias("rare_gain"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_known = (
        F.col("n_words") - F.size("others") + F.col("n_rare") + int(model.n_texts > 0)
    )
    unseen_log_prob = log10(0.5 / (model.n_tokens + 0.5 * (model.n_distinct + 1)))
    gain = F.col("gain") + F.col("rare_gain") + log10(2 * model.n_texts + 1)
    return (
        partial_scores.join(broadcast_if_small(rare_word_stats), "row", "left")
        .fillna(0, ["n_rare", "rare_gain"])
        .select(
            F.col("id").alias(id_col),
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            (n_tokens * unseen_log_prob + gain).alias("base_score"),
            (-F.col("bits") * log10(2)).alias("score"),
            (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        )
    )
