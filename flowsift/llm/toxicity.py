"""Classify text as toxic or ordinary using two Kneser-Ney bigram models with shared backoff counts.

Toxic documents are mostly ordinary text, and independently fitted models differ by chance on every
rare n-gram. That noise outweighs the few discriminative n-grams, so each unigram and bigram count
is interpolated from the pooled count toward the class-specific count as evidence of a class
difference grows. The backoff mass freed by discounting is shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.chain_crf import sigmoid
from flowsift.llm.frames import (
    Columns,
    with_arrow_columns,
    iter_chunk_slices,
    find_frequency_cutoff,
    text_of,
)
from flowsift.llm.labelled import sample_labelled_docs
from flowsift.llm.words import (
    combine_hashes,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from flowsift.sources.scratch import materialize

_CLASSES = ("ordinary", "toxic")
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# End-of-text token, also used as the context for a text's first word.
_BOUNDARY_TOKEN = 0
_MIN_ODDS = 1000


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word hashes with a boundary token after each text, and per-text token counts."""
    words = split_words(
        [
            t.translate(_PUNCTUATION_TO_SPACE)
            for t in to_utf8_bytes(pc.utf8_lower(texts))
        ]
    )
    end_offsets = lengths_to_offsets(words.per_text)[1:]
    return (
        np.insert(words.hashes.view(np.int64), end_offsets, _BOUNDARY_TOKEN),
        words.per_text + 1,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Interpolated Kneser-Ney tables with one column per class (ordinary, toxic).

    P(word | previous) = `direct`[bigram] + `backoff`[previous] * `continuation`[word]. The last row
    of each table is the fallback for entries missing from `words` or `pairs`. `prior` is the prior
    log odds that a text is toxic.
    """

    words: pd.Index
    pairs: pd.Index
    direct: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray
    prior: float

    def probabilities(self, prev_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return P(word | previous) per class, given indices into `words` (-1 if out of vocabulary)."""
        bigram_idx = self.pairs.get_indexer(_bigram_keys(prev_idx, word_idx))
        backoff_probs = self.backoff.take(prev_idx, axis=0) * self.continuation.take(
            word_idx, axis=0
        )
        return self.direct.take(bigram_idx, axis=0) + backoff_probs


def _bigram_keys(prev_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
    return (prev_idx << 32) + word_idx


def _extract_distinct_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bigrams deduplicated within each text, so repetition does not inflate the counts.

    `is_new` flags the first occurrence of a word in its text.
    """
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            tokens, n_tokens = tokenize(batch["text"][chunk])
            columns = {
                name: np.roll(tokens, i)
                for i, name in enumerate(("word", "previous", "left"))
            }
            columns["left"][columns["previous"] == _BOUNDARY_TOKEN] = _BOUNDARY_TOKEN
            for name in ("label", "source"):
                columns[name] = np.repeat(batch[name][chunk].to_numpy(), n_tokens)
            doc_bigram_keys = combine_hashes(
                [
                    columns[name].view(np.uint64)
                    for name in ("source", "previous", "word")
                ]
            )
            doc_word_keys = combine_hashes(
                [columns[name].view(np.uint64) for name in ("source", "word")]
            )
            columns["is_new"] = ~pd.Index(doc_word_keys).duplicated()
            del columns["source"]
            yield pa.record_batch(columns).filter(
                ~pd.Index(doc_bigram_keys).duplicated()
            )


def _count_ngrams(sample_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return unigram continuation counts (distinct predecessors) and bigram counts, by class."""
    bigrams_df = materialize(
        sample_df.withColumn("source", F.xxhash64("text"))
        .mapInArrow(
            _extract_distinct_bigrams,
            "word long, previous long, left long, label int, is_new boolean",
        )
        .groupBy("previous", "word")
        .agg(
            F.count("*").alias("shared"),
            *(
                F.count_if(F.col("label") == i).alias(name)
                for i, name in enumerate(_CLASSES)
            ),
            F.count_if("is_new").alias("first_uses"),
            F.size(F.collect_set("left")).alias("contexts"),
        )
    )
    # Each bigram adds its count to its first word's context total, and one predecessor to its second.
    contributions_df = bigrams_df.selectExpr(
        "previous AS word", "shared AS as_context"
    ).unionByName(bigrams_df, allowMissingColumns=True)
    unigrams_df = materialize(
        contributions_df.groupBy("word").agg(
            *(
                F.count_if(F.col(name) > 0).alias(name)
                for name in ("shared", *_CLASSES)
            ),
            *(F.sum(name).alias(f"in_{name}") for name in _CLASSES),
            F.sum("first_uses").alias("documents"),
            F.sum("as_context").alias("as_context"),
        )
    )
    return unigrams_df, bigrams_df


def _collect_most_frequent(
    counts_df: DataFrame, count_col: str, max_rows: int, *sort_cols: str
) -> pd.DataFrame:
    min_count = max(2, find_frequency_cutoff(counts_df, F.col(count_col), max_rows))
    return (
        counts_df.where(F.col(count_col) >= min_count)
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_cols))
    )


def _estimate_class_association(
    class_counts: pd.DataFrame,
    doc_counts: pd.Series,
    context_counts: pd.Series,
    class_priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a confidence weight for each n-gram's class counts, and its lift for each class.

    The confidence is the probability that the classes differ, from a likelihood ratio against the
    class priors with a multiple-testing correction. One document's weight always stays pooled, so
    a single text gives zero confidence and no class assigns an n-gram zero probability.

    The effective sample size is the smaller of the document and left-context counts, plus that
    amount again for each further tenfold increase in documents. A few duplicates of a passage
    therefore add little, while a common phrase found in very many documents still counts.
    """
    class_probs = class_counts.to_numpy(float)
    class_probs = class_probs / class_probs.sum(axis=1, keepdims=True)
    kl_divergence = (
        class_probs * np.log(np.where(class_probs > 0, class_probs / class_priors, 1))
    ).sum(axis=1)
    n_documents = doc_counts.to_numpy(int)
    n_independent = np.minimum(n_documents, context_counts.to_numpy(int))
    n_effective = n_independent * (1 + np.log10(n_documents / n_independent))
    association_prob = sigmoid(
        n_effective * kl_divergence
        - np.log(np.bincount(n_independent)[n_independent] + _MIN_ODDS)
    )
    return (association_prob * (1 - 1 / n_documents))[
        :, None
    ], class_probs / class_priors


def _smooth_counts(
    counts: pd.DataFrame,
    weight: np.ndarray,
    class_priors: np.ndarray,
    discount: float,
    lift: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Interpolate discounted class counts, at the pooled scale, with pooled counts times `lift`."""
    scaled_counts = (
        np.maximum(counts[list(_CLASSES)].to_numpy() - discount, 0) / class_priors
    )
    return weight * scaled_counts + (1 - weight) * lift * (
        counts[["shared"]].to_numpy() - discount
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_docs: int = 16_000,
    max_entries: int = 500_000,
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit both class models on the full text of at most `max_docs` labelled documents.

    Counts are aggregated in Spark. Of the n-grams seen at least twice, the most frequent are
    collected to the driver, up to `max_entries` each for unigrams and bigrams. Pruned counts go to
    the shared backoff mass. Null and conflicting labels are ignored, and duplicates count once.
    If either class has no text, the two models are identical.
    """
    sample_df = sample_labelled_docs(
        docs, labels, label_col, max_docs, id_col, text_col
    )
    unigrams_df, bigrams_df = _count_ngrams(sample_df)

    def compute_total_and_priors(counts_df: DataFrame) -> tuple[int, np.ndarray]:
        sums = (
            counts_df.agg(*(F.sum(name) for name in ("shared", *_CLASSES)))
            .fillna(0)
            .first()
        )
        class_totals = np.array(sums[1:]) + 1
        return sums[0], class_totals / class_totals.sum()

    (n_bigrams, unigram_priors), (_, bigram_priors) = compute_total_and_priors(
        unigrams_df
    ), compute_total_and_priors(bigrams_df)
    _, doc_priors = compute_total_and_priors(
        bigrams_df.where(F.col("word") == _BOUNDARY_TOKEN)
    )
    unigrams = _collect_most_frequent(unigrams_df, "as_context", max_entries, "word")
    bigrams = _collect_most_frequent(
        bigrams_df, "shared", max_entries, "previous", "word"
    )
    vocab = pd.Index(unigrams["word"])
    bigrams = bigrams[bigrams["previous"].isin(vocab) & bigrams["word"].isin(vocab)]
    prev_idx = vocab.get_indexer(bigrams["previous"])
    word_idx = vocab.get_indexer(bigrams["word"])
    oov_row = np.zeros((1, len(_CLASSES)))
    vocab_size = len(vocab) + 1

    class_counts = unigrams[[f"in_{name}" for name in _CLASSES]]
    unigram_weight, lift = _estimate_class_association(
        class_counts, unigrams["documents"], unigrams["shared"], bigram_priors
    )
    smoothed_lift = 1 + np.vstack([unigram_weight * (lift - 1), oov_row])
    continuation = np.vstack(
        [_smooth_counts(unigrams, unigram_weight, unigram_priors, discount), oov_row]
    )
    # This floor dominates the probability of words with few predecessors, so apply the lift to it too.
    continuation += (
        smoothed_lift
        * (max(n_bigrams, 1) - (unigrams["shared"] - discount).sum())
        / vocab_size
    )

    # A bigram with no class evidence of its own falls back to the lift of its second word.
    class_counts = bigrams[list(_CLASSES)]
    bigram_weight, _ = _estimate_class_association(
        class_counts, bigrams["shared"], bigrams["contexts"], bigram_priors
    )
    smoothed_counts = _smooth_counts(
        bigrams, bigram_weight, bigram_priors, discount, smoothed_lift[word_idx]
    )
    retained_mass = np.bincount(prev_idx, bigrams["shared"] - discount, vocab_size)
    backoff_mass = np.append(unigrams["as_context"], 1) - retained_mass
    total_mass = np.column_stack(
        [
            np.bincount(prev_idx, column, vocab_size) + backoff_mass
            for column in smoothed_counts.T
        ]
    )
    return ToxicityModel(
        words=vocab,
        pairs=pd.Index(_bigram_keys(prev_idx, word_idx)),
        direct=np.vstack([smoothed_counts / total_mass[prev_idx], oov_row]).astype(
            np.float32
        ),
        backoff=(backoff_mass[:, None] / total_mass).astype(np.float32),
        continuation=(continuation / continuation.sum(axis=0)).astype(np.float32),
        prior=log(doc_priors[1] / doc_priors[0]),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    reference_length: float = 100.0,
) -> DataFrame:
    """Add the mean per-token log likelihood for each class and a toxicity `score` from 0 to 1.

    `ordinary_likelihood` and `toxic_likelihood` are in nats. The score is the probability that the
    text is toxic, with its log odds normalised to `reference_length` tokens. It is 0.5 when both
    classes are equally likely, and does not saturate just because a text is long.

    Scoring uses only the text, without truncation or a shuffle. All rows are preserved, including
    duplicates, and empty input returns no rows. Null or empty text is treated as a single boundary
    token. Existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> Columns:
        tokens, n_tokens = tokenize(texts)
        word_idx = model.words.get_indexer(tokens)
        log_probs = np.log(model.probabilities(np.roll(word_idx, 1), word_idx))
        ordinary_ll, toxic_ll = (
            np.add.reduceat(
                log_probs.T, lengths_to_offsets(n_tokens)[:-1], 1, np.float64
            )
            / n_tokens
        )
        return {
            "ordinary_likelihood": ordinary_ll,
            "toxic_likelihood": toxic_ll,
            "score": sigmoid(
                reference_length * (toxic_ll - ordinary_ll + model.prior / n_tokens)
            ),
        }

    schema = "ordinary_likelihood double, toxic_likelihood double, score double"
    return with_arrow_columns(docs, [text_of(text_col)], score_batch, schema)
