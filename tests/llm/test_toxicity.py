"""Toxicity classifier tests. All insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from flowsift.llm import toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    sentence,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Grobnik!", "snarfle", "go away"]


def text(seed):
    phrase = INSULTS[seed % 3] if seed % 5 == 0 else ["far away", "go on"][seed % 2]
    return f"{sentence(seed, 20)} {phrase} {sentence(-seed - 1000, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [f"a quiet village snarfle {i}" for i in range(40)]
    texts = [*map(text, range(600)), *near_duplicates, "spam " * 5000]
    labels = [(i, int(i % 5 == 0 or i >= 600)) for i in range(len(texts))] + [
        (1, 1),
        (2, None),
    ]
    return toxicity.fit_toxicity(
        make_documents(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )


def collect_scores(spark, model, texts):
    return collect_column(
        toxicity.score_toxicity(make_documents(spark, texts), model), "score"
    )


def test_both_class_models_are_valid_distributions_in_every_context(model):
    word_ids = np.arange(-1, len(model.words))
    for previous_id in word_ids[::37]:
        probabilities = model.probabilities(
            np.full_like(word_ids, previous_id), word_ids
        )
        assert probabilities.min() > 0
        assert probabilities.sum(axis=0, dtype=float) == pytest.approx([1, 1], abs=1e-5)


def test_classifies_held_out_texts_by_toxic_unigrams_and_bigrams(spark, model):
    held_out_seeds = range(700, 900)
    predictions = (
        np.array(collect_scores(spark, model, map(text, held_out_seeds))) >= 0.5
    )
    is_toxic = np.array(held_out_seeds) % 5 == 0
    assert predictions[is_toxic].all() and predictions[~is_toxic].mean() < 0.02


def test_near_duplicates_and_repetition_do_not_make_benign_words_toxic(spark, model):
    assert max(collect_scores(spark, model, ["a quiet village", "spam " * 300])) < 0.5


def test_toxicity_evidence_accumulates_in_large_corpus(spark):
    def make_text(i):
        correlated_word = "blarg" if i % 9 == 0 or i % 5 < 2 else ""
        toxic_phrase = "utter zonkle" if i % 9 == 0 else ""
        return (
            f"{sentence(i, 20)} {correlated_word} {sentence(-i - 1, 5)} {toxic_phrase}"
        )

    labels_df = table(spark, [(i, int(i % 9 == 0)) for i in range(9000)], LABELS_SCHEMA)
    model = toxicity.fit_toxicity(
        make_documents(spark, map(make_text, range(9000))), labels_df
    )
    word_ids = model.words.get_indexer(
        toxicity.tokenize(pa.array(["blarg zonkle ba"]))[0][:-1]
    )
    benign_probs, toxic_probs = model.probabilities(np.full(3, -1), word_ids).T
    correlated_ratio, phrase_word_ratio, neutral_ratio = toxic_probs / benign_probs
    assert (
        correlated_ratio > 1.5
        and phrase_word_ratio > 1.5
        and neutral_ratio == pytest.approx(1, abs=0.1)
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = sentence(5000, 50_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [clean_text, clean_text + " ba grobnik" * 1000]
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_texts_are_not_toxic_and_null_is_treated_as_empty(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.5 for score in scores) and scores[0] == scores[1]


def test_scores_default_to_half_without_labels(spark):
    model = toxicity.fit_toxicity(
        make_documents(spark, EDGE_CASE_TEXTS), table(spark, [], LABELS_SCHEMA)
    )
    assert set(collect_scores(spark, model, EDGE_CASE_TEXTS)) == {0.5}
