import random
from collections import Counter
from math import log10
from string import ascii_lowercase

import numpy as np
import pytest

from flowsift.llm import context_mixing, lm_scoring
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sentence

PREDICTORS = context_mixing.ContextPredictors()
TRAINING_TEXTS = [sentence(seed, 60) for seed in range(150)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(spark, TRAINING_TEXTS)
    return lm_scoring.fit_language_model(
        docs, predictors=PREDICTORS, max_broadcast_words=50
    )


def lowered(text):
    return (text or "").encode().lower()


def collect_scores(spark, model, texts):
    return sorted(lm_scoring.score_texts(make_documents(spark, texts), model).collect())


def test_baseline_matches_unigram_reference_for_broadcast_and_joined_words(
    spark, model
):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*lowered(text).split(), None]
    )
    texts = [
        *TRAINING_TEXTS[::9],
        sentence(999, 20_000),
        "w" * 40 + "a",
        *EDGE_CASE_TEXTS,
    ]
    for text, row in zip(texts, collect_scores(spark, model, texts), strict=True):
        token_counts = [counts[token] for token in [*lowered(text).split(), None]]
        expected = sum(
            log10((c + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert row.score == pytest.approx(
            -row.bits_per_byte * (len(lowered(text)) + 1) * log10(2)
        )


def test_distributed_counts_match_single_pass_counts(model):
    contexts, nibbles, n = PREDICTORS.cells(
        *PREDICTORS.count(list(map(lowered, TRAINING_TEXTS)))
    )
    keys, row_indices = np.unique(contexts, return_inverse=True)
    counts = np.zeros((len(keys), 16), np.int64)
    np.add.at(counts, (row_indices, nibbles), n)
    assert counts.sum() == 2 * len(PREDICTORS.orders) * sum(
        len(lowered(t)) + 1 for t in TRAINING_TEXTS
    )
    assert np.array_equal(keys, model.log_odds.value.keys)
    assert np.array_equal(
        context_mixing.to_log_odds(counts), model.log_odds.value.log_odds
    )


def iter_bit_contexts(text):
    data = context_mixing.END_MARKER * 5 + lowered(text) + context_mixing.END_MARKER
    for i in range(5, len(data)):
        bits = f"{data[i]:08b}"
        for bit_index, bit in enumerate(bits):
            yield [
                (data[i - order : i], bits[:bit_index], bit == "1")
                for order in (1, 2, 3, 5)
            ]


def test_predictions_use_exact_per_context_counts(spark):
    # Use synthetic random letters to get many distinct contexts.
    rng = random.Random(0)
    texts = ["".join(rng.choices(ascii_lowercase, k=100)) for _ in range(220)]
    counts = Counter(
        key for text in texts[:200] for keys in iter_bit_contexts(text) for key in keys
    )

    def reference_bits_per_byte(text):
        """Compute bits per byte with the mixer's initial weights (valid for the first block only)."""
        bit_counts = np.array(
            [
                [
                    (counts[*context, bit], counts[*context, not bit])
                    for *context, bit in keys
                ]
                for keys in iter_bit_contexts(text)
            ]
        )
        quantized_log_odds = np.rint(
            16 * np.log((bit_counts[..., 0] + 0.4) / (bit_counts[..., 1] + 0.4))
        ).clip(-127, 127)
        mixed_log_odds = np.average(
            quantized_log_odds / 16, axis=1, weights=[1, 4, 9, 25]
        )
        return np.log2(1 + np.exp(-mixed_log_odds)).sum() / (len(text) + 1)

    model = lm_scoring.fit_language_model(make_documents(spark, texts[:200]))
    bits_per_byte = [
        row.bits_per_byte for row in collect_scores(spark, model, texts[180:])
    ]
    assert bits_per_byte == pytest.approx(
        list(map(reference_bits_per_byte, texts[180:])), rel=1e-5
    )


@pytest.mark.parametrize("bound", [0, 500])
def test_joining_contexts_over_broadcast_limit_preserves_scores(spark, model, bound):
    capped_model = lm_scoring.fit_language_model(
        make_documents(spark, TRAINING_TEXTS), max_broadcast_contexts=bound
    )
    n_broadcast = len(capped_model.log_odds.value.keys)
    n_joined = capped_model.rare_contexts.count()
    assert (
        n_broadcast <= bound < n_joined == len(model.log_odds.value.keys) - n_broadcast
    )
    texts = [*TRAINING_TEXTS[::9], sentence(999, 5000), *EDGE_CASE_TEXTS]
    expected = [row.score for row in collect_scores(spark, model, texts)]
    assert [
        row.score for row in collect_scores(spark, capped_model, texts)
    ] == pytest.approx(expected, rel=1e-6)


def test_only_texts_with_rare_contexts_are_joined(spark, monkeypatch):
    texts = ["an everyday line"] * 64 + ["quartz jug"]
    docs = make_documents(spark, texts)
    joined_texts = []
    expected = [
        row.score
        for row in collect_scores(spark, lm_scoring.fit_language_model(docs), texts)
    ]
    capped_model = lm_scoring.fit_language_model(docs, max_broadcast_contexts=150)
    original_join = type(docs).join

    def spy_join(left, right, on=None, how=None):
        if "text" in left.columns and "rare" in right.columns:
            joined_texts.extend(row.text for row in left.collect())
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(docs), "join", spy_join)
    assert [
        row.score for row in collect_scores(spark, capped_model, texts)
    ] == pytest.approx(expected, rel=1e-6)
    assert joined_texts == ["quartz jug"]


def test_next_byte_probabilities_sum_to_one_after_mixer_update(model):
    rng = np.random.default_rng(0)
    shape = (len(PREDICTORS.orders), 1, 256, 8)
    mixer = context_mixing._Mixer(PREDICTORS.orders, 1)
    gates = np.ones((1, 256), int)
    mixer.step(rng.normal(10, 30, shape).astype(np.float32), gates)
    history = np.full(256, int.from_bytes(b"kale bad", "little"), np.uint64)
    inputs = PREDICTORS._inputs(history, np.arange(256), [model.log_odds.value])
    nats = mixer.step(inputs.astype(np.float32).reshape(shape), gates)
    assert np.exp(-nats.sum(axis=2)).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_prose_compresses_well_and_mixer_adapts_to_noise(spark, model):
    prose = sentence(777, 3000)
    # Shuffle the same characters to create synthetic noise.
    noise = "".join(random.Random(0).sample(prose, len(prose)))
    bits_per_byte = [
        row.bits_per_byte
        for row in collect_scores(spark, model, [prose, noise, noise[:120]])
    ]
    assert bits_per_byte[0] < 2.5 < 4.5 < bits_per_byte[1] < bits_per_byte[2]


def test_batched_costs_match_unbatched_costs(model):
    texts = [lowered(sentence(seed, 7 * seed)) for seed in range(50)]
    unbatched_costs = [
        PREDICTORS.costs([text], model.log_odds.value)[0] for text in texts
    ]
    assert PREDICTORS.costs(texts, model.log_odds.value) == pytest.approx(
        unbatched_costs, rel=1e-6
    )


def test_model_fit_on_empty_corpus_scores_eight_bits_per_byte(spark):
    model = lm_scoring.fit_language_model(
        make_documents(spark, []), predictors=PREDICTORS
    )
    (row,) = collect_scores(spark, model, ["two words"])
    assert row[1:5] == (3, 0, 0, 0.0) and row.bits_per_byte == pytest.approx(8)
