from itertools import pairwise, product

import numpy as np
import pytest

from flowsift.llm import chain_crf, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    sentence,
    table,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    """Generate a line of synthetic spam."""
    return ["$$$ ", " | ", "!! "][seed % 3].join(words(seed, 12)).upper()


def text(seed):
    make_line = junk if seed % 4 == 0 else sentence
    return "\n".join(make_line(100 * seed + i) for i in range(1 + seed % 5))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
    ]
    docs = make_documents(spark, map(text, range(300)))
    return quality.fit_quality(docs, table(spark, labels, LABELS_SCHEMA))


def test_crf_marginals_match_brute_force():
    emissions = np.random.default_rng(0).normal(size=10)
    lengths = [3, 1, 6]
    expected = []
    for chain in np.split(emissions, [3, 4]):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [p @ chain + 1.3 * sum(a == b for a, b in pairwise(p)) for p in paths]
        )
        expected += list(weights @ paths / weights.sum())
    assert chain_crf.marginals(emissions, np.array(lengths), 1.3) == pytest.approx(
        expected
    )


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(12, 3)), rng.integers(0, 2, 12), np.array([5, 1, 6]))
    params = rng.normal(size=4)
    loss, gradient = chain_crf.negative_log_likelihood(params, *data)
    perturbed_losses = [
        chain_crf.negative_log_likelihood(params + step, *data)[0]
        for step in 1e-6 * np.eye(4)
    ]
    assert gradient == pytest.approx((perturbed_losses - loss) / 1e-6, abs=1e-4)


def test_classifies_held_out_documents_correctly(spark, model):
    held_out_seeds = range(200, 300)
    scores = collect_column(
        quality.score_quality(make_documents(spark, map(text, held_out_seeds)), model),
        "score",
    )
    assert [score >= 0.7 for score in scores] == [i % 4 > 0 for i in held_out_seeds]


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [*map(sentence, range(1500)), *map(junk, range(1500))]
    row = quality.score_quality(
        make_documents(spark, ["\n".join(lines)]), model
    ).first()
    assert min(row.line_scores[:1495]) > 0.9 and max(row.line_scores[1505:]) < 0.1
    weights = [len(line) + 1 for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=weights))


def test_edge_case_texts_are_scored_and_null_is_treated_as_empty(spark, model):
    scores = collect_column(
        quality.score_quality(make_documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scores[-2]


def test_scores_default_to_half_without_labels(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    model = quality.fit_quality(docs, table(spark, [], LABELS_SCHEMA))
    assert set(collect_column(quality.score_quality(docs, model), "score")) == {0.5}
