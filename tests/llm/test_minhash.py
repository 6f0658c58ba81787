import random
from itertools import combinations

import numpy as np
import pytest

from flowsift.llm import minhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_connected_components,
    table,
    words,
)


def brute_force_deduplicate(texts, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(s), components[i], components[i] == i)
        for i, s in enumerate(shingle_sets)
    ]


def apply_random_edits(seed, tokens, n_edits):
    rng, edited = random.Random(seed), list(tokens)
    for position in rng.sample(range(0, len(edited), 12), n_edits):
        edited[position] = "edit"
    return " ".join(edited)


@pytest.mark.parametrize(
    "block_shingles", [1 << 19, 1200], ids=["whole", "split into tiles"]
)
def test_near_duplicate_groups_match_brute_force(spark, block_shingles):
    base = words(0, 130)
    long = words(1, 30_000)
    chain = words(2, 200)
    borderline = words(3, 24)
    texts = [apply_random_edits(seed, base, 1 + seed % 5) for seed in range(70)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 100, 6)]
    texts += [
        " ".join(tokens)
        for tokens in (long, long[50:], borderline, borderline[:21], borderline[4:])
    ]
    texts += [
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    docs = make_documents(spark, texts)
    groups_df = minhash.find_near_duplicate_groups(
        docs, 0.85, block_shingles=block_shingles
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_deduplicate(texts, 85)


def test_documents_sharing_only_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    passage = words(0, 150)
    texts = [" ".join(passage + words(seed, 60)) for seed in range(1, 150)]
    # These are almost entirely the shared passage, so they are near-duplicates only of each other.
    texts += [" ".join([*passage, f"end{i}"]) for i in range(3)]
    compared_ids = set()
    original_crossing_tiles = minhash._CandidateSearch._crossing_tiles

    def spy_crossing_tiles(search, assignments_df):
        compared_ids.update(row.id for row in assignments_df.collect())
        return original_crossing_tiles(search, assignments_df)

    monkeypatch.setattr(minhash._CandidateSearch, "_crossing_tiles", spy_crossing_tiles)
    hasher = minhash.CirculantMinHash(bands=2, rows=1)
    docs = make_documents(spark, texts)
    groups_df = minhash.find_near_duplicate_groups(
        docs, hasher=hasher, block_shingles=600
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_deduplicate(texts, 80)
    assert compared_ids == {149, 150, 151}


def test_signature_is_minimum_under_each_circular_shift_of_permutation():
    hasher = minhash.CirculantMinHash(bands=4, rows=3, universe=64, seed=5)
    rng = np.random.RandomState(5)
    initial_perm = rng.permutation(64)
    circulant_perm = rng.permutation(64)
    shingles = np.array([3, 17, 40, 63], np.uint64)
    expected = [
        np.roll(circulant_perm, -k)[initial_perm[shingles]].min() for k in range(12)
    ]
    assert hasher.signature(shingles).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    hasher = minhash.CirculantMinHash(bands=400, rows=5)
    shingles = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    match_rate = np.mean(
        hasher.signature(shingles[:2400]) == hasher.signature(shingles[600:])
    )
    assert match_rate == pytest.approx(0.6, abs=0.04)


def test_intersections_are_exact_for_rare_and_common_shingles():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.unique(rng.integers(0, 9000, 3000)).astype(np.uint64) for _ in range(30)
    ]
    expected = [[len(np.intersect1d(a, b)) for b in shingle_sets] for a in shingle_sets]
    assert np.array_equal(
        minhash.intersection_sizes(shingle_sets), np.triu(expected, 1)
    )


def test_deduplicates_large_group_and_identical_rows(spark):
    base = " ".join(words(0, 60))
    rows = [(i, f"{base} {i % 3000}", "x") for i in range(5, 6000)]
    rows += [(1, "twice", "y"), (1, "twice", "y"), (None, base, "z"), (2, None, None)]
    docs = table(spark, rows, "doc_id long, text string, kept string")
    deduplicated_df = minhash.keep_one_per_group(
        docs, minhash.find_near_duplicate_groups(docs)
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        rows[-3],
        rows[-1],
        rows[0],
        rows[-2],
    ]
