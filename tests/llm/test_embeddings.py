import numpy as np
import pytest

from flowsift.llm.embeddings import find_near_duplicate_vectors
from flowsift.llm.quantization import Quantizer
from tests.llm.corpus import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search(spark, vectors, **kwargs):
    df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return sorted(map(tuple, find_near_duplicate_vectors(df, **kwargs).collect()))


def build_similarity_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_dense_cluster_with_small_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    background = rng.normal(size=(300, 30))
    cluster = background[0] + 0.1 * rng.normal(size=(200, 30))
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:20], 3 * background[100:150]])
    )
    adjacency = build_similarity_adjacency(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]
    assert search(spark, vectors, block_size=64, sample_size=300) == expected


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(2000, 64)))
    tangents = rng.normal(size=(2000, 64))
    tangents = l2_normalize(
        tangents - (tangents * points).sum(axis=1, keepdims=True) * points
    )
    cosines = rng.uniform(0.89, 0.91, size=(2000, 1))
    vectors = np.vstack([points, cosines * points + np.sqrt(1 - cosines**2) * tangents])
    actual = np.array([row[1] for row in search(spark, vectors)])
    expected = build_similarity_adjacency(vectors).sum(1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_lookup_table_distances_match_decoded_vector_distances():
    points = l2_normalize(np.random.default_rng(2).normal(size=(1500, 16)))
    quantizer = Quantizer.fit(points, n_lists=4, cosine=0.9, recall=0.99)
    list_ids, codes, error = quantizer.encode(points)
    in_first_list = list_ids[:, 0] == 0
    subvectors = [
        codebook[indices]
        for codebook, indices in zip(quantizer.codebooks, codes[in_first_list].T)
    ]
    decoded = quantizer.centres[0] + np.hstack(subvectors)
    expected = np.square(decoded[:, None] - points[:9]).sum(axis=2)
    actual = quantizer.squared_distances(0, codes[in_first_list], points[:9])
    assert actual == pytest.approx(expected, abs=1e-5)
    assert error[in_first_list] == pytest.approx(
        np.linalg.norm(decoded - points[in_first_list], axis=1), abs=1e-5
    )


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = list(
        enumerate([[1e200, 1e200], [1e-200, 1e-200], [1.0, 1.0, 0.0], *invalid])
    )
    result_df = find_near_duplicate_vectors(
        table(spark, [*rows, (None, [1.0, 1.0])], SCHEMA)
    )
    singletons = {(i, 0, i, True) for i in (*range(2, 10), None)}
    assert set(map(tuple, result_df.collect())) == {
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    }
