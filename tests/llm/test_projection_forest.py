import math

import numpy as np

from gaugebook.llm.projection_forest import ForestConfig, near_duplicate_vectors
from tests.llm.corpus import (
    row_multiset,
    make_dataframe,
    brute_force_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_chains_duplicates_and_dense_cluster_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((60, 24))
    neighbours = rotate_to_cosine(base_vectors, 0.9501, rng)
    dense_cluster = rotate_to_cosine(np.tile(base_vectors[0], (120, 1)), 0.975, rng)
    vectors = np.vstack(
        [
            base_vectors,
            neighbours,
            rotate_to_cosine(neighbours, 0.96, rng),
            rotate_to_cosine(base_vectors, 0.9499, rng),
            dense_cluster,
            dense_cluster[:9],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    expected = brute_force_components(ids, lambda a, b: adjacency[a, b])
    config = ForestConfig(miss_rate=1e-7, leaf_rows=16)
    actual = near_duplicate_vectors(
        make_dataframe(spark, zip(ids, vectors.tolist()), SCHEMA), config
    )
    assert row_multiset(actual) == row_multiset(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in zip(ids, expected)
    )


def test_recall_at_threshold_in_deep_trees(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((2000, 64))
    vectors = make_dataframe(
        spark,
        enumerate(
            np.vstack(
                [base_vectors, rotate_to_cosine(base_vectors, 0.9501, rng)]
            ).tolist()
        ),
        SCHEMA,
    )
    assert (
        near_duplicate_vectors(vectors, ForestConfig(leaf_rows=64))
        .filter("n_links = 1")
        .count()
        >= 0.999 * 4000
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [-1.0, 1.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, None)
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert row_multiset(
        near_duplicate_vectors(
            with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
        )
    ) == row_multiset(expected)


def test_empty_input(spark):
    assert near_duplicate_vectors(make_dataframe(spark, [], SCHEMA)).isEmpty()
