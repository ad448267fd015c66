"""Test vector similarity grouping against a brute-force pairwise comparison in double precision."""

import math

import numpy as np
import pytest

from shoptrail.llm import embeddings
from shoptrail.llm.arrays import normalize_rows
from shoptrail.llm.embeddings import QuantisedVectors, find_similar_vector_groups
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vector_with_cosine(vector, cosine, rng):
    unit = normalize_rows(vector)
    noise = rng.normal(size=len(vector))
    return cosine * unit + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise @ unit) * unit
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_near_threshold_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_BLOCK_CODES", 24 * 150)
    monkeypatch.setattr(embeddings, "_PRODUCT_ROWS", 64)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(200, 24))
    near_threshold = [
        make_vector_with_cosine(vector, 0.9 + rng.choice([-1e-9, 1e-9]), rng) * 50
        for vector in base_vectors
    ]
    cluster = [make_vector_with_cosine(base_vectors[0], 0.95, rng) for _ in range(200)]
    vectors = rng.permutation(
        [
            *base_vectors,
            *near_threshold,
            *cluster,
            *[base_vectors[1]] * 100,
            *cluster[:20],
        ]
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert_rows_equal(
        find_similar_vector_groups(
            table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
        ),
        expected,
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vector_rows = [
        (20, [1e300, 1e300]),
        *[(21, [1e-300, 1e-300])] * 2,
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    groups_df = find_similar_vector_groups(
        with_conflicting_columns(
            table(
                spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors), *valid_vector_rows]
            )
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
    assert_rows_equal(
        groups_df,
        [*singletons, (20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False)],
    )


@pytest.mark.parametrize("dimensions", [1, 2, 64, 2000])
def test_cosine_bounds_are_tight_upper_bounds(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = np.vstack(
        [rng.normal(size=(150, dimensions)), rng.standard_cauchy((150, dimensions))]
    )
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    slack = (
        QuantisedVectors.of(vectors).cosine_bounds(np.arange(300), np.arange(300))
        - cosines
    )
    assert slack.min() >= 0 and slack[:150, :150].max() < 0.03
