import math

import numpy as np
import pytest

from tallyboard.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from tests.llm.samples import (
    reference_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
FOREST_CONFIG = ForestConfig(leaf_size=20, miss_rate=1e-7)


def test_separation_probability_at_threshold_matches_simulation():
    config = ForestConfig()
    projection_a, noise = np.random.default_rng(0).standard_normal((2, 400_000))
    projection_b = (
        config.threshold * projection_a + math.sqrt(1 - config.threshold**2) * noise
    )
    is_separated = (np.minimum(projection_a, projection_b) < -config.spill) & (
        np.maximum(projection_a, projection_b) > config.spill
    )
    assert is_separated.mean() == pytest.approx(config.parting_chance, rel=0.03)
    assert config.trees(0) == 1 < config.trees(5) < config.trees(15)


def test_routing_limits_leaf_size_and_spills_vectors_near_hyperplanes():
    vectors = np.random.default_rng(1).standard_normal((2000, 32))
    row_indices, leaf_ids = FOREST_CONFIG.route(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), depth=5
    )
    assert 1.2 < len(row_indices) / len(vectors) / FOREST_CONFIG.trees(5) < 1.8
    assert np.unique(leaf_ids, return_counts=True)[1].max() < len(vectors) / 5


def test_neighbor_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((60, 16))
    clustered_vectors = centroids[
        rng.integers(60, size=300)
    ] + 0.25 * rng.standard_normal((300, 16))
    dense_cluster = centroids[0] + 0.02 * rng.standard_normal((150, 16))
    vectors = np.vstack(
        [
            clustered_vectors * rng.uniform(0.1, 9, (300, 1)),
            dense_cluster,
            np.tile(centroids[1], (30, 1)),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(
        table(spark, SCHEMA, rows), FOREST_CONFIG, within="label"
    )
    assert collect_rows(result_df) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    rows += [
        (30, [1e300, 1e300], 0),
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
    ]
    actual = collect_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(table(spark, SCHEMA, rows)), within="label"
        )
    )
    assert actual == [
        *((n, 0, n, True) for n in (*range(14), 20, 21, 22)),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).count() == 0
