import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm.dimension_scan import Vectors, distance_tests, prune_candidates
from tallyboard.llm.neighbours import (
    SearchConfig,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.samples import table, with_clashing_columns
from tests.support import collect_rows

SCHEMA = "vec_id long, embedding array<float>"


def random_unit_vectors(count, seed):
    vectors = np.random.default_rng(seed).standard_normal((count, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Vectors(
        np.arange(count), vectors, np.ones(count), vectors.T.astype(np.float32)
    )


def test_distance_test_rejection_rate_matches_significance_level():
    partial_squared_norms = np.cumsum(
        random_unit_vectors(100_000, 0).originals ** 2, axis=1
    )
    for _, stop, threshold in distance_tests(64, 16, 0.01)[:-1]:
        assert (partial_squared_norms[:, stop - 1] > threshold).mean() == pytest.approx(
            0.01, rel=0.15
        )


def test_prunes_most_candidates_early_and_keeps_near_neighbours():
    queries = random_unit_vectors(100, 1)
    candidates = random_unit_vectors(2000, 2)
    min_scores = np.full(100, 0.35)
    tests = distance_tests(64, 16, 0.001)
    assert (
        len(prune_candidates(queries, candidates, min_scores, tests[:3])[0])
        < 0.15 * 100 * 2000
    )
    near_pairs = set(
        zip(*np.nonzero(queries.originals @ candidates.originals.T >= 0.35))
    )
    assert (
        len(
            near_pairs
            & set(zip(*prune_candidates(queries, candidates, min_scores, tests)))
        )
        >= 0.99 * len(near_pairs)
        > 100
    )


def test_recall_against_brute_force_with_varying_norms_and_skewed_cluster(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((1400, 40)) * rng.uniform(0.5, 2, (1400, 1))
    vectors = np.vstack(
        [base_vectors, base_vectors[0] + 0.05 * rng.standard_normal((700, 40))]
    ).astype(np.float32)
    embeddings = table(spark, SCHEMA, enumerate(vectors.tolist()))
    queries = embeddings.where("vec_id % 10 = 0")
    config = SearchConfig(k=10, sample_queries=100)
    index = build_index(embeddings, sample_rows=500, shard_rows=300)
    neighbours_df = find_nearest_neighbours(index, queries, config)

    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, neighbour)
        for query in range(0, 2100, 10)
        for neighbour in np.argsort(-scores[query])[:10]
    }
    rows = collect_rows(neighbours_df)
    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, 2100, 10) for rank in range(1, 11)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [scores[query, neighbour] for query, _, neighbour, _ in rows], rel=1e-12
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    recall = len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in rows}
    ) / len(ground_truth)
    assert recall >= 0.9
    assert measure_recall(index, queries, neighbours_df, config) == pytest.approx(
        recall, abs=0.03
    )
    shard_sizes = [
        size
        for _, size in index.segments.groupBy("shard")
        .agg(F.sum(F.size("ids")))
        .collect()
    ]
    assert sum(shard_sizes) == 2100 and max(shard_sizes) < 400


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        (4, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (1, [-1.0, 5.0]),
        (None, [9.0, 0.0]),
    ]
    embeddings = with_clashing_columns(
        table(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id >= 4"), SearchConfig(probes=1)
    )
    assert collect_rows(neighbours_df) == [
        (4, 1, 2, 2.0),
        (4, 2, 3, 2.0),
        (4, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    assert find_nearest_neighbours(build_index(empty_df), empty_df).count() == 0
