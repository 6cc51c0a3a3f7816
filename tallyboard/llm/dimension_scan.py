"""Inverted list scanning with adaptive dimension sampling (Gao and Long, SIGMOD 2023).

After a random rotation, the first d of D dimensions account for a Beta(d / 2, (D - d) / 2) fraction of
any squared distance. After each block of dimensions, a candidate is pruned early if, at the given
significance level, its partial distance is too large for it to enter the query's current top k.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

# While more than this fraction of pairs is active, a dense matrix product is cheaper than indexing each pair.
DENSE_SCAN_THRESHOLD = 0.05

# Allows for float32 rounding error in squared distances between unit vectors.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Vectors:
    """A batch of query or candidate vectors."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    """The rotated unit vectors, one row per dimension, so that each block of dimensions is contiguous."""

    def pick(self, rows: np.ndarray) -> Vectors:
        return Vectors(
            self.ids[rows],
            self.originals[rows],
            self.lengths[rows],
            self.columns[:, rows],
        )


@cache
def distance_tests(
    dimensions: int, block_size: int, significance: float
) -> list[tuple[int, int, float]]:
    """Return each block's dimension range and the critical fraction of squared distance accumulated by its end."""
    tests = []
    grid = (np.arange(20_000) + 0.5) / 20_000
    for start in range(0, dimensions, block_size):
        stop = min(start + block_size, dimensions)
        max_fraction = 1.0
        if significance and stop + 1 < dimensions:
            log_density = (stop / 2 - 1) * np.log(grid) + (
                (dimensions - stop) / 2 - 1
            ) * np.log1p(-grid)
            cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
            max_fraction = float(
                grid[
                    np.searchsorted(
                        cumulative_mass, (1 - significance) * cumulative_mass[-1]
                    )
                ]
            )
        tests.append((start, stop, max_fraction))
    return tests


def prune_candidates(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    tests: list[tuple[int, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, candidate) pairs whose inner product may reach the query's minimum score."""
    # Convert each minimum score to the equivalent squared distance between unit vectors.
    cosines = np.clip(
        np.outer(min_scores / queries.lengths, 1 / candidates.lengths), -2, 2
    )
    radii = (2 + ROUNDING_TOLERANCE - 2 * cosines).astype(np.float32)
    distances = np.zeros_like(radii)
    is_active = radii >= 0
    remaining_tests = iter(tests)
    for start, stop, max_fraction in remaining_tests:
        query_block = queries.columns[start:stop]
        candidate_block = candidates.columns[start:stop]
        distances += (-2 * query_block.T) @ candidate_block
        distances += np.square(query_block).sum(axis=0)[:, None]
        distances += np.square(candidate_block).sum(axis=0)
        is_active &= distances <= max_fraction * radii + ROUNDING_TOLERANCE
        if np.count_nonzero(is_active) < DENSE_SCAN_THRESHOLD * is_active.size:
            break

    pairs = np.flatnonzero(is_active)
    rows, columns = np.divmod(pairs, is_active.shape[1])
    distances = distances.ravel()[pairs]
    radii = radii.ravel()[pairs]
    for start, stop, max_fraction in remaining_tests:
        diffs = (
            queries.columns[start:stop, rows] - candidates.columns[start:stop, columns]
        )
        distances += np.square(diffs).sum(axis=0)
        is_active = distances <= max_fraction * radii + ROUNDING_TOLERANCE
        rows = rows[is_active]
        columns = columns[is_active]
        distances = distances[is_active]
        radii = radii[is_active]
    return rows, columns


class TopKNeighbours:
    """The running top `k` candidates per query, ranked by exact inner product with ties broken by smaller id."""

    PAIRS_AT_ONCE = 8192

    def __init__(
        self,
        queries: Vectors,
        k: int,
        tests: list[tuple[int, int, float]],
        exclude_self: bool,
    ) -> None:
        self._queries = queries
        self._tests = tests
        self._skip_own = exclude_self
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.lists = np.zeros(self.scores.shape, np.int32)

    def scan(self, rows: np.ndarray, candidates: Vectors, list_id: int) -> None:
        """Update the top k of the queries in `rows` with the candidates from one inverted list."""
        queries = self._queries.pick(rows)
        min_scores = self.scores[rows, -1]
        query_idx, candidate_idx = prune_candidates(
            queries, candidates, min_scores, self._tests
        )
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), self.PAIRS_AT_ONCE):
            chunk = slice(start, start + self.PAIRS_AT_ONCE)
            scores[chunk] = (
                queries.originals[query_idx[chunk]]
                * candidates.originals[candidate_idx[chunk]]
            ).sum(axis=1)
        is_eligible = scores >= min_scores[query_idx]
        if self._skip_own:
            is_eligible &= queries.ids[query_idx] != candidates.ids[candidate_idx]
        self._merge(
            rows[query_idx[is_eligible]],
            scores[is_eligible],
            candidates.ids[candidate_idx[is_eligible]],
            list_id,
        )

    def _merge(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, list_id: int
    ) -> None:
        unique_rows = np.unique(rows)
        k = self.scores.shape[1]
        list_ids = np.append(self.lists[unique_rows], np.full(len(rows), list_id))
        rows = np.append(np.repeat(unique_rows, k), rows)
        scores = np.append(self.scores[unique_rows], scores)
        ids = np.append(self.ids[unique_rows], ids)
        order = np.lexsort((ids, -scores, rows))
        top_k = order[np.searchsorted(rows[order], unique_rows)[:, None] + np.arange(k)]
        self.scores[unique_rows], self.ids[unique_rows], self.lists[unique_rows] = (
            scores[top_k],
            ids[top_k],
            list_ids[top_k],
        )
