"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split
into equal-sized shards, so a skewed list spans several shards. Each query is routed to the shards that hold
its probed lists. There, `dimension_scan` scans one block of dimensions at a time, pruning most candidates
early and scoring the rest exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_offsets,
    concat_ranges,
)
from tallyboard.llm.dimension_scan import TopKNeighbours, Vectors, distance_tests
from tallyboard.llm.rows import column
from tallyboard.llm.tasks import Columns, map_batches, map_groups
from tallyboard.llm.vectors import (
    to_matrix,
    is_valid_vector,
    compute_norms_and_unit_vectors,
)
from tallyboard.operators.keys import (
    broadcast_if_small,
    broadcast_or_salted_join,
    take_first_per_key,
    union_by_name,
)
from tallyboard.storage.scratch import ScratchSpace

KMEANS_ITERATIONS = 8
SAMPLE_ROWS_PER_LIST = 8

# Approximate number of queries per shard scan task, and maximum number of vectors per segment.
QUERIES_PER_TASK = 1024
SEGMENT_ROWS = 1024


@dataclass(frozen=True)
class IndexPartitioning:
    """Rotation matrix and centroids broadcast to every task. Their size is bounded by the training sample."""

    rotation: np.ndarray
    centroids: np.ndarray

    def vectors(self, ids: pa.Array, vectors: pa.ListArray) -> Vectors:
        originals = to_matrix(vectors)
        norms, unit_vectors = compute_norms_and_unit_vectors(originals)
        return Vectors(
            ids.to_numpy(),
            originals,
            norms,
            (self.rotation @ unit_vectors.T).astype(np.float32),
        )

    def nearest_lists(self, vectors: pa.ListArray, count: int) -> np.ndarray:
        """Return the ids of the `count` lists with the nearest centroids for each vector, nearest first."""
        similarities = (
            compute_norms_and_unit_vectors(to_matrix(vectors))[1] @ self.centroids.T
        )
        if count == 1:
            return similarities.argmax(axis=1)[:, None]
        return np.argsort(-similarities, axis=1, kind="stable")[:, :count]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose `segments` are persisted in the cluster's shared directory."""

    partitioning: Broadcast[IndexPartitioning]
    list_offsets: np.ndarray
    shard_rows: int
    segments: DataFrame

    @property
    def lists(self) -> int:
        return len(self.list_offsets) - 1

    @property
    def dimensions(self) -> int:
        return len(self.partitioning.value.rotation)


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters that control the number of results and the trade-off between recall and speed."""

    k: int = 20
    probes: int | None = None
    """Number of lists scanned per query. If None, it is tuned to reach `target_recall` on a sample of the queries."""
    target_recall: float = 0.97
    sample_queries: int = 200
    block_size: int = 16
    significance: float = 0.001
    """Per-test probability of pruning a candidate that would have narrowly made the top k."""
    skip_own: bool = True
    """Whether to exclude the indexed vector with the same id as the query."""


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 32_768,
    shard_rows: int = 16_384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors, fitting the centroids on at most `sample_rows` of them, sampled by id hash.

    The number of lists is the square root of the vector count, provided the sample is large enough.
    Vectors are excluded if they are null, empty or zero, have a null or non-finite component, have a null id,
    or do not have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    spark = embeddings.sparkSession
    rng = np.random.default_rng(seed)
    with ScratchSpace(spark) as scratch:
        valid_vectors = scratch.keep(
            _select_valid_vectors(embeddings, id_col, vector_col)
        )
        dimension_counts = valid_vectors.groupBy(
            F.size("vector").alias("length")
        ).count()
        dimensions, num_vectors = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = valid_vectors.where(F.size("vector") == dimensions)

        sample = (
            _sample_by_hash(vectors, sample_rows, seed)
            .toArrow()["vector"]
            .combine_chunks()
        )
        unit_vectors = (
            compute_norms_and_unit_vectors(to_matrix(sample))[1]
            if num_vectors
            else np.ones((1, 1))
        )
        num_lists = max(
            1, min(math.isqrt(num_vectors), len(unit_vectors) // SAMPLE_ROWS_PER_LIST)
        )
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        partitioning = spark.sparkContext.broadcast(
            IndexPartitioning(rotation, _spherical_k_means(unit_vectors, num_lists))
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for segment in _split_into_segments(batches):
                list_ids = partitioning.value.nearest_lists(
                    segment["vector"], 1
                ).ravel()
                yield [*segment.columns, list_ids]

        assigned = scratch.keep(
            map_batches(vectors, assign_lists, f"{vectors.schema.toDDL()}, list int")
        )
        sizes = np.zeros(num_lists, np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            sizes[list_id] = size
        offsets = lengths_to_offsets(sizes)

        def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                list_ids = batch["list"].to_numpy()
                hashes = splitmix64(batch["id"].to_numpy().view(np.uint64)) >> 1
                yield [
                    *batch.columns,
                    (offsets[list_ids] + hashes.view(np.int64) % sizes[list_ids])
                    // shard_rows,
                ]

        def build_segments(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[Columns]:
            for segment in _split_into_segments(
                batch[start:stop] for start, stop in pairwise(bounds)
            ):
                columns = partitioning.value.vectors(
                    segment["id"], segment["vector"]
                ).columns.ravel()
                arrays = segment["id"], columns, segment["vector"].flatten()
                yield [
                    segment["shard"][:1],
                    segment["list"][:1],
                    *(to_list_array(flat, [len(flat)]) for flat in arrays),
                ]

        sharded = map_batches(
            assigned, assign_shards, f"{assigned.schema.toDDL()}, shard long"
        )
        schema = f"shard long, list int, ids array<long>, columns array<float>, vector {dict(vectors.dtypes)['vector']}"
        segments = ScratchSpace(spark).keep(
            map_groups(sharded, ["shard", "list"], build_segments, schema, ["id"])
        )
    return VectorIndex(partitioning, offsets, shard_rows, segments)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank` (from 1), `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, and ties go to the smaller
    id. A query scans additional lists until it has enough candidates, so all candidates are returned if
    there are fewer than `k`. Queries that `build_index` would exclude produce no rows, and queries are
    deduplicated by id. Other columns are ignored, and empty input produces an empty result.
    """
    if config.k < 1:
        raise ValueError("k must be positive")
    with ScratchSpace(queries.sparkSession) as scratch:
        valid_queries = scratch.keep(
            _select_valid_vectors(queries, id_col, vector_col).where(
                F.size("vector") == index.dimensions
            )
        )
        num_probes = config.probes or _estimate_num_probes(
            index, valid_queries, config, scratch
        )
        neighbours = _scan_index(
            index, valid_queries, config, num_probes, config.significance, scratch
        )
        return ScratchSpace(queries.sparkSession).keep(neighbours.drop("list"))


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the fraction of the true nearest neighbours, computed by brute force, that appear in `neighbours`.

    Recall is measured on `config.sample_queries` queries, sampled independently of those used to tune the probes.
    """
    with ScratchSpace(queries.sparkSession) as scratch:
        valid_queries = _select_valid_vectors(queries, id_col, vector_col).where(
            F.size("vector") == index.dimensions
        )
        ground_truth = _scan_index(
            index,
            _sample_by_hash(valid_queries, config.sample_queries, seed=2),
            config,
            index.lists,
            0.0,
            scratch,
        )
        hits = ground_truth.join(
            neighbours.selectExpr("query_id", "vec_id", "1 AS hit"),
            ["query_id", "vec_id"],
            "left",
        )
        return hits.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    return take_first_per_key(
        vectors.where(F.isnotnull("id") & is_valid_vector("vector")), ["id"], ["vector"]
    )


def _sample_by_hash(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the `size` vectors with the smallest id hashes, pre-filtering so that few rows reach the final task."""
    unit_hash = F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5
    return (
        vectors.where(unit_hash * vectors.count() <= 2 * size + 100)
        .orderBy(unit_hash, "id")
        .limit(size)
    )


def _split_into_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, SEGMENT_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, SEGMENT_ROWS)
    )


def _spherical_k_means(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit unit-length centroids, initialized from the first rows. The input must already be in random order."""
    centroids = unit_vectors[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / SEGMENT_ROWS)
        ):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = compute_norms_and_unit_vectors(sums[is_nonzero])[1]
    return centroids


def _estimate_num_probes(
    index: VectorIndex, queries: DataFrame, config: SearchConfig, scratch: ScratchSpace
) -> int:
    """Estimate the number of probes needed to reach the target recall, using brute-force search on a query sample."""
    sample = scratch.keep(_sample_by_hash(queries, config.sample_queries, seed=1))
    ground_truth = (
        _scan_index(index, sample, config, index.lists, 0.0, scratch)
        .select("query_id", "list")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    sample_table = sample.toArrow().sort_by("id")
    list_ranks = np.argsort(
        index.partitioning.value.nearest_lists(
            sample_table["vector"].combine_chunks(), index.lists
        ),
        axis=1,
    )
    query_rows = np.searchsorted(
        sample_table["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return (
        int(
            np.quantile(
                list_ranks[query_rows, ground_truth["list"].to_numpy()],
                config.target_recall,
                method="higher",
            )
        )
        + 1
    )


def _scan_index(
    index: VectorIndex,
    queries: DataFrame,
    config: SearchConfig,
    num_probes: int,
    significance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each query's ranked neighbours, along with the `list` each one was found in."""
    partitioning = index.partitioning
    offsets = index.list_offsets
    shard_rows = index.shard_rows
    pruning_tests = distance_tests(index.dimensions, config.block_size, significance)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sizes = np.diff(offsets)
        first_shard = offsets[:-1] // shard_rows
        shard_counts = np.where(
            sizes > 0, (offsets[1:] - 1) // shard_rows - first_shard + 1, 0
        )
        for batch in _split_into_segments(batches):
            ranked_lists = partitioning.value.nearest_lists(batch["vector"], len(sizes))
            candidates_before = (
                np.cumsum(sizes[ranked_lists], axis=1) - sizes[ranked_lists]
            )
            rows, list_ranks = np.nonzero(
                (np.arange(len(sizes)) < num_probes) | (candidates_before <= config.k)
            )
            list_ids = ranked_lists[rows, list_ranks]
            shards = concat_ranges(first_shard[list_ids], shard_counts[list_ids])
            probe_indices = lengths_to_row_indices(shard_counts[list_ids])
            order = np.lexsort((shards, rows[probe_indices]))
            rows = rows[probe_indices][order]
            list_ids = list_ids[probe_indices][order]
            shards = shards[order]
            bounds = find_run_offsets(rows, shards)
            yield [
                *batch.take(rows[bounds[:-1]]).columns,
                shards[bounds[:-1]],
                to_list_array(list_ids, np.diff(bounds)),
            ]

    def scan_groups(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, stop in pairwise(bounds):
            group = batch[start:stop]
            query_batch = group[: group["list"].null_count]
            segments = group[group["list"].null_count :]
            if query_batch.num_rows:
                query_vectors = partitioning.value.vectors(
                    query_batch["id"], query_batch["vector"]
                )
                yield _scan_shard(
                    query_vectors, query_batch["lists"], segments, config, pruning_tests
                )

    routed = scratch.keep(
        map_batches(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, shard long, lists array<int>",
        )
    )
    salt_counts = scratch.keep(
        routed.groupBy("shard").agg(
            F.expr(f"ceil(count(*) / {QUERIES_PER_TASK}) AS ways")
        )
    )
    routed = broadcast_or_salted_join(routed, salt_counts, "shard", spread_by=["id"])
    routed = routed.withColumn("turn", F.expr("pmod(xxhash64(id), ways)"))
    replicas = index.segments.join(broadcast_if_small(salt_counts), "shard").selectExpr(
        "*", "ids[0] AS id", "explode(sequence(0L, ways - 1)) AS turn"
    )
    schema = "query_id long, vec_id long, score double, list int"
    candidates = map_groups(
        union_by_name([routed, replicas]),
        ["shard", "turn"],
        scan_groups,
        schema,
        ["list", "id"],
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list"
    ).where(f"rank <= {config.k}")


def _scan_shard(
    queries: Vectors,
    probed_lists: pa.ListArray,
    segments: pa.RecordBatch,
    config: SearchConfig,
    pruning_tests: list,
) -> Columns:
    """Return each query's top k in one shard, scanning its nearest list first to tighten pruning for the others."""
    top_k = TopKNeighbours(queries, config.k, pruning_tests, config.skip_own)
    probe_counts = probed_lists.value_lengths().to_numpy()
    list_ids = probed_lists.flatten().to_numpy()
    query_rows = lengths_to_row_indices(probe_counts)
    is_nearest = concat_ranges(0, probe_counts) == 0
    for mask in (is_nearest, ~is_nearest):
        selected_lists = list_ids[mask]
        selected_queries = query_rows[mask]
        for row, list_id in enumerate(segments["list"].to_pylist()):
            matching_queries = selected_queries[selected_lists == list_id]
            if len(matching_queries):
                ids, columns, flat = (
                    segments[name][row].values.to_numpy()
                    for name in ("ids", "columns", "vector")
                )
                originals = flat.astype(np.float64).reshape(len(ids), -1)
                norms, _ = compute_norms_and_unit_vectors(originals)
                top_k.scan(
                    matching_queries,
                    Vectors(ids, originals, norms, columns.reshape(-1, len(ids))),
                    list_id,
                )
    is_filled = top_k.scores > -np.inf
    return [
        queries.ids[np.nonzero(is_filled)[0]],
        top_k.ids[is_filled],
        top_k.scores[is_filled],
        top_k.lists[is_filled],
    ]
