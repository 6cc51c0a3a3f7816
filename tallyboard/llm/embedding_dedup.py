"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane, and vectors close to the hyperplane
spill into both children. The hyperplane is derived from the seed and the node's path, so any task
can route a vector without storing the trees. Vectors are compared exactly within each leaf. Each pair
is counted only in its first shared leaf, so edges are counted and merged into components without
materializing the full edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import to_list_array, splitmix64
from tallyboard.llm.linking import (
    assign_tiles,
    map_to_component_ids,
    find_connected_components,
)
from tallyboard.llm.rows import column
from tallyboard.llm.tasks import Columns, split_batch_evenly, map_batches, map_groups
from tallyboard.llm.vectors import (
    to_matrix,
    is_valid_vector,
    compute_norms_and_unit_vectors,
)
from tallyboard.operators.keys import broadcast_or_salted_join, take_first_per_key
from tallyboard.storage.scratch import ScratchSpace

# Size of the pool of random hyperplanes shared by all tree nodes.
NUM_HYPERPLANES = 4096

# Leaves larger than this multiple of the target leaf size are compared in tiles.
LEAVES_PER_BLOCK = 2

ROUTING_CHUNK_BYTES = 256 * 1024


@dataclass(frozen=True)
class ForestConfig:
    """The similarity threshold and spill tree parameters for near-duplicate search."""

    threshold: float = 0.93
    leaf_size: int = 400
    spill: float = 0.1
    """Margin around a hyperplane within which a vector goes to both children, in standard deviations of its projection."""
    miss_rate: float = 1e-5
    """Probability that a pair exactly at the threshold shares no leaf. Deeper forests use more trees to meet it."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and self.leaf_size > 0
            and 0 <= self.spill <= 1
        ):
            raise ValueError(
                f"threshold, miss rate and spill must lie between 0 and 1: {self}"
            )

    @property
    def child_share(self) -> float:
        """The expected fraction of a node's vectors routed to each child."""
        return NormalDist().cdf(self.spill)

    @cached_property
    def parting_chance(self) -> float:
        """The probability that one split separates a pair at the threshold. Depends only on the angle, not the data."""
        normal, step = NormalDist(), 0.002
        stddev = math.sqrt(1 - self.threshold**2)
        grid = np.arange(self.spill + step / 2, 6, step)
        return (
            2
            * step
            * sum(
                normal.pdf(x) * normal.cdf((-self.spill - self.threshold * x) / stddev)
                for x in grid
            )
        )

    def trees(self, depth: int) -> int:
        """Return the number of trees of this depth needed to meet the miss rate."""
        tree_miss_rate = 1 - (1 - self.parting_chance) ** depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def route(
        self, unit_vectors: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each unit vector through every tree and return the row indices and ids of the leaves reached."""
        hyperplanes = _generate_hyperplanes(self.seed, unit_vectors.shape[1])
        num_trees = self.trees(depth)
        rows = np.repeat(np.arange(len(unit_vectors)), num_trees)
        nodes = np.tile(
            splitmix64(np.arange(1, num_trees + 1, dtype=np.uint64)), len(unit_vectors)
        )
        for _ in range(depth):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], hyperplanes[nodes % NUM_HYPERPLANES]
            )
            parent_idx, child = np.nonzero(
                np.stack(
                    [projections <= self.spill, projections >= -self.spill], axis=1
                )
            )
            rows = rows[parent_idx]
            nodes = splitmix64(nodes[parent_idx] + child.astype(np.uint64))
        return rows, nodes.view(np.int64)


@lru_cache(maxsize=2)
def _generate_hyperplanes(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((NUM_HYPERPLANES, dimensions))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Cluster near duplicates and return one row per vector: `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked if their double-precision cosine similarity is at least the threshold.
    `component_id` is the smallest id in the connected component, and `kept` marks the vector with that id.
    Vectors are compared only if they have the same dimensionality and, when `within` is set, the same
    non-null value in that column.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Rows are deduplicated by id, keeping the vector that sorts first. Rows with a null id are dropped.
    Other columns are ignored, and empty input produces an empty result.
    """
    spark = embeddings.sparkSession
    input_df = embeddings.select(
        column(id_col).cast("long").alias("vec_id"),
        column(vector_col).alias("vector"),
        (column(within) if within else F.lit(0)).alias("label"),
    )
    with ScratchSpace(spark) as scratch:
        vectors = scratch.keep(
            take_first_per_key(
                input_df.where("vec_id IS NOT NULL"), ["vec_id"], ["vector", "label"]
            )
        )
        distinct_vectors = scratch.keep(
            vectors.where(is_valid_vector("vector") & F.isnotnull("label"))
            .groupBy("label", "vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        matches = scratch.keep(
            map_groups(
                _assign_tiles(distinct_vectors, forest, scratch),
                ["space", "leaf", "tile"],
                partial(_compare_within_tiles, forest),
                "node long, n_links long, root long",
                ["node"],
            )
        )
        components = find_connected_components(
            matches.where("node != root").selectExpr("node AS src", "root AS dst"),
            scratch,
        )
        link_counts = scratch.keep(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )

        exact_duplicates = scratch.keep(distinct_vectors.where("copies > 1"))
        result = broadcast_or_salted_join(
            vectors, exact_duplicates, "label", "vector", spread_by=["vec_id"]
        )
        result = result.selectExpr(
            "vec_id", "coalesce(node, vec_id) AS node", "coalesce(copies, 1) AS copies"
        )
        result = map_to_component_ids(
            broadcast_or_salted_join(result, link_counts, "node", spread_by=["vec_id"]),
            "node",
            components,
            "vec_id",
        )
        n_links_expr = "coalesce(n_links, 0) + copies - 1 AS n_links"
        result = result.selectExpr(
            "vec_id", n_links_expr, "node AS component_id", "vec_id = node AS kept"
        )
        return ScratchSpace(spark).keep(result)


def _assign_tiles(
    distinct_vectors: DataFrame, forest: ForestConfig, scratch: ScratchSpace
) -> DataFrame:
    """Replicate each vector to its tiles in every leaf it is routed to.

    Comparable vectors form a `space`, identified by its minimum id. The size of the space determines the tree depth.
    """
    with_dimensions = distinct_vectors.withColumn("dimensions", F.size("vector"))
    depth_expr = f"int(greatest(0, ceil(ln({forest.leaf_size} / count(*)) / ln({forest.child_share})))) AS depth"
    spaces = scratch.keep(
        with_dimensions.groupBy("label", "dimensions").agg(
            F.min("node").alias("space"), F.expr(depth_expr)
        )
    )
    with_space = broadcast_or_salted_join(
        with_dimensions, spaces, "label", "dimensions", spread_by=["node"], how="inner"
    ).drop("label")
    schema = f"{with_space.schema.toDDL()}, leaves array<long>"
    routed = scratch.keep(
        map_batches(with_space, partial(_route_to_leaves, forest), schema)
    )

    members = routed.withColumn("leaf", F.explode("leaves")).drop(
        "leaves", "dimensions"
    )
    num_blocks = F.expr(
        f"ceil(count(*) / {LEAVES_PER_BLOCK * forest.leaf_size}) AS ways"
    )
    oversized_leaves = scratch.keep(
        members.groupBy("space", "leaf").agg(num_blocks).where("ways > 1")
    )
    members = broadcast_or_salted_join(
        members, oversized_leaves, "space", "leaf", spread_by=["node"]
    ).fillna(1, ["ways"])
    return assign_tiles(members, "leaf", "node")


def _route_to_leaves(
    forest: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        shapes = np.stack(
            [batch["dimensions"].to_numpy(), batch["depth"].to_numpy()], axis=1
        )
        for shape in np.unique(shapes, axis=0):
            for chunk in split_batch_evenly(
                batch.filter((shapes == shape).all(axis=1)), ROUTING_CHUNK_BYTES
            ):
                rows, leaves = forest.route(
                    compute_norms_and_unit_vectors(to_matrix(chunk["vector"]))[1],
                    int(shape[1]),
                )
                yield [*chunk.columns, to_list_array(leaves, np.bincount(rows))]


def _compare_within_tiles(
    forest: ForestConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Yield the node, link count and local component root of each vector with links assigned to its tile."""
    for start, stop in pairwise(offsets.tolist()):
        tile = rows.slice(start, stop - start)
        sides = tile["side"].to_numpy()
        unit_vectors = compute_norms_and_unit_vectors(to_matrix(tile["vector"]))[1]
        is_similar = np.triu(unit_vectors @ unit_vectors.T >= forest.threshold, 1) & (
            sides[:, None] == -sides
        )
        is_similar |= is_similar.T
        linked_idx = np.flatnonzero(is_similar.any(axis=1))
        if not len(linked_idx):
            continue
        already_compared = _shares_earlier_leaf(
            forest,
            unit_vectors[linked_idx],
            tile["depth"][0].as_py(),
            tile["leaf"][0].as_py(),
        )
        adjacency = is_similar[np.ix_(linked_idx, linked_idx)] & ~already_compared
        nodes, counts = (
            tile["node"].to_numpy()[linked_idx],
            adjacency @ tile["copies"].to_numpy()[linked_idx],
        )
        yield [
            values[counts > 0]
            for values in (nodes, counts, nodes[_label_components(adjacency)])
        ]


def _shares_earlier_leaf(
    forest: ForestConfig, unit_vectors: np.ndarray, depth: int, leaf: int
) -> np.ndarray:
    """Return a boolean matrix marking the vector pairs that also share a leaf with a smaller id."""
    rows, leaves = forest.route(unit_vectors, depth)
    earlier_leaves, leaf_idx = np.unique(leaves[leaves < leaf], return_inverse=True)
    membership = np.zeros((len(unit_vectors), len(earlier_leaves)), bool)
    membership[rows[leaves < leaf], leaf_idx] = True
    shared_membership = membership[:, np.bincount(leaf_idx) > 1].astype(np.float32)
    return shared_membership @ shared_membership.T > 0


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
