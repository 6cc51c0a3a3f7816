"""Graph operators over a DataFrame of `src`, `dst` edges.

Each iteration runs a few joins and aggregations and checkpoints the result to the shared directory.
This truncates lineage and limits the cost of a lost executor to part of one iteration. Adjacency
lists are never collected.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.keys import broadcast_or_salted_join, hot_keys
from tallyboard.storage.scratch import ScratchSpace


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label every `node` in `links` with its `component`, identified by the ID of one member node.

    Each iteration merges every node into a nearby node chosen by hash and keeps only the edges between
    different merged nodes. A star collapses in one iteration and a chain shrinks to about a third of
    its length, so the number of iterations is logarithmic. Edges are treated as undirected.
    """
    mappings = []
    remaining_edges = scratch.write(links.select("src", "dst"))
    while remaining_edges.count or not mappings:
        mappings.append(
            scratch.keep(_merge_neighbours(remaining_edges.rows, seed=len(mappings)))
        )
        remaining_edges = scratch.write(
            _contract_edges(remaining_edges.rows, mappings[-1])
        )

    components = mappings[-1]
    for next_mapping, mapping in pairwise(reversed(mappings)):
        component_lookup = components.toDF("component", "merged_into")
        joined_df = broadcast_or_salted_join(
            mapping,
            component_lookup,
            "component",
            spread_by=["node"],
            no_larger_than=next_mapping,
        )
        components = joined_df.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _merge_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's min-hash neighbour, whichever hashes lower."""

    def build_rank_sql(column: str) -> str:
        return f"named_struct('rank', xxhash64({column}, {seed}), 'id', {column})"

    min_neighbours = (
        links.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min({build_rank_sql('neighbour')}).id AS pick"))
    )
    two_hop_df = broadcast_or_salted_join(
        min_neighbours,
        min_neighbours.toDF("pick", "next_pick"),
        "pick",
        spread_by=["node"],
    )
    return two_hop_df.selectExpr(
        "node",
        f"least({build_rank_sql('pick')}, {build_rank_sql('next_pick')}).id AS component",
    )


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = broadcast_or_salted_join(
        links, mapping.toDF("src", "a"), "src", spread_by=["dst"]
    )
    mapped_edges = broadcast_or_salted_join(
        mapped_edges,
        mapping.toDF("dst", "b"),
        "dst",
        spread_by=["src"],
        hot=lambda: hot_keys(links, "dst"),
    )
    return (
        mapped_edges.where("a != b")
        .selectExpr("greatest(a, b) AS src", "least(a, b) AS dst")
        .distinct()
    )


def nearest_roots(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the nearest `root` and its `depth` in edges for every `node` with an outgoing edge.

    A root is a node with no outgoing edges; ties are broken by smallest ID. Both columns are null
    for a node that reaches only cycles. `links` is read several times, so materialize it first.

    Only nodes with incoming edges take part in the iterations; the rest are resolved by a final
    join. A path that leads to a node with a single outgoing edge skips that node (pointer jumping),
    so the distance covered along a chain doubles with each iteration.
    """
    non_root_nodes = links.selectExpr("src AS dst", "true AS leads_on").distinct()
    paths = broadcast_or_salted_join(
        links, non_root_nodes, "dst", spread_by=["src"]
    ).selectExpr(
        "src AS node",
        "dst AS via",
        "1L AS hops",
        "if(leads_on, NULL, named_struct('depth', 1L, 'root', dst)) AS best",
    )
    dst_nodes = links.selectExpr("dst AS node").distinct()
    internal_paths = scratch.write(
        broadcast_or_salted_join(
            paths, dst_nodes, "node", spread_by=["via"], how="left_semi"
        )
    )

    # A shortest path cannot be longer than the edge count, so any longer path contains a cycle.
    max_hops = internal_paths.count
    improved_count = internal_paths.count
    while improved_count:
        extended_paths = _resolve_node_mapping(
            internal_paths.rows, internal_paths.rows
        ).where(f"best IS NOT NULL OR hops <= {max_hops}")
        internal_paths = scratch.write(extended_paths, improved=F.count_if("improved"))
        improved_count = internal_paths.measures["improved"]

    return (
        _resolve_node_mapping(paths, internal_paths.rows)
        .groupBy("node")
        .agg(F.min("best").alias("best"))
        .select("node", "best.root", "best.depth")
    )


def _resolve_node_mapping(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path using the `known_paths` from its `via` node, keeping the nearest root found."""
    next_hops = known_paths.groupBy("node").agg(
        F.min("best").alias("its_best"),
        F.expr("if(count(*) = 1, min(struct(via, hops)), NULL) AS only_way"),
    )
    candidate_sql = (
        "named_struct('depth', hops + its_best.depth, 'root', its_best.root)"
    )
    return (
        broadcast_or_salted_join(
            paths, next_hops.withColumnRenamed("node", "via"), "via", spread_by=["node"]
        )
        .withColumn("found", F.expr(f"if(its_best IS NULL, NULL, {candidate_sql})"))
        .selectExpr(
            "node",
            "coalesce(only_way.via, via) AS via",
            "hops + coalesce(only_way.hops, 0) AS hops",
            "least(best, found) AS best",
            "NOT least(best, found) <=> best AS improved",
        )
    )
