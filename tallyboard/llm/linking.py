"""Shared helpers for the near-duplicate operators: tiling skewed buckets and labelling connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.graph import connected_components
from tallyboard.operators.keys import broadcast_or_salted_join
from tallyboard.storage.scratch import ScratchSpace


def assign_tiles(members: DataFrame, bucket_col: str, member_col: str) -> DataFrame:
    """Hash each bucket's members into the number of blocks in column `ways`, with one `tile` per pair of blocks.

    Compare two members of a tile only if their `side` values sum to 0. This holds in exactly one tile
    of the bucket, so each pair is compared exactly once and no task holds more than two blocks.
    """
    return (
        members.withColumn(
            "_block", F.expr(f"pmod(xxhash64({bucket_col}, {member_col}), ways)")
        )
        .withColumn("_other", F.expr("explode(sequence(0L, ways - 1))"))
        .withColumn(
            "tile", F.expr("least(_block, _other) * ways + greatest(_block, _other)")
        )
        .withColumn("side", F.expr("tinyint(sign(_block - _other))"))
        .drop("_block", "_other", "ways")
    )


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `node` in the (`src`, `dst`) edge list with the `smallest` id in its connected component."""
    components = scratch.keep(connected_components(edges, scratch))
    min_ids = scratch.keep(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return scratch.keep(
        broadcast_or_salted_join(
            components, min_ids, "component", spread_by=["node"]
        ).drop("component")
    )


def map_to_component_ids(
    df: DataFrame, node_col: str, components: DataFrame, row_id_col: str
) -> DataFrame:
    """Replace ids in `node_col` with their component ids from `find_connected_components`, keeping unmatched ids."""
    joined = broadcast_or_salted_join(
        df, components.toDF(node_col, "_smallest"), node_col, spread_by=[row_id_col]
    )
    return joined.withColumn(node_col, F.coalesce("_smallest", node_col)).drop(
        "_smallest"
    )
