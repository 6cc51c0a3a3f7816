"""Shuffle a corpus into shards in two passes, using only DataFrame operations.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly random
permutation of the corpus, which is split into shards with equal row counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.rows import (
    pack_records,
    column,
    unpack_records,
    with_duplicate_index,
    text_or_empty,
    with_cumulative_offset,
)
from tallyboard.operators.keys import union_by_name
from tallyboard.session import get_shuffle_partitions
from tallyboard.storage.scratch import ScratchSpace

BUCKET_BYTES = 4 * 1024 * 1024
BUCKETS_PER_TASK = 16

# Estimated memory usage per row, excluding its text.
ROW_OVERHEAD_BYTES = 256


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the rows in random order to the new directory `path`, partitioned by shard, and read them back.

    Adds `shard` and `slot` to the input columns, replacing any columns of those names. Slots are
    consecutive from 0, and shard row counts differ by at most one. The order depends on the data,
    the seed and the bucket size, but not on the input partitioning.

    Every row is written exactly once, regardless of nulls or text length. Rows with a duplicate or null
    id are shuffled like any others, but their positions do depend on the input partitioning.
    Empty input produces an empty directory.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "the number of shards and the size of a bucket must be positive"
        )
    spark = docs.sparkSession
    estimated_bytes = F.sum(
        F.octet_length(text_or_empty(text_col)).cast("long") + ROW_OVERHEAD_BYTES
    )
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.coalesce(estimated_bytes, F.lit(0))
    ).first()
    num_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    num_tasks = min(
        num_buckets,
        max(get_shuffle_partitions(spark), math.ceil(num_buckets / BUCKETS_PER_TASK)),
    )

    with ScratchSpace(spark) as scratch:
        records = with_duplicate_index(
            pack_records(docs, key=column(id_col)), "key", scratch
        )
        bucketed_df = records.withColumn(
            "bucket", F.expr(f"pmod(xxhash64({seed}L, key, copy), {num_buckets})")
        )
        bucket_offsets = with_cumulative_offset(
            bucketed_df.groupBy("bucket").count(), "bucket", "count"
        ).select("bucket", "start")

        # Shuffle each bucket's start offset with its rows. Adjacent buckets share a task, so files are in slot order.
        grouped_df = (
            union_by_name([bucketed_df, bucket_offsets])
            .withColumn("task", F.expr(f"int(bucket * {num_tasks} DIV {num_buckets})"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", "bucket")
            .agg(
                F.max("start").alias("start"),
                F.expr(
                    "collect_list(if(start IS NULL, struct(key, copy, record), NULL)) AS items"
                ),
            )
        )
        # collect_list order is nondeterministic, so sort by key before applying the permutation.
        sorted_keys = F.expr(
            "sort_array(transform(items, (item, arrival) -> struct(item.key, item.copy, arrival)))"
        )
        permutation = fisher_yates_permutation(
            F.size("items"), F.xxhash64(F.lit(seed), "bucket")
        )
        items = F.col("items")
        shuffled = _evaluate_once(
            sorted_keys["arrival"],
            lambda indices: F.transform(
                permutation, lambda i: items[indices[i]]["record"]
            ),
        )
        exploded_df = grouped_df.select(
            "start", F.posexplode_outer(shuffled).alias("place", "record")
        )

        shard_sql = f"(start + place) * {shards} DIV {max(num_rows, 1)}"
        shard_start_sql = f"(({shard_sql}) * {num_rows} + {shards - 1}) DIV {shards}"
        shard_cols = {
            "slot": F.expr(f"start + place - {shard_start_sql}"),
            "shard": F.expr(f"int({shard_sql})"),
        }
        result = unpack_records(exploded_df, shard_cols)
        result.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(result.schema).parquet(path)


def fisher_yates_permutation(count: Column, seed: Column) -> Column:
    """Return a Fisher-Yates permutation of 0 to `count` - 1. Step i swaps positions i and hash(seed, i) mod (i + 1).

    SQL arrays are immutable, so applying the swaps directly would take quadratic time. This tracks each
    element instead. Element i is placed at the position sampled in step i and stays there until a later step t
    samples that position. It then moves to position t until that is sampled, and so on. Sorting the placements
    by position and step identifies every move, and pointer doubling resolves the final positions.
    """
    n = count.cast("long")

    def build_placements(step: Column) -> Column:
        swap_position = F.pmod(F.xxhash64(seed, step), step + 1)
        return F.array(
            F.struct(
                step.alias("place"), step.alias("step"), F.lit(False).alias("is_new")
            ),
            F.struct(
                swap_position.alias("place"),
                step.alias("step"),
                F.lit(True).alias("is_new"),
            ),
        )

    def with_next_position(placement: Column, next_placement: Column) -> Column:
        return placement.withField(
            "moves_to",
            F.when(
                next_placement["place"] == placement["place"], next_placement["step"]
            ),
        )

    def resolve_permutation(placements: Column) -> Column:
        pointers = F.transform(
            F.filter(placements, lambda p: ~p["is_new"]),
            lambda p: F.coalesce(p["moves_to"], p["place"]),
        )
        doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(n)))
        resolved_pointers = F.aggregate(
            doubling_rounds,
            pointers,
            lambda acc, _: F.transform(acc, lambda position: acc[position]),
        )

        def assign_final_positions(destinations: Column) -> Column:
            return F.transform(
                F.filter(placements, lambda p: p["is_new"]),
                lambda p: F.struct(
                    F.coalesce(destinations[p["moves_to"]], p["place"]),
                    p["step"].alias("number"),
                ),
            )

        return F.sort_array(_evaluate_once(resolved_pointers, assign_final_positions))[
            "number"
        ]

    sorted_placements = F.sort_array(
        F.flatten(F.transform(F.sequence(F.lit(0), n - 1), build_placements))
    )
    return _evaluate_once(
        _evaluate_once(
            sorted_placements,
            lambda placements: F.zip_with(
                placements, F.slice(placements, 2, 2 * count), with_next_position
            ),
        ),
        resolve_permutation,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]
