"""Semi and anti joins of a large table against a key set that grows with the data.

A broadcast would send every key through the driver, and a plain join would shuffle the whole table.
Instead, the executors build a bounded-size Bloom filter from the keys, and only the rows that pass it
are shuffled and joined. False positives cost time but do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import quoted
from tallyboard.operators.keys import (
    deduplicate_by_key,
    estimate_size_bytes,
    join_dimension,
)

# Up to FEW_KEYS keys are broadcast directly. Key sets estimated at up to UNCOUNTED_BYTES skip the count.
FEW_KEYS = 4096
UNCOUNTED_BYTES = 32 * 1024

# Each key sets one bit in each 64-bit word of its block. This uses one byte per key, for a false positive
# rate of about 3%. The filter is capped at 4 MB; beyond that capacity, the false positive rate rises.
WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 128 * 1024


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all its columns, using null-safe equality."""
    count = _count(keys_df)
    candidates_df = prefilter_by_keys(df, keys_df, count)
    return (
        candidates_df
        if count <= FEW_KEYS
        else _join_null_safe(candidates_df, keys_df.hint("merge"), "left_semi")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Return a superset of `semi_join_keys` without shuffling `df`. A false positive key keeps all its rows."""
    count = _count(keys_df) if count is None else count
    if count <= FEW_KEYS:
        return _join_null_safe(df, F.broadcast(keys_df), "left_semi")
    return split_by_bloom_filter(df, keys_df, count)[0]


def anti_join_keys(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Return the rows with no null-safe match in `keys_df`. `count` is an upper bound on the number of keys."""
    if count <= FEW_KEYS:
        return _join_null_safe(df, F.broadcast(keys_df), "anti")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, count)
    return unmatched_df.union(
        _join_null_safe(candidates_df, keys_df.hint("merge"), "anti")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, using a Bloom filter sized for `capacity` keys."""
    key_hash = _hash_keys(df, keys_df)
    return _split_by_hashes(df, key_hash, keys_df.select(key_hash), capacity)


def estimate_bloom_capacity(df: DataFrame) -> int:
    """Estimate the capacity for a subset of `df`'s keys that is expensive to count, at one filter bit per row.

    At this size, the filter saturates only when a large share of the rows must pass it anyway.
    """
    return df.count() * KEYS_PER_BLOCK // (64 * WORDS_PER_BLOCK)


def deduplicate_wide_rows(
    df: DataFrame, key: str, leaving_out: DataFrame | None = None
) -> DataFrame:
    """Apply `deduplicate_by_key` to wide rows, also excluding the non-null keys found in `leaving_out`.

    Only key hashes are shuffled to find duplicates. Unaffected rows skip the shuffle.
    """
    excluded_keys_df = (df.limit(0) if leaving_out is None else leaving_out).select(key)
    key_hash = _hash_keys(df, excluded_keys_df)
    duplicate_hashes_df = (
        df.groupBy(key_hash.alias("_hash")).count().where("count > 1").select("_hash")
    )
    candidates_df, unmatched_df = _split_by_hashes(
        df,
        key_hash,
        duplicate_hashes_df.union(excluded_keys_df.select(key_hash)),
        estimate_bloom_capacity(df),
    )
    return unmatched_df.unionByName(
        deduplicate_by_key(candidates_df, key).join(
            excluded_keys_df.hint("merge"), key, "anti"
        )
    )


def _count(keys_df: DataFrame) -> int:
    return (
        FEW_KEYS if estimate_size_bytes(keys_df) <= UNCOUNTED_BYTES else keys_df.count()
    )


def _join_null_safe(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return join_dimension(df, keys_df, *keys_df.columns, how=how, match_null=True)


def _hash_keys(df: DataFrame, keys_df: DataFrame) -> Column:
    """Hash the key columns cast to their common types, since equal values of different types hash differently."""
    common_schema = df.select(*map(quoted, keys_df.columns)).union(keys_df).schema
    return F.xxhash64(
        *(F.col(quoted(field.name)).cast(field.dataType) for field in common_schema)
    )


def _split_by_hashes(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    block_sql = f"pmod(shiftright(_hash, {6 * WORDS_PER_BLOCK}), {min(1 + capacity // KEYS_PER_BLOCK, MAX_BLOCKS)})"
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(WORDS_PER_BLOCK)
    }
    word_aggregates = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    bloom_filter_df = F.broadcast(
        hashes_df.toDF("_hash")
        .groupBy(F.expr(f"{block_sql} AS _block"))
        .agg(*word_aggregates)
    )
    might_contain = F.expr(
        " AND ".join(
            [
                f"{block_sql} = _block",
                *(f"({word} & {mask}) != 0" for word, mask in bit_masks.items()),
            ]
        )
    )
    probe_df = df.withColumn("_hash", key_hash)
    candidates_df, unmatched_df = (
        probe_df.join(bloom_filter_df, might_contain, how).drop("_hash")
        for how in ("left_semi", "anti")
    )
    return candidates_df, unmatched_df
