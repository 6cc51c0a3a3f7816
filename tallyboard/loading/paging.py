"""Stable offset and keyset pagination over a raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.storage.scratch import ScratchSpace

# Maximum number of keys a single task skips. Larger offsets are first reduced by counting keys per range.
MAX_SKIPPED_KEYS = 100_000

# Number of range boundaries sampled from the remaining keys in each step of reducing an offset.
CUTS = 127


def get_page(
    df: DataFrame, key: str, size: int, offset: int = 0, after: str | None = None
) -> DataFrame:
    """Return `size` rows, deduplicated and ordered by key, skipping the first `offset` keys greater than `after`.

    A large offset shuffles all keys, so use keyset pagination to iterate over a whole table: pass
    each page's last key as the next page's `after`.
    """
    if size < 0 or offset < 0:
        raise ValueError("size and offset must not be negative")
    if after is not None:
        df = df.where(F.col(key) > after)
    if offset > MAX_SKIPPED_KEYS:
        df, offset = _seek_to_offset(df, key, offset)

    # Taking the lowest keys needs no shuffle. Unless most are duplicates, they give an upper bound for
    # the page, so only rows up to that bound need deduplicating. Otherwise all rows are deduplicated.
    required_keys = offset + size
    lowest_keys_df = df.select(key).orderBy(key).limit(2 * required_keys)
    distinct_keys, upper_bound = lowest_keys_df.agg(
        F.count_distinct(key), F.max(key)
    ).first()
    if distinct_keys >= required_keys > 0:
        df = df.where(F.col(key) <= upper_bound)
    return deduplicate_by_key(df, key).orderBy(key).offset(offset).limit(size)


def _seek_to_offset(df: DataFrame, key: str, offset: int) -> tuple[DataFrame, int]:
    """Replace most of an offset with a lower bound on the key, which is pushed down to the scan.

    Split the keys into ranges at sampled boundaries, count each range, and repeat within the range
    that contains the offset. Only the boundaries and range counts are collected to the driver.
    """
    keys_df = df.select(F.col(key).alias("key")).distinct()
    with ScratchSpace(df.sparkSession) as scratch:
        while offset > MAX_SKIPPED_KEYS:
            keys_df = scratch.keep(keys_df)
            sample_df = (
                keys_df.where("key IS NOT NULL").orderBy(F.xxhash64("key")).limit(CUTS)
            )
            boundaries = sample_df.agg(F.sort_array(F.collect_list("key"))).first()[0]
            bucketed_df = keys_df.withColumn("range", _find_range_index(boundaries))
            for range_index, count in sorted(
                bucketed_df.groupBy("range").count().collect()
            ):
                if offset < count:
                    break
                offset -= count
            else:
                return df.limit(0), 0
            keys_df = bucketed_df.where(f"range = {range_index}").drop("range")
            df = (
                df.where(F.col(key) >= boundaries[range_index - 1])
                if range_index
                else df
            )
    return df, offset


def _find_range_index(boundaries: Sequence, base_index: int = 0) -> Column:
    """Count the sorted `boundaries` at or below `key` by binary search. Null keys fall in the first range."""
    if not boundaries:
        return F.lit(base_index)
    mid = len(boundaries) // 2
    above = _find_range_index(boundaries[mid + 1 :], base_index + mid + 1)
    below = _find_range_index(boundaries[:mid], base_index)
    return F.when(F.col("key") >= boundaries[mid], above).otherwise(below)
