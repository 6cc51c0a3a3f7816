"""DataFrame transformations shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.text import quoted
from tallyboard.operators.keys import (
    INPUT_PARTITION_ID_SQL,
    broadcast_or_salted_join,
    take_first_per_key,
)
from tallyboard.storage.scratch import ScratchSpace

# Global cumulative sums are computed in two stages: within groups of this many rows, then across groups.
RUNNING_GROUP_ROWS = 1024


def column(name: str) -> Column:
    """Reference a column by name, quoting any special characters."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def pack_records(df: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns` and nest the input row in a `record` struct to avoid name collisions with working columns."""
    return df.select(
        *(value.alias(name) for name, value in columns.items()),
        F.struct("*").alias("record"),
    )


def unpack_records(
    records: DataFrame, added: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `pack_records` and append `added`, replacing columns of the same name."""
    added = added or {}
    field_names = (
        name
        for name in records.schema["record"].dataType.names
        if name.lower() not in added
    )
    record_cols = (F.col("record")[name].alias(name) for name in field_names)
    return records.select(
        *record_cols, *(value.alias(name) for name, value in added.items())
    )


def _split_duplicate_keys(
    df: DataFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows with a unique key and rows with a duplicate or null key (None if there are no such rows)."""
    duplicate_keys = scratch.write(
        df.groupBy(key).count().where(f"count > 1 OR {key} IS NULL").select(key)
    )
    if not duplicate_keys.count:
        return df, None
    flags_df = duplicate_keys.rows.withColumn("_shared", F.lit(True))
    flagged_df = broadcast_or_salted_join(
        df, flags_df, key, spread_by=[INPUT_PARTITION_ID_SQL]
    )
    is_unique = F.expr(f"_shared IS NULL AND {key} IS NOT NULL")
    return flagged_df.where(is_unique).drop("_shared"), flagged_df.where(
        ~is_unique
    ).drop("_shared")


def with_duplicate_index(df: DataFrame, key: str, scratch: ScratchSpace) -> DataFrame:
    """Add a `copy` column that is 0 for rows with a unique key and distinct among rows that share a key.

    Partitioning by key and `copy` avoids skew on any table. The values are materialized, so they are stable on retry.
    """
    unique_df, duplicates_df = _split_duplicate_keys(df, key, scratch)
    unique_df = unique_df.withColumn("copy", F.lit(0).cast("long"))
    if duplicates_df is None:
        return unique_df
    return unique_df.unionByName(
        scratch.keep(duplicates_df.withColumn("copy", F.monotonically_increasing_id()))
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order: Column, scratch: ScratchSpace
) -> DataFrame:
    """Keep the first row per key by `order`, plus all rows with a null key. Only duplicate rows are shuffled."""
    unique_df, duplicates_df = _split_duplicate_keys(df, key, scratch)
    if duplicates_df is None:
        return unique_df
    deduplicated_df = take_first_per_key(
        duplicates_df.where(f"{key} IS NOT NULL"), [key], [order]
    )
    return unique_df.unionByName(deduplicated_df).unionByName(
        duplicates_df.where(f"{key} IS NULL")
    )


def with_cumulative_offset(df: DataFrame, number: str, size: str) -> DataFrame:
    """Add `start`, the sum of `size` over all rows with a smaller `number`, which must hold distinct integers."""
    grouped_df = df.withColumn("_group", F.expr(f"{number} DIV {RUNNING_GROUP_ROWS}"))
    group_totals = grouped_df.groupBy("_group").agg(F.sum(size).alias("_size"))
    group_offsets = group_totals.select(
        "_group",
        (F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")).alias("start"),
    )
    offset_in_group = F.sum(size).over(
        Window.partitionBy("_group").orderBy(number)
    ) - F.col(size)
    return (
        grouped_df.join(group_offsets, "_group")
        .withColumn("start", F.col("start") + offset_in_group)
        .drop("_group")
    )
