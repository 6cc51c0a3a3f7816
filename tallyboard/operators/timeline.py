"""Skew-resistant operators over each key's rows in time order: running aggregates, lag/lead and as-of joins.

A plain window sorts all rows of a key in one task, which is fine except for hot keys. Hot keys are
range-partitioned at boundaries sampled from the full sort order, so even a burst at one timestamp is
split. The slices are processed in parallel, each seeded with one row aggregating the preceding slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tallyboard.operators.keys import (
    hot_keys,
    is_in_null_safe,
    join_dimension,
    union_by_name,
)

# Random boundaries give uneven slices, so each hot key's boundaries are oversampled by this factor.
BOUNDARIES_PER_PARTITION = 4


def aggregate_preceding_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Replace each column in `aggregates` with its aggregate over the key's strictly preceding rows.

    `order` lists SQL expressions, each sorted ascending with nulls last. Only rows that tie on all of
    them must share a task. Each aggregate must be able to merge its own partial results: F.sum, F.max
    or F.min. Hot keys are detected eagerly; pass `sampled` to detect them in a cheaper DataFrame with
    a distribution similar to that of `df`.
    """
    sort_cols = [F.expr(order_expr).asc_nulls_last() for order_expr in order]

    def build_running_aggregates(window: Window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate(name).over(preceding_window)
            for name, aggregate in aggregates.items()
        }

    partitioning = _range_partition_hot_keys(
        df if sampled is None else sampled, key, order
    )
    if partitioning is None:
        return df.withColumns(
            build_running_aggregates(Window.partitionBy(key).orderBy(*sort_cols))
        )

    is_hot, slice_id = partitioning
    prefix_aggregates_df = (
        df.where(is_hot)
        .groupBy(key, slice_id.alias("_slice"))
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                **build_running_aggregates(Window.partitionBy(key).orderBy("_slice")),
                "_is_row": F.lit(False),
            }
        )
    )
    sliced_df = df.withColumns(
        {"_slice": F.when(is_hot, slice_id), "_is_row": F.lit(True)}
    )
    return (
        union_by_name([sliced_df, prefix_aggregates_df])
        .withColumns(
            build_running_aggregates(
                Window.partitionBy(key, "_slice").orderBy("_is_row", *sort_cols)
            )
        )
        .where("_is_row")
        .drop("_is_row", "_slice")
    )


def _range_partition_hot_keys(
    df: DataFrame, key: str, order: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return expressions for whether a row's key is hot and for its slice ID, or None if no key is hot.

    Only the boundaries are collected: at most a few dozen per shuffle partition, regardless of input size.
    """
    order_types = (field.dataType for field in df.selectExpr(*order).schema)
    order_exprs = [
        f"unix_micros({order_expr})" if data_type == TimestampType() else order_expr
        for order_expr, data_type in zip(order, order_types)
    ]
    range_key = F.struct(
        F.col(key).alias("key"), _build_sort_key(order_exprs, []).alias("rank")
    )
    boundaries_df = (
        join_dimension(
            df, F.broadcast(hot_keys(df, key)), key, how="inner", match_null=True
        )
        .where(
            F.pmod(F.xxhash64(range_key), F.col("_rows"))
            < BOUNDARIES_PER_PARTITION * F.col("_ways")
        )
        .select(range_key.alias("cut"))
    )
    boundaries_json = boundaries_df.agg(
        F.expr("to_json(sort_array(collect_set(cut)))")
    ).first()[0]
    boundary_keys = [boundary.get("key") for boundary in json.loads(boundaries_json)]
    if not boundary_keys:
        return None

    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(boundaries_df.schema[0].dataType)
    )
    step_sizes = F.lit(
        [1 << bit for bit in reversed(range(len(boundary_keys).bit_length()))]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= range_key, index + step
        ).otherwise(index)

    return is_in_null_safe(key, dict.fromkeys(boundary_keys)), F.aggregate(
        step_sizes, F.lit(0), binary_search_step
    )


def _build_sort_key(order: Sequence[str], values: Sequence[str]) -> Column:
    """Build a struct that sorts by `order`, nulls last, and carries `values` as trailing fields."""
    sort_fields = [
        f"({order_expr}) IS NULL AS _no_{index}, {order_expr} AS _by_{index}"
        for index, order_expr in enumerate(order)
    ]
    return F.expr(f"struct({', '.join([*sort_fields, *values])})")


def add_previous_row(
    df: DataFrame,
    key: str,
    timestamp_cols: Sequence[str],
    row_id_col: str,
    values: Sequence[str],
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `values` from the key's previous row, or null for its first row.

    Rows are ordered by `timestamp_cols`, nulls last, then by the unique column `row_id_col`.
    """
    order = [*timestamp_cols, row_id_col]
    seeded_df = df.withColumn("previous", _build_sort_key(order, values))
    return aggregate_preceding_rows(seeded_df, key, order, {"previous": F.max}, sampled)


def add_next_timestamp(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    output_col: str,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Add the key's next `timestamp_col` value as `output_col`. Timestamps must be non-null and unique per key."""
    seeded_df = df.withColumn(output_col, F.col(timestamp_col))
    return aggregate_preceding_rows(
        seeded_df, key, [f"-unix_micros({timestamp_col})"], {output_col: F.min}, sampled
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    values: Sequence[str],
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Add `in_force`, a struct of `values` from the key's latest version at or before each event.

    It is null if there is no such version. Among versions with the same timestamp, the greatest by
    `tie_breaks` is used, with nulls sorting highest. Keys and timestamps must be non-null on both sides.
    The two sides are unioned into one timeline, which avoids pairing each event with every version.
    """
    version_struct = _build_sort_key([version_time, *tie_breaks], values)
    version_rows_df = versions_df.select(
        key,
        F.col(version_time),
        F.lit(False),
        F.xxhash64(version_struct),
        version_struct,
    )
    version_rows_df = version_rows_df.toDF(key, "_at", "_is_event", "_draw", "in_force")
    # Order among events (or versions) with the same timestamp is irrelevant. A hash lets them be split across slices.
    event_rows_df = events_df.withColumns(
        {"_at": F.col(event_time), "_is_event": F.lit(True), "_draw": F.xxhash64("*")}
    )
    merged_df = aggregate_preceding_rows(
        union_by_name([event_rows_df, version_rows_df]),
        key,
        ["_at", "_is_event", "_draw"],
        {"in_force": F.max},
    )
    return merged_df.where("_is_event").drop("_at", "_is_event", "_draw")
