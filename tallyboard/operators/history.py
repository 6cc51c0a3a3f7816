"""SCD Type 2 history: one row per version of a record, valid over [valid_from, valid_to).

The two merge functions need only the history of the keys in the batch. They return only new or
changed versions, which the caller should upsert on (key, valid_from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.keys import (
    broadcast_or_salted_join,
    deduplicate_by_key,
    take_first_per_key,
    union_by_name,
)
from tallyboard.operators.timeline import add_next_timestamp


def create_open_versions(
    snapshot_df: DataFrame, key: str, changed_at_col: str
) -> DataFrame:
    """Convert each row to an open version starting at `changed_at_col`, with a deterministic `scd_id`."""
    return snapshot_df.selectExpr(
        "*",
        f"md5(concat({key}, '|', coalesce(string(unix_micros({changed_at_col})), ''))) AS scd_id",
        f"{changed_at_col} AS valid_from",
        "timestamp(NULL) AS valid_to",
    )


def _build_is_later_sql(left_col: str, right_col: str) -> str:
    return f"coalesce({left_col} > {right_col}, {left_col} IS NOT NULL)"


def compute_scd2_changes(
    history_df: DataFrame, snapshot_df: DataFrame, key: str
) -> DataFrame:
    """Return the versions that a snapshot opens or closes.

    `snapshot_df` is the output of `create_open_versions` and may contain duplicate rows.

    A new key opens a version. A strictly later `valid_from` closes the open version at that
    timestamp and opens another; null is earlier than any timestamp. Other rows are ignored, and
    keys missing from the snapshot stay open.
    """
    current_df = history_df.where("valid_to IS NULL")
    combined_df = union_by_name(
        [
            current_df.selectExpr("*", "false AS _offered"),
            snapshot_df.selectExpr("*", "true AS _offered"),
        ]
    )
    # Keep at most two rows per key: the open version and the incoming row, or the incoming row and a duplicate.
    window_sql = f"OVER (PARTITION BY {key} ORDER BY _offered)"
    open_condition = f"_place = 1 OR {_build_is_later_sql('valid_from', '_before')}"
    close_condition = _build_is_later_sql("_after", "valid_from")
    return (
        take_first_per_key(combined_df, [key], ["_offered"], count=2)
        .selectExpr(
            "*",
            f"row_number() {window_sql} AS _place",
            f"lag(valid_from) {window_sql} AS _before",
            f"lead(valid_from) {window_sql} AS _after",
        )
        .where(f"if(_offered, {open_condition}, {close_condition})")
        .withColumn("valid_to", F.expr("if(_offered, NULL, _after)"))
        .selectExpr(*history_df.columns)
    )


def backfill_scd2_history(
    snapshots_df: DataFrame, key: str, changed_at_col: str, snapshot_date_col: str
) -> DataFrame:
    """Build the full history from all snapshots in a single pass.

    Equivalent to applying `compute_scd2_changes` to each snapshot in `snapshot_date_col` order.
    A key has at most one row per snapshot, which bounds the window size.
    """
    key_window = Window.partitionBy(key).orderBy(F.asc_nulls_first(snapshot_date_col))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        create_open_versions(
            deduplicate_by_key(snapshots_df, key, snapshot_date_col),
            key,
            changed_at_col,
        )
        .withColumns(
            {
                "_earlier": F.count("*").over(preceding_window),
                "_latest": F.max("valid_from").over(preceding_window),
            }
        )
        .where(f"_earlier = 0 OR {_build_is_later_sql('valid_from', '_latest')}")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
        .drop("_earlier", "_latest", snapshot_date_col)
    )


def join_version_at(
    df: DataFrame, history_df: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each row to the version of its key valid at `timestamp_col`. A null bound is unbounded.

    Each row is compared with every version of its key, which suits a history with at most one version
    per snapshot. If the number of versions is unbounded, use `timeline.as_of_join`.
    """
    validity_condition = f"{timestamp_col} >= coalesce(valid_from, {timestamp_col}) AND ({timestamp_col} >= valid_to) IS NOT TRUE"
    return broadcast_or_salted_join(
        df, history_df, key, spread_by=df.columns, also=validity_condition
    )


def merge_late_versions(
    history_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    snapshot_date_col: str,
    end_times_df: DataFrame | None = None,
) -> DataFrame:
    """Merge possibly late-arriving versions into the history and return the new or changed versions.

    Rows with the same key and `valid_from` are deduplicated by keeping the earliest `snapshot_date_col`,
    nulls first, so the result does not depend on arrival order. A key's last version stays open unless
    `end_times_df` has an `ended_at` for the key, in which case it closes at the later of `ended_at`
    and its own `valid_from`.
    """
    stored_df = history_df.withColumnRenamed("valid_to", "_stored_to").withColumn(
        "_stored", F.lit(True)
    )
    precedence = [F.asc_nulls_first(snapshot_date_col), F.asc_nulls_last("_stored")]
    deduplicated_df = take_first_per_key(
        union_by_name([stored_df, versions_df]), [key, "valid_from"], precedence
    )
    merged_df = add_next_timestamp(
        deduplicated_df,
        key,
        "valid_from",
        "valid_to",
        sampled=union_by_name([stored_df, versions_df]),
    )
    if end_times_df is not None:
        valid_to_expr = F.expr(
            "coalesce(valid_to, if(ended_at < valid_from, valid_from, ended_at))"
        )
        with_end_times_df = broadcast_or_salted_join(
            merged_df, end_times_df, key, spread_by=["valid_from"]
        )
        merged_df = with_end_times_df.withColumn("valid_to", valid_to_expr)
    return merged_df.where("_stored IS NULL OR NOT valid_to <=> _stored_to").select(
        *history_df.columns
    )
