"""SCD Type 2 history of user records, maintained across snapshot runs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.models.staging import LOADED_AT, apply_schema
from tallyboard.operators.history import compute_scd2_changes, create_open_versions
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.sources.tables import USERS
from tallyboard.storage.merging import ADDED, CHANGED, upsert_changes
from tallyboard.storage.table import CHANGE, PartitionSpec, Table

# Partition open and closed versions separately, since merges never need the closed ones.
HISTORY_PARTITION_SPEC = PartitionSpec("if(valid_to IS NULL, 'open', 'closed')")


def user_snapshot(users: DataFrame) -> DataFrame:
    """Convert each staged user row to an open version valid from `updated_at`."""
    return create_open_versions(users.drop(LOADED_AT), "user_id", "updated_at")


def merge_snapshot(history: Table, snapshot: DataFrame) -> int:
    """Merge a `user_snapshot` into the history table and return the number of versions written.

    Only newly opened or closed versions are written, so replaying a snapshot is a no-op.
    """
    if not history.exists():
        return history.replace(
            deduplicate_by_key(snapshot, "user_id"), layout=HISTORY_PARTITION_SPEC
        )
    open_versions = history.read_matching(
        snapshot.select("user_id"), partitions=lambda partition: partition == "open"
    )
    changes_df = compute_scd2_changes(open_versions, snapshot, "user_id")
    upserts_df = changes_df.withColumn(
        CHANGE, F.expr(f"if(valid_to IS NULL, '{ADDED}', '{CHANGED}')")
    )
    return upsert_changes(history, upserts_df, ["user_id", "valid_from"])


def merge_extracts(history: Table, extracts: Iterable[DataFrame]) -> None:
    """Merge raw user extracts, full or daily, into the history table in order."""
    for extract in extracts:
        merge_snapshot(history, user_snapshot(apply_schema(extract, USERS)))
