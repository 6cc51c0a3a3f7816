"""Streaming jobs over the daily change extracts: current entries and user history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.loading.incremental import quarantine_malformed
from tallyboard.models.staging import apply_schema, apply_schema_dropping_malformed
from tallyboard.operators.history import merge_late_versions
from tallyboard.operators.keys import (
    deduplicate_by_key,
    take_first_per_key,
    union_by_name,
)
from tallyboard.sources.tables import ENTRIES, USERS
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import LIVE, Warehouse
from tallyboard.streaming.runner import Schedule, start_foreach_batch

# Stored rows carry their extract date. It is null for rows from the full extract, so they sort as oldest.
NULL_EXTRACT_DATE_SQL = "date(NULL) AS extract_date"

TRACKED_USER_COLUMNS = ("email", "role", "org_name", "job_title")


def current_entries_table(warehouse: Warehouse) -> Table:
    """Return the table holding the latest typed record for each entry, with its `extract_date`."""
    return warehouse.table(LIVE, "entries")


def merge_entry_changes(
    raw_changes: DataFrame,
    raw_entries: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Upsert changes into the current entries, bootstrapping from the full extract `raw_entries` on the first run.

    Records are ordered by update time, then by extract date, so a stale change never overwrites
    a newer row. Malformed changes are quarantined.
    """
    table = current_entries_table(warehouse)
    if not table.exists():
        table.replace(
            deduplicate_by_key(
                apply_schema(raw_entries, ENTRIES, NULL_EXTRACT_DATE_SQL), "entry_id"
            )
        )

    # In a struct, null compares as lower than any value.
    recency = F.struct("updated_at", "extract_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_malformed(warehouse, batch_df)
        incoming_df = apply_schema_dropping_malformed(batch_df, ENTRIES, "extract_date")
        existing_df = table.read_matching(batch_df.selectExpr("id AS entry_id"))
        updates_df = (
            take_first_per_key(incoming_df, ["entry_id"], [recency.desc()])
            .join(
                existing_df.select("entry_id", recency.alias("stored")),
                "entry_id",
                "left",
            )
            .where(F.isnull("stored") | (recency > F.col("stored")))
        )
        table.upsert(updates_df.drop("stored"), ["entry_id"])

    return start_foreach_batch(
        raw_changes, process_batch, warehouse, "entries", schedule
    )


def user_history_table(warehouse: Warehouse) -> Table:
    """Return the history table: one row per user and update time, with the `extract_date` it first appeared in."""
    return warehouse.table(LIVE, "user_history")


def _to_user_versions(raw_users: DataFrame) -> DataFrame:
    typed_df = apply_schema(
        raw_users.where(f"{USERS.changed_at} IS NOT NULL"), USERS, "extract_date"
    )
    return typed_df.selectExpr(
        "user_id", *TRACKED_USER_COLUMNS, "extract_date", "updated_at AS valid_from"
    )


def track_user_history(
    raw_changes: DataFrame,
    raw_users: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain an SCD Type 2 user history, bootstrapping from the full extract `raw_users` on the first run.

    Unlike the daily snapshot, this records a late-arriving update as a separate version.
    """
    table = initialize_user_history(user_history_table(warehouse), raw_users)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_user_versions(table, batch_df)

    return start_foreach_batch(
        raw_changes, process_batch, warehouse, "user_history", schedule
    )


def initialize_user_history(table: Table, raw_users: DataFrame) -> Table:
    """Populate the history table from the full extract if it does not exist yet, and return it."""
    if not table.exists():
        initial_versions_df = deduplicate_by_key(
            _to_user_versions(raw_users.selectExpr("*", NULL_EXTRACT_DATE_SQL)),
            "user_id",
        )
        table.replace(
            initial_versions_df.selectExpr("*", "timestamp(NULL) AS valid_to")
        )
    return table


def merge_user_versions(
    table: Table, raw_changes: DataFrame, end_times_df: DataFrame | None = None
) -> None:
    """Merge changes into the history. `end_times_df` lists additional users to process, with `ended_at` if deleted."""
    versions_df = _to_user_versions(raw_changes)
    existing_df = table.read_matching(
        union_by_name(
            df.select("user_id") for df in (versions_df, end_times_df) if df is not None
        )
    )
    table.upsert(
        merge_late_versions(
            existing_df, versions_df, "user_id", "extract_date", end_times_df
        ),
        ["user_id", "valid_from"],
    )
