"""Manager health (churn risk) status, updated incrementally as entries arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.models.entries import IS_TEAM_ENTRY, add_manager_columns
from tallyboard.models.managers import is_recent, select_managers, add_health_status
from tallyboard.models.staging import apply_schema
from tallyboard.models.teams import get_board_managers
from tallyboard.sources.tables import ENTRIES
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import LIVE, Warehouse
from tallyboard.streaming.runner import (
    Schedule,
    build_batch_metadata,
    start_foreach_batch,
    is_batch_committed,
    get_last_batch_id,
)

# Each batch appends partial counts, which are compacted once this many appends have accumulated.
MAX_APPENDED_BATCHES = 24


def health_table(warehouse: Warehouse) -> Table:
    """Return the health table: one row per manager, with the same statuses as the daily health mart."""
    return warehouse.table(LIVE, "manager_health")


def track_manager_health(
    raw_entries: DataFrame,
    users: DataFrame,
    boards: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Compute every manager's health as of `run_date`, then update those whose teams log entries in each batch.

    `users` and `boards` are staging models and are read once. Initial statuses come from stored counts
    per manager and day, so restarting with a later run date does not reprocess any entries. Each batch
    incrementally updates only the managers it affects.
    """
    manager_health = health_table(warehouse)
    board_managers = warehouse.table(LIVE, "board_managers")
    daily_counts = warehouse.table(LIVE, "team_entries_by_day").create(
        "manager_id string, entry_date date, count bigint"
    )
    board_managers.replace(get_board_managers(boards))
    activity_df = (
        select_managers(users)
        .select("manager_id")
        .join(
            _aggregate_manager_activity(daily_counts.read(), run_date),
            "manager_id",
            "left",
        )
    )
    manager_health.replace(
        add_health_status(activity_df.fillna(0, ["entries_30d"]), F.lit(run_date)),
        build_batch_metadata(get_last_batch_id(daily_counts)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            add_manager_columns(batch_df, board_managers.read())
            .where(IS_TEAM_ENTRY)
            .groupBy("manager_id", "entry_date")
            .count()
        )
        if not is_batch_committed(daily_counts, batch_id):
            daily_counts.append(counts_df, build_batch_metadata(batch_id))
        if len(daily_counts.version().folders) >= MAX_APPENDED_BATCHES:
            daily_counts.replace(
                daily_counts.read()
                .groupBy("manager_id", "entry_date")
                .agg(F.expr("sum(count) AS count"))
            )
        if not is_batch_committed(manager_health, batch_id):
            with ScratchSpace(warehouse.spark) as scratch:
                deltas_df = scratch.keep(
                    _aggregate_manager_activity(counts_df, run_date).toDF(
                        "manager_id", "latest", "more"
                    )
                )
                joined_df = manager_health.read_matching(
                    deltas_df.select("manager_id")
                ).join(deltas_df, "manager_id")
                merge_exprs = [
                    "greatest(last_entry_at, latest) AS last_entry_at",
                    "entries_30d + more AS entries_30d",
                ]
                updates_df = add_health_status(
                    joined_df.selectExpr("manager_id", *merge_exprs), F.lit(run_date)
                )
                manager_health.upsert(
                    updates_df, ["manager_id"], build_batch_metadata(batch_id)
                )

    entries_df = apply_schema(raw_entries, ENTRIES).select(
        "entry_id", "board_id", "employee_id", "entry_date"
    )
    return start_foreach_batch(
        entries_df.dropDuplicates(["entry_id"]),
        process_batch,
        warehouse,
        "manager_health",
        schedule,
    )


def _aggregate_manager_activity(
    daily_counts_df: DataFrame, run_date: date
) -> DataFrame:
    return daily_counts_df.groupBy("manager_id").agg(
        F.expr("max(entry_date) AS last_entry_at"),
        F.sum(F.when(is_recent(F.lit(run_date)), F.col("count")).otherwise(0)).alias(
            "entries_30d"
        ),
    )
