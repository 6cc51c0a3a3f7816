"""Incremental daily pipeline: propagate each day's changes and deletions to the marts without a full reload."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.clock import Clock
from tallyboard.loading.change_feed import Records, get_table_changes
from tallyboard.models.user_history import merge_extracts
from tallyboard.operators.keys import limit_broadcast_size, union_by_name
from tallyboard.plans.daily import compute_control_totals
from tallyboard.plans.mart_updates import MART_NAMES, build_missing_marts, update_marts
from tallyboard.session import run_concurrently
from tallyboard.sources.changes import CHANGE_TABLES
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.merging import get_change_counts
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, MARTS, SNAPSHOTS, Warehouse

log = logging.getLogger(__name__)

CHANGE_COUNTS_SCHEMA = "rows_added bigint, rows_removed bigint, rows_changed bigint"
AUDIT_SCHEMA = f"run_date date, relation_name string, row_count bigint, {CHANGE_COUNTS_SCHEMA}, control_total decimal(18,2)"


def get_catch_up_audit_table(warehouse: Warehouse) -> Table:
    """Return the audit table with one row per applied day and relation."""
    return warehouse.table(AUDIT, "catch_up").create(AUDIT_SCHEMA)


def catch_up(
    records: Records,
    change_feed_df: DataFrame,
    through: date,
    since: date | None = None,
) -> None:
    """Apply each pending day of the change feed up to and including `through`, oldest first.

    Days before `since` are skipped because a full extract already covers them. Missing tables are first
    built as of the preceding day. A day counts as applied once its audit rows are published. All earlier
    steps are idempotent, so a restart neither loses nor duplicates data.
    """
    warehouse = records.warehouse
    applied_through = get_catch_up_audit_table(warehouse).notes().get("applied_through")
    if applied_through:
        since = max(
            since or date.min, date.fromisoformat(applied_through) + timedelta(days=1)
        )
    since = since or change_feed_df.agg(F.min("extract_date")).first()[0] or through
    history_table = warehouse.table(SNAPSHOTS, "scd_users")
    records.store(CHANGE_TABLES)
    build_missing_marts(records, Clock.on(since - timedelta(days=1)))
    if not history_table.exists():
        merge_extracts(history_table, [records.read("users")])

    relations = {name: records.table(name) for name in CHANGE_TABLES}
    relations |= {name: warehouse.table(MARTS, name) for name in MART_NAMES} | {
        "scd_users": history_table
    }
    with limit_broadcast_size(warehouse.spark):
        for offset in range((through - since).days + 1):
            run_date = since + timedelta(offset)
            _apply_daily_extracts(
                records,
                change_feed_df.where(F.col("extract_date") == run_date),
                run_date,
                relations,
            )
    warehouse.compact()


def _apply_daily_extracts(
    records: Records,
    extracts_df: DataFrame,
    run_date: date,
    relations: dict[str, Table],
) -> None:
    audit_table = get_catch_up_audit_table(records.warehouse)
    clock = Clock.on(run_date)
    if audit_table.notes().get("started") != run_date.isoformat():
        audit_table.annotate(
            {
                "started": run_date.isoformat(),
                "before": {
                    name: get_change_counts(table) for name, table in relations.items()
                },
            }
        )

    merge_user_history = partial(
        merge_extracts,
        relations["scd_users"],
        [get_table_changes(extracts_df, "users")],
    )
    run_concurrently(
        audit_table.spark,
        call,
        [partial(records.merge, extracts_df, clock), merge_user_history],
    )
    update_marts(records, clock)

    baseline_counts = audit_table.notes()["before"]
    count_deltas = (
        {"table_name": name}
        | {
            change_type: count - baseline_counts[name][change_type]
            for change_type, count in get_change_counts(table).items()
        }
        for name, table in relations.items()
    )
    # Each task reports the metrics of its whole stage to the driver, so use a separate stage per table.
    totals_df = union_by_name(
        compute_control_totals({name: table.read()})
        for name, table in relations.items()
    )
    report_df = create_literal_df(
        audit_table.spark, count_deltas, f"table_name string, {CHANGE_COUNTS_SCHEMA}"
    ).join(totals_df, "table_name")
    audit_df = report_df.withColumnRenamed("table_name", "relation_name").withColumn(
        "run_date", F.lit(run_date)
    )
    audit_table.append(audit_df, {"applied_through": run_date.isoformat()})
    log.info("applied the extracts of %s", run_date)
