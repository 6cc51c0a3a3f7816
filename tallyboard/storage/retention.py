"""Retention and cleanup of superseded data.

A run deletes only the data that it wrote. All other expired directories are listed in an audit
table, for a separate job that has delete permissions on the storage.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame

from tallyboard.clock import Clock
from tallyboard.operators.summaries import summarise_tables
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, Warehouse

FOLDER_SCHEMA = "layer string, table_name string, folder string, replaced_at timestamp"


def get_replaced_data_table(warehouse: Warehouse) -> Table:
    """Return the audit table of directories not in use after the last run. A null `replaced_at` marks a failed or unfinished write."""
    return warehouse.table(AUDIT, "replaced_data")


def get_expired_data_table(warehouse: Warehouse) -> Table:
    """Return the audit table of directories expired by a vacuum. `is_removed` is false while deletion is pending."""
    return warehouse.table(AUDIT, "expired_data")


def _list_superseded_folders(warehouse: Warehouse) -> list[dict]:
    return [
        {
            "layer": layer,
            "table_name": name,
            "folder": folder,
            "replaced_at": replaced_at,
        }
        for (layer, name), table in warehouse.stored_tables().items()
        for folder, replaced_at in table.superseded().items()
    ]


def record_replaced_folders(warehouse: Warehouse) -> None:
    """Record the superseded directories and when each was replaced."""
    audit_table = get_replaced_data_table(warehouse).create(FOLDER_SCHEMA)
    folders = _list_superseded_folders(warehouse)
    if folders:
        audit_table.replace(create_literal_df(warehouse.spark, folders, FOLDER_SCHEMA))
    else:
        audit_table.clear()


def vacuum_expired_data(warehouse: Warehouse, clock: Clock, grace: timedelta) -> Table:
    """Expire data replaced at least `grace` ago, according to the version files, and return the audit table.

    Current data, data within the grace period and in-progress writes are not affected. The audit table is
    updated before anything is deleted, so an interrupted vacuum can be rerun, and reruns are idempotent.
    """
    audit_table = get_expired_data_table(warehouse).create(
        f"{FOLDER_SCHEMA}, is_removed boolean"
    )
    cutoff = clock.now - grace

    def update_audit_table() -> None:
        expired_folders = [
            row
            for row in _list_superseded_folders(warehouse)
            if row["replaced_at"] and row["replaced_at"] <= cutoff
        ]
        expired_df = create_literal_df(
            warehouse.spark, expired_folders, FOLDER_SCHEMA
        ).selectExpr("*", "false AS is_removed")
        pending_df = audit_table.read().where("NOT is_removed")
        removed_df = pending_df.exceptAll(expired_df).selectExpr(
            "* EXCEPT (is_removed)", "true AS is_removed"
        )
        audit_table.upsert(
            expired_df.exceptAll(pending_df).union(removed_df), ["folder"]
        )

    update_audit_table()
    for table in warehouse.stored_tables().values():
        table.expire(cutoff)
    update_audit_table()
    return audit_table


def build_version_report(
    tables: dict[str, Table], clock: Clock, grace: timedelta
) -> DataFrame:
    """Report the state (live, retained or expired) and published and stored row counts of each table version.

    Intended for tables that are fully overwritten. Stored rows are counted from the data files, so
    materialise the report before deleting any more data.
    """
    report_rows, remaining_dfs = [], {}
    for name, table in tables.items():
        history = table.versions()
        for version, next_version in zip_longest(history, history[1:]):
            is_expired = (
                next_version
                and datetime.fromisoformat(next_version.published_at)
                <= clock.now - grace
            )
            remaining_dfs[label := f"{name} {version.number}"] = table.remains(version)
            report_rows.append(
                {
                    "label": label,
                    "table_name": name,
                    "run_date": Clock(
                        datetime.fromisoformat(version.published_at)
                    ).today,
                    "state": (
                        "expired"
                        if is_expired
                        else "retained" if next_version else "live"
                    ),
                    "published_rows": version.folder_rows,
                }
            )
    counts_df = summarise_tables(remaining_dfs).toDF("label", "stored_rows")
    schema = "label string, table_name string, run_date date, state string, published_rows bigint"
    return (
        create_literal_df(counts_df.sparkSession, report_rows, schema)
        .join(counts_df, "label")
        .drop("label")
    )
