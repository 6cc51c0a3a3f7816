"""Raw ingestion: a resumable full refresh of the nine source tables, with an audit trail."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.clock import Clock
from tallyboard.functions.text import quoted
from tallyboard.loading.landing import load_raw
from tallyboard.models.staging import LOADED_AT
from tallyboard.operators.summaries import summarise_tables
from tallyboard.session import run_concurrently
from tallyboard.sources.base import Source
from tallyboard.sources.tables import SOURCE_TABLES
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, RAW, Warehouse

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "run_no int, table_name string, status string, live_rows bigint, run_at timestamp"
)


def get_load_audit_table(warehouse: Warehouse) -> Table:
    """Return the load audit table, which has one row per `ingest` run and source table."""
    return warehouse.table(AUDIT, "raw_loads").create(AUDIT_SCHEMA)


def ingest(
    warehouse: Warehouse, source: Source, clock: Clock, resume: bool = False
) -> int:
    """Refresh the raw tables in order and return the run number recorded in the audit trail.

    The first error stops the run and is raised after the audit trail is written. With `resume`,
    tables that the previous run completed are skipped. Each table's load number is committed
    atomically with its data, so resuming also works after a run was killed.
    """
    audit_table = get_load_audit_table(warehouse)
    previous_run = audit_table.notes()
    run_no = previous_run.get("run_no", 0) + 1
    load_no = previous_run.get("load_no", run_no) if resume else run_no
    audit_table.annotate({"run_no": run_no, "load_no": load_no})

    def load_table(name: str) -> str:
        if resume and warehouse.table(RAW, name).notes().get("load_no") == load_no:
            return "kept"
        return load_raw(warehouse, source, name, clock.now, {"load_no": load_no})

    statuses = dict.fromkeys(SOURCE_TABLES, "not_run")
    try:
        for name in SOURCE_TABLES:
            statuses[name] = "failed"
            statuses[name] = load_table(name)
            log.info("raw %s: %s", name, statuses[name])
    finally:
        audit_rows = [
            {
                "run_no": run_no,
                "table_name": name,
                "status": status,
                "live_rows": warehouse.table(RAW, name).row_count(),
                "run_at": clock.now.isoformat(),
            }
            for name, status in statuses.items()
        ]
        audit_table.append(create_literal_df(warehouse.spark, audit_rows, AUDIT_SCHEMA))
    return run_no


def describe_raw_layer(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct ids, null cells and characters of each raw table by scanning its files."""

    def compute_row_stats(name: str) -> DataFrame:
        df = warehouse.table(RAW, name).read()
        columns = [quoted(column) for column in df.columns if column != LOADED_AT]
        return df.selectExpr(
            "id",
            " + ".join(f"int({column} IS NULL)" for column in columns) + " AS nulls",
            " + ".join(f"coalesce(length({column}), 0L)" for column in columns)
            + " AS characters",
        )

    summary_df = summarise_tables(
        run_concurrently(warehouse.spark, compute_row_stats, SOURCE_TABLES),
        F.expr("count(DISTINCT id) AS distinct_ids"),
        F.expr("coalesce(sum(nulls), 0) AS null_cells"),
        F.expr("coalesce(sum(characters), 0) AS text_length"),
    )
    load_order = (
        f"int(array_position(array{tuple(SOURCE_TABLES)}, table_name)) AS load_order"
    )
    return summary_df.selectExpr("table_name", load_order, *summary_df.columns[1:])
