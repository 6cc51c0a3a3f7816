"""Raw loads that allow source schema drift and record it in an audit table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallyboard.clock import Clock
from tallyboard.loading.landing import land, refresh
from tallyboard.models.staging import (
    LOADED_AT,
    MissingColumnsError,
    build_staging_model,
)
from tallyboard.sources.tables import SourceTable
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, RAW, Warehouse

log = logging.getLogger(__name__)

DRIFT_SCHEMA = """
    load_no int, raw_columns string, added string, removed string,
    raw_rows bigint, staging_ok boolean, staged_rows bigint"""


def get_drift_audit_table(warehouse: Warehouse, source_table: SourceTable) -> Table:
    """Return the source table's drift audit table, which has one row per `load_with_drift_audit` run."""
    return warehouse.table(AUDIT, f"{source_table.name}_drift")


def _get_source_columns(table: Table) -> list[str]:
    return [name for name in table.read().columns if name != LOADED_AT]


def load_with_drift_audit(
    warehouse: Warehouse, source_table: SourceTable, extract: DataFrame, clock: Clock
) -> None:
    """Refresh a raw table, then record added and removed columns and whether its staging model still builds."""
    table = warehouse.table(RAW, source_table.name)
    old_columns = _get_source_columns(table) if table.exists() else extract.columns
    refresh(table, land(extract, clock.now))
    new_columns = _get_source_columns(table)

    try:
        staged_rows = build_staging_model(table.read(), source_table, clock).count()
    except MissingColumnsError as error:
        log.warning("%s", error)
        staged_rows = None

    audit_table = get_drift_audit_table(warehouse, source_table)
    report = {
        "load_no": (audit_table.row_count() or 0) + 1,
        "raw_columns": ",".join(new_columns),
        "added": ",".join(sorted(set(new_columns) - set(old_columns))) or None,
        "removed": ",".join(sorted(set(old_columns) - set(new_columns))) or None,
        "raw_rows": table.row_count(),
        "staging_ok": staged_rows is not None,
        "staged_rows": staged_rows,
    }
    audit_table.append(create_literal_df(warehouse.spark, [report], DRIFT_SCHEMA))
