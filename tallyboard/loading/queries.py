"""Load jobs that read a folder of Parquet extracts, each writing to a new warehouse in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.loading.incremental import (
    get_entries_table,
    load_entries,
    load_entry_changes,
    reconcile,
)
from tallyboard.loading.ingest import describe_raw_layer, ingest
from tallyboard.loading.paging import get_page
from tallyboard.loading.purge import DEMO_EMAIL_PATTERN, purge_accounts
from tallyboard.loading.screening import read_quarantine_report, screen
from tallyboard.models.staging import apply_schema, apply_schema_dropping_malformed
from tallyboard.operators.keys import deduplicate_by_key, union_by_name
from tallyboard.session import run_concurrently
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.changes import split_daily_extracts, get_latest_changes
from tallyboard.sources.tables import ENTRIES, SOURCE_TABLES
from tallyboard.storage.warehouse import RAW, Warehouse


def ingest_all(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Refresh the raw layer from the nine source tables and return per-table statistics."""
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, ParquetSource(spark, source_dir), clock)
    return describe_raw_layer(warehouse)


def upsert_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each daily extract into the raw users by id and return the result."""
    source = ParquetSource(spark, source_dir)
    users = Warehouse.scratch(spark).table(RAW, "users")
    users.replace(deduplicate_by_key(source.read("users"), "id"))
    for extract in split_daily_extracts(source.read("user_changes")).values():
        users.upsert(deduplicate_by_key(extract.drop("extract_date"), "id"), ["id"])
    users.compact()
    return users.read()


def _load_entries_daily(spark: SparkSession, source: ParquetSource) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_entries(warehouse, source.read("entries"))
    load_entry_changes(warehouse, source.read("entry_changes"))
    return warehouse


def incremental_entries_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed entries after a full load and one watermark-based load per daily extract."""
    return get_entries_table(
        _load_entries_daily(spark, ParquetSource(spark, source_dir))
    ).read()


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the entries that the watermark-based load misses or leaves stale."""
    source = ParquetSource(spark, source_dir)
    warehouse = _load_entries_daily(spark, source)
    changes = apply_schema_dropping_malformed(
        source.read("entry_changes"), ENTRIES, "extract_date"
    )
    expected_df = get_latest_changes(
        union_by_name([apply_schema(source.read("entries"), ENTRIES), changes]),
        "entry_id",
    )
    return reconcile(
        warehouse,
        "entries",
        expected_df,
        get_entries_table(warehouse).read(),
        "entry_id",
    ).read()


def quarantine_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the source tables against the staging assertions and list the quarantined records."""
    warehouse = Warehouse.scratch(spark)
    screen(warehouse, ParquetSource(spark, source_dir))
    return read_quarantine_report(warehouse)


def entries_page(
    spark: SparkSession, source_dir: str, offset: int = 200, size: int = 1000
) -> DataFrame:
    """Return one page of the raw entries, ordered by id."""
    entries = ParquetSource(spark, source_dir).read("entries")
    return get_page(
        entries.select("id", "boardId", "employeeId", "entryDate", "status"),
        "id",
        size,
        offset,
    )
