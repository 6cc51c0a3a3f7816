"""Watermark-based incremental loading of the typed entries table, with reconciliation to find missed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyboard.functions.text import parse_or_null
from tallyboard.models.staging import malformed, apply_schema
from tallyboard.operators.compare import diff_tables
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.sources.changes import split_daily_extracts
from tallyboard.sources.tables import ENTRIES, INSTANT
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, QUARANTINE, STAGING, Warehouse

OUTCOME_COLUMNS = ("taken", "passed_over", "quarantined")
RUN_SCHEMA = "extract_date date, taken bigint, passed_over bigint, quarantined bigint"


def get_entries_table(warehouse: Warehouse) -> Table:
    """Return the typed entries table, which has one row per entry."""
    return warehouse.table(STAGING, "entries")


def _build_watermark_metadata() -> dict:
    """Return the metadata that advances the watermark. It is computed from the written rows and committed with them."""
    return {"mark_micros": F.max(F.unix_micros("updated_at"))}


def load_entries(warehouse: Warehouse, extract: DataFrame) -> int:
    """Overwrite the entries from a full extract and set the watermark to their latest update time."""
    return get_entries_table(warehouse).replace(
        deduplicate_by_key(apply_schema(extract, ENTRIES), "entry_id"),
        _build_watermark_metadata(),
    )


def quarantine_malformed(warehouse: Warehouse, changes: DataFrame) -> int:
    """Upsert the malformed rows of entry extracts into the quarantine table unmodified. This is idempotent."""
    malformed_df = changes.where(malformed(ENTRIES)).distinct()
    return warehouse.table(QUARANTINE, "entry_changes").upsert(
        malformed_df, ["id", "extract_date"]
    )


def load_entry_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Load each daily extract, oldest first, and record each run's counts in the audit trail.

    A run upserts the rows updated after the watermark and skips the rest, even if they are new entries.
    Malformed rows are quarantined and never advance the watermark.
    """
    quarantine_malformed(warehouse, changes)
    runs = []
    try:
        for extract_date, extract in split_daily_extracts(changes).items():
            runs.append(
                {
                    "extract_date": extract_date,
                    **_merge_after_watermark(get_entries_table(warehouse), extract),
                }
            )
    finally:
        warehouse.table(AUDIT, "entry_loads").append(
            create_literal_df(warehouse.spark, runs, RUN_SCHEMA)
        )
    warehouse.compact()


def _merge_after_watermark(table: Table, extract: DataFrame) -> dict[str, int]:
    watermark = table.notes().get("mark_micros")
    updated_micros = F.expr(
        f"unix_micros({parse_or_null(ENTRIES.changed_at, INSTANT)})"
    )
    is_new = (
        updated_micros.isNotNull() if watermark is None else updated_micros > watermark
    )
    outcome = (
        F.when(malformed(ENTRIES), "quarantined")
        .when(is_new, "taken")
        .otherwise("passed_over")
    )

    observation = Observation()
    classified_df = deduplicate_by_key(extract, "id").withColumn("_outcome", outcome)
    observed_df = classified_df.observe(
        observation,
        *(
            F.expr(f"count_if(_outcome = '{name}') AS {name}")
            for name in OUTCOME_COLUMNS
        ),
    )
    table.upsert(
        apply_schema(observed_df.where("_outcome = 'taken'"), ENTRIES),
        ["entry_id"],
        _build_watermark_metadata(),
    )
    return observation.get


def reconcile(
    warehouse: Warehouse, name: str, source: DataFrame, target: DataFrame, key: str
) -> Table:
    """Store the rows that differ between a loaded table and its source, along with both row counts."""
    diff_table = warehouse.table(AUDIT, f"{name}_differences")
    differing_rows = diff_table.replace(diff_tables(source, target, key))
    tagged_df = source.selectExpr("true AS in_source").unionByName(
        target.selectExpr("false AS in_source")
    )
    counts_df = tagged_df.selectExpr(
        "count_if(in_source) AS source_rows", "count_if(NOT in_source) AS target_rows"
    )
    summary_df = counts_df.selectExpr(
        "*",
        "source_rows = target_rows AS counts_agree",
        f"{differing_rows}L AS differing_rows",
    )
    warehouse.table(AUDIT, f"{name}_reconciliations").append(summary_df)
    return diff_table
