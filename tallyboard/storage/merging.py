"""Incremental merges into stored tables that write only changed rows and track change counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import quoted
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.storage.table import CHANGE, REMOVED, Table

ADDED, CHANGED = "added", "changed"
CHANGE_TYPES = (ADDED, REMOVED, CHANGED)


def get_change_counts(table: Table) -> dict[str, int]:
    """Return the cumulative `rows_added`, `rows_removed` and `rows_changed` across all of a table's merges."""
    metadata = table.notes()
    return {
        f"rows_{change_type}": metadata.get(f"rows_{change_type}", 0)
        for change_type in CHANGE_TYPES
    }


def upsert_changes(table: Table, changes_df: DataFrame, key: Sequence[str]) -> int:
    """Upsert rows labelled with a change type in CHANGE, updating the change counts in the same commit."""
    previous_counts = get_change_counts(table)
    # A sum over no rows is null, which preserves the stored count, so an empty batch creates no new version.
    counts = {
        f"rows_{change_type}": F.sum(F.when(F.col(CHANGE) == change_type, 1))
        + previous_counts[f"rows_{change_type}"]
        for change_type in CHANGE_TYPES
    }
    return table.upsert(changes_df, key, counts)


def sync_table(
    table: Table,
    source_df: DataFrame,
    key: str,
    scope_df: DataFrame | None = None,
    ignoring: Sequence[str] = (),
) -> int:
    """Sync the table to `source_df` for the keys in `scope_df` (default: all) and return the number of changes.

    Keys missing from `source_df` are deleted. Rows that differ only in the `ignoring` columns are not updated.
    """
    target_df = (
        table.read()
        if scope_df is None
        else deduplicate_by_key(table.read_matching(scope_df), key)
    )
    value_columns = [name for name in target_df.columns if name != key]
    comparison_struct = F.struct(
        *(quoted(name) for name in value_columns if name not in ignoring)
    )
    old_df = target_df.select(key, comparison_struct.alias("_old"))
    diff_df = (
        source_df.withColumn("_new", comparison_struct)
        .join(old_df, key, "full")
        .where("NOT _new <=> _old")
    )
    change_type_sql = f"CASE WHEN _new IS NULL THEN '{REMOVED}' WHEN _old IS NULL THEN '{ADDED}' ELSE '{CHANGED}' END"
    return upsert_changes(
        table,
        diff_df.selectExpr(
            key, *map(quoted, value_columns), f"{change_type_sql} AS {CHANGE}"
        ),
        [key],
    )
