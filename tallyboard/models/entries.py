"""Work entry models: enrich entries with the board manager and flag each employee's first entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.models.teams import add_board_manager
from tallyboard.operators.keys import (
    INPUT_PARTITION_ID_SQL,
    HotKeysProvider,
    deduplicate_by_key,
    take_first_per_key,
    hot_keys,
)
from tallyboard.operators.sifting import estimate_bloom_capacity, split_by_bloom_filter

IS_PUBLISHED = "status = 'published'"
IS_TEAM_ENTRY = "manager_id IS NOT NULL AND NOT is_self_entry"
IS_SELF_ENTRY = "coalesce(employee_id = manager_id, false)"

# Sort order used to select an employee's first published entry (nulls last).
FIRST_ENTRY_ORDER = ("entry_date", "created_at", "entry_id")

ENRICHED_COLUMNS = (
    "entry_id",
    "board_id",
    "employee_id",
    "created_by_user_id",
    "manager_id",
    "category",
    "status",
    "visibility",
    "entry_date",
    "created_at",
    "is_self_entry",
    "is_first_entry",
)
FACT_COLUMNS = (
    "entry_id",
    "board_id",
    "employee_id",
    "manager_id",
    "category",
    "status",
    "visibility",
    "is_self_entry",
    "is_first_entry",
    "entry_date",
)


def add_manager_columns(
    entries: DataFrame,
    boards: DataFrame,
    hot_boards: HotKeysProvider | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Add the board's `manager_id` and an `is_self_entry` flag for entries about that manager.

    Entries on unknown boards are kept with a null manager. Set `has_copies` if `entries` may contain
    duplicates. No column distinguishes them, so hot boards are then also salted by input partition ID;
    apply any filters before calling this function.
    """
    salt_columns = (
        ["employee_id", INPUT_PARTITION_ID_SQL] if has_copies else ["entry_id"]
    )
    joined_df = add_board_manager(entries, boards, *salt_columns, hot=hot_boards)
    return joined_df.withColumn("is_self_entry", F.expr(IS_SELF_ENTRY))


def get_first_entries(entries: DataFrame) -> DataFrame:
    """Return each employee's earliest published entry across all boards, including self-entries."""
    return take_first_per_key(
        entries.where(IS_PUBLISHED),
        ["employee_id"],
        [F.asc_nulls_last(name) for name in FIRST_ENTRY_ORDER],
    )


def add_first_entry_flag(entries: DataFrame, first_entries: DataFrame) -> DataFrame:
    """Add `is_first_entry`, which is true for entries present in `first_entries`."""
    # distinct() tells Spark the join cannot fan out, so it can eliminate the join when the flag is unused.
    first_entry_ids = (
        first_entries.select("entry_id").distinct().withColumn("_first", F.lit(True))
    )
    flagged_df = entries.join(first_entry_ids, "entry_id", "left")
    return flagged_df.withColumn("is_first_entry", F.expr("_first IS NOT NULL")).drop(
        "_first"
    )


def int_entries_enriched(
    entries: DataFrame,
    boards: DataFrame,
    hot_boards: HotKeysProvider | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Return one row per entry, with its board's manager and the self-entry and first-entry flags."""
    first_entries = get_first_entries(entries)
    if has_copies:
        # Join the flag while rows are still partitioned by entry_id, so only a salted board join reshuffles them.
        flagged_df = add_first_entry_flag(
            deduplicate_by_key(entries, "entry_id"), first_entries
        )
    else:
        candidates_df, unmatched_df = split_by_bloom_filter(
            entries, first_entries.select("entry_id"), estimate_bloom_capacity(entries)
        )
        flagged_df = add_first_entry_flag(candidates_df.hint("merge"), first_entries)
        flagged_df = flagged_df.unionByName(
            unmatched_df.withColumn("is_first_entry", F.lit(False))
        )
    return add_manager_columns(
        flagged_df, boards, hot_boards or _hot_boards(entries)
    ).select(*ENRICHED_COLUMNS)


def fct_entries(enriched: DataFrame) -> DataFrame:
    """Return the entry fact table used by the engagement metrics."""
    return enriched.select(*FACT_COLUMNS)


def team_entries(
    entries: DataFrame,
    boards: DataFrame,
    hot_boards: HotKeysProvider | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Return deduplicated staged entries on boards that have a manager, excluding self-entries.

    Intended for jobs that need a subset of entries: filters on `entries` apply before any shuffle.
    """
    deduplicated_df = deduplicate_by_key(entries, "entry_id") if has_copies else entries
    return add_manager_columns(
        deduplicated_df, boards, hot_boards or _hot_boards(entries)
    ).where(IS_TEAM_ENTRY)


def _hot_boards(entries: DataFrame) -> HotKeysProvider:
    """Return a hot key provider for `board_id`. Counting duplicates too reads one column and avoids a second shuffle."""
    return lambda: hot_keys(entries, "board_id")
