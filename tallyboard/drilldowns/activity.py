"""Drill-downs into the entries underlying the engagement metrics and health ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.functions.calendar import utc_day
from tallyboard.models import entries, managers, teams
from tallyboard.models.codes import ENTRY_STATUSES
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.operators.keys import (
    INPUT_PARTITION_ID_SQL,
    broadcast_or_salted_join,
    deduplicate_by_key,
)


def _staged(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    return Models.over(spark, inputs)["stg_entries"]


def _read_enriched_entries(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    return Models.over(spark, inputs)["int_entries_enriched"]


def recent_entries(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the entries in the recent activity window as of the run date, including future-dated entries."""
    recent_df = Models.over(spark, inputs).entries_dated(
        managers.get_recent_window_start(clock.today)
    )
    return recent_df.select(
        "entry_id", "board_id", "employee_id", "entry_date"
    ).distinct()


def entries_logged_for_others(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the entries with a non-null author whose employee is a different user or null."""
    logged_for_others = "created_by_user_id != employee_id OR (created_by_user_id IS NOT NULL AND employee_id IS NULL)"
    filtered_df = _staged(spark, inputs).where(logged_for_others)
    return filtered_df.select(
        "entry_id", "created_by_user_id", "employee_id"
    ).distinct()


def entry_days(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each entry's `entry_date` and the UTC date on which it was created."""
    dates_df = _staged(spark, inputs).select(
        "entry_id", "entry_date", utc_day("created_at").alias("logged_on")
    )
    return deduplicate_by_key(dates_df, "entry_id")


def entry_managers(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the manager each entry is attributed to, or null if its board is unknown."""
    return _read_enriched_entries(spark, inputs).select(
        "entry_id", "board_id", "manager_id", "is_self_entry"
    )


def orphan_entries(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the entries whose `board_id` is null or has no matching board."""
    entries_df, boards_df = read_models(spark, inputs, "stg_entries", "stg_boards")
    board_ids_df = boards_df.select("board_id").distinct()
    salt_exprs = ["entry_id", INPUT_PARTITION_ID_SQL]
    orphans_df = broadcast_or_salted_join(
        entries_df, board_ids_df, "board_id", spread_by=salt_exprs, how="anti"
    )
    return orphans_df.select("entry_id", "board_id").distinct()


def first_entries(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each employee's first published entry."""
    return entries.get_first_entries(_staged(spark, inputs)).select(
        "employee_id", "entry_id", "entry_date"
    )


def first_entry_flags(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return every entry with its ranking columns and whether it is the employee's first entry."""
    ranking_cols = ["employee_id", "status", "entry_date", "created_at"]
    return _read_enriched_entries(spark, inputs).select(
        "entry_id", *ranking_cols, "is_first_entry"
    )


def board_entry_statuses(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count each board's entries by status: draft, pending approval and published."""
    count_exprs = (
        F.expr(f"count_if(status = '{status}') AS {status}")
        for status in ENTRY_STATUSES
    )
    entries_df, boards_df = read_models(spark, inputs, "stg_entries", "stg_boards")
    return teams.fill_missing_board_counts(
        boards_df,
        deduplicate_by_key(entries_df, "entry_id")
        .groupBy("board_id")
        .agg(*count_exprs),
    )


def team_entry_totals(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the team entry count and latest entry date for each board owner with team entries."""
    return managers.aggregate_team_activity(_read_enriched_entries(spark, inputs)).drop(
        "is_activated"
    )


def team_activation(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return whether any team entry is published, for each board owner with team entries."""
    with_manager_df = entries.add_manager_columns(
        *read_models(spark, inputs, "stg_entries", "stg_boards"), has_copies=True
    )
    return managers.aggregate_team_activity(with_manager_df).select(
        "manager_id", "is_activated"
    )


def health_deadlines(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the at-risk and churning dates of each board owner not yet churning, assuming no new entries."""
    resolver = Models.over(spark, inputs)
    recent_df = resolver.entries_dated(managers.get_recent_window_start(clock.today))
    activity_df = managers.aggregate_team_activity(
        entries.add_manager_columns(recent_df, resolver["stg_boards"], has_copies=True)
    )
    return activity_df.selectExpr(
        "manager_id",
        f"date_add(last_entry_at, {managers.HEALTHY_DAYS + 1}) AS at_risk_on",
        f"date_add(last_entry_at, {managers.AT_RISK_DAYS + 1}) AS churning_on",
    )
