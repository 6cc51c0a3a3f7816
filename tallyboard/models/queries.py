"""Entry points that build each model from a directory of Parquet extracts.

Views are returned as lazy DataFrames. Marts and the user history are written to a new warehouse in
the cluster's shared directory and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.models.registry import Models
from tallyboard.models.user_history import merge_extracts
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.changes import split_daily_extracts
from tallyboard.storage.warehouse import SNAPSHOTS, Warehouse


def stg_users(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return user accounts with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_users"]


def stg_boards(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return boards with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_boards"]


def stg_memberships(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return board memberships with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_memberships"]


def stg_entries(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return work entries with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_entries"]


def stg_subscriptions(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return subscription records with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_subscriptions"]


def stg_announcements(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return announcements with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_announcements"]


def stg_announcement_reactions(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return announcement reactions with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_announcement_reactions"]


def stg_usage_events(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return usage events for metered features with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_usage_events"]


def stg_support_requests(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return support requests with standardized column names and types."""
    return Models.over(spark, source_dir, clock)["stg_support_requests"]


def int_board_team_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each board's team size, excluding its manager."""
    return Models.over(spark, source_dir)["int_board_team_size"]


def int_entries_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each entry with its board's manager and its self-entry and first-entry flags."""
    return Models.over(spark, source_dir)["int_entries_enriched"]


def int_subscriptions_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each subscriber's current subscription with its monthly recurring revenue (MRR)."""
    return Models.over(spark, source_dir)["int_subscriptions_current"]


def dim_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the manager dimension: plan, team size, activation and team activity."""
    return Models.over(spark, source_dir).store(
        "dim_managers", Warehouse.scratch(spark)
    )


def dim_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the team dimension: each board's team size and its manager's plan."""
    return Models.over(spark, source_dir).store("dim_teams", Warehouse.scratch(spark))


def fct_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the entry fact table used by the engagement metrics."""
    return Models.over(spark, source_dir).store("fct_entries", Warehouse.scratch(spark))


def fct_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the subscription fact table: each record's MRR and transition from the previous record."""
    return Models.over(spark, source_dir).store(
        "fct_subscriptions", Warehouse.scratch(spark)
    )


def mart_manager_health(
    spark: SparkSession, source_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Materialize the churn risk mart: managers classified by how recently their team logged work."""
    return Models.over(spark, source_dir, clock).store(
        "mart_manager_health", Warehouse.scratch(spark)
    )


def scd_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 user history by merging the full extract, then each daily extract."""
    source = ParquetSource(spark, source_dir)
    history = Warehouse.scratch(spark).table(SNAPSHOTS, "scd_users")
    merge_extracts(
        history,
        [
            source.read("users"),
            *split_daily_extracts(source.read("user_changes")).values(),
        ],
    )
    history.compact()
    return history.read()
