"""Drill-downs into the users, boards and teams underlying the manager and team dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.functions.calendar import hours_between, utc_day
from tallyboard.loading.purge import (
    DEMO_EMAIL_PATTERN,
    filter_boards_by_manager,
    find_matching_accounts,
)
from tallyboard.models import managers, teams
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.models.staging import LOADED_AT
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.operators.summaries import summarise_tables
from tallyboard.quality import consistency


def source_row_counts(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the row count of each source table, including duplicates."""
    return summarise_tables(Models.over(spark, inputs).raw_tables())


def manager_accounts(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the users classified as managers."""
    return managers.select_managers(Models.over(spark, inputs)["stg_users"])


def manager_profiles(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each manager's plan, team size and activation status, with defaults for missing values."""
    return Models.over(spark, inputs).manager_profiles()


def active_against_total(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the active and total manager counts compared by the health mart's fan-out check."""
    marts = Models.over(spark, inputs, clock).several(
        "mart_manager_health", "dim_managers"
    )
    return consistency.compare_active_to_total(*marts.values())


def account_edits(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each account's creation and last update timestamps, and the hours between them."""
    users_df = deduplicate_by_key(Models.over(spark, inputs)["stg_users"], "user_id")
    return users_df.select(
        "user_id",
        "created_at",
        "updated_at",
        hours_between("created_at", "updated_at").alias("hours"),
    )


def account_ages(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each account's age in days as of the run date, with the run's load timestamp."""
    users_df = deduplicate_by_key(
        Models.over(spark, inputs, clock)["stg_users"], "user_id"
    )
    return users_df.select(
        "user_id",
        F.datediff(F.lit(clock.today), utc_day("created_at")).alias("age_days"),
        LOADED_AT,
    )


def demo_accounts(
    spark: SparkSession, inputs: ModelInputs, email_pattern: str = DEMO_EMAIL_PATTERN
) -> DataFrame:
    """Return the users that a purge would delete."""
    users_df = Models.over(spark, inputs).source.read("users")
    return (
        find_matching_accounts(users_df, email_pattern)
        .selectExpr("id AS user_id", "email", "role")
        .distinct()
    )


def demo_boards(
    spark: SparkSession, inputs: ModelInputs, email_pattern: str = DEMO_EMAIL_PATTERN
) -> DataFrame:
    """Return the boards that a purge would delete."""
    source = Models.over(spark, inputs).source
    boards_df = filter_boards_by_manager(
        source.read("boards"),
        find_matching_accounts(source.read("users"), email_pattern),
    )
    return boards_df.selectExpr(
        "id AS board_id", "managerId AS manager_id", "name"
    ).distinct()


def board_headcounts(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count distinct memberships and distinct users per board. The counts differ if a user joined twice."""
    boards_df, memberships_df = read_models(
        spark, inputs, "stg_boards", "stg_memberships"
    )
    counts_df = (
        memberships_df.where("user_id IS NOT NULL")
        .groupBy("board_id")
        .agg(
            F.expr("count(DISTINCT membership_id) AS memberships"),
            F.expr("count(DISTINCT user_id) AS people"),
        )
    )
    return teams.fill_missing_board_counts(boards_df, counts_df)


def team_members(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the users counted in each board's team size."""
    return teams.get_team_members(
        *read_models(spark, inputs, "stg_boards", "stg_memberships")
    )


def manager_team_sizes(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the total team size per board owner, whether or not they have the manager role."""
    return managers.sum_team_sizes_by_manager(
        Models.over(spark, inputs)["int_board_team_size"]
    )
