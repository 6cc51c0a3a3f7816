"""Team models: boards, their managers and their members."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import utc_day
from tallyboard.models.codes import DEFAULT_PLAN
from tallyboard.operators.keys import (
    HotKeysProvider,
    broadcast_or_salted_join,
    deduplicate_by_key,
    hot_keys,
)


def get_board_managers(boards: DataFrame) -> DataFrame:
    """Return one row per board, with its `manager_id`."""
    return deduplicate_by_key(boards.select("board_id", "manager_id"), "board_id")


def add_board_manager(
    df: DataFrame,
    boards: DataFrame,
    *salt_columns: str,
    hot: HotKeysProvider | None = None,
) -> DataFrame:
    """Add the `manager_id` of each row's board, or null if unmatched. Hot boards are salted by `salt_columns`."""
    return broadcast_or_salted_join(
        df, get_board_managers(boards), "board_id", spread_by=salt_columns, hot=hot
    )


def fill_missing_board_counts(boards: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join `counts` onto the distinct board IDs in `boards`, filling missing counts with zero."""
    return (
        boards.select("board_id").distinct().join(counts, "board_id", "left").fillna(0)
    )


def get_team_members(boards: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per board and non-manager member, excluding boards that are unknown or have no manager."""
    members = memberships.select("board_id", "user_id").distinct()
    return add_board_manager(members, boards, "user_id").where("user_id != manager_id")


def int_board_team_size(boards: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per board, with its team member count."""
    member_counts = get_team_members(boards, memberships).groupBy("board_id").count()
    return (
        get_board_managers(boards)
        .join(member_counts, "board_id", "left")
        .selectExpr("board_id", "manager_id", "coalesce(count, 0) AS team_size")
    )


def dim_teams(
    boards: DataFrame, team_sizes: DataFrame, current_subscriptions: DataFrame
) -> DataFrame:
    """Return one row per board, with its team size and its manager's plan regardless of subscription status."""
    boards_with_size = deduplicate_by_key(boards, "board_id").join(
        team_sizes.drop("manager_id"), "board_id", "left"
    )
    plans = current_subscriptions.selectExpr("user_id AS manager_id", "current_plan")
    hot_managers = partial(hot_keys, boards, "manager_id")
    return broadcast_or_salted_join(
        boards_with_size, plans, "manager_id", spread_by=["board_id"], hot=hot_managers
    ).select(
        "board_id",
        "manager_id",
        F.expr("name AS team_name"),
        utc_day("created_at").alias("created_date"),
        F.expr("coalesce(team_size, 0) AS team_size"),
        F.expr(f"coalesce(current_plan, '{DEFAULT_PLAN}') AS manager_plan"),
    )
