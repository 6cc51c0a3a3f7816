"""Manager models: subscription plan, team activity and churn risk."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import utc_day
from tallyboard.models.codes import DEFAULT_PLAN
from tallyboard.models.entries import IS_PUBLISHED, IS_TEAM_ENTRY
from tallyboard.operators.keys import deduplicate_by_key

IS_MANAGER = "role = 'manager'"

# Maximum days since the last team entry for the healthy and at-risk statuses.
HEALTHY_DAYS = 14
AT_RISK_DAYS = 30
HEALTH_STATUSES = ("healthy", "at_risk", "churning")

# An entry is recent if it is dated at most this many days before the run date.
RECENT_DAYS = 30


def select_managers(users: DataFrame) -> DataFrame:
    """Return `manager_id`, `email` and UTC `signup_date`, one row per user with the manager role."""
    managers = users.where(IS_MANAGER).select(
        F.expr("user_id AS manager_id"),
        "email",
        utc_day("created_at").alias("signup_date"),
    )
    return deduplicate_by_key(managers, "manager_id")


def sum_team_sizes_by_manager(team_sizes: DataFrame) -> DataFrame:
    """Sum team sizes across each manager's boards. A member of two boards is counted twice."""
    return (
        team_sizes.where("manager_id IS NOT NULL")
        .groupBy("manager_id")
        .agg(F.expr("sum(team_size) AS team_size"))
    )


def aggregate_team_activity(entries: DataFrame) -> DataFrame:
    """Aggregate team entries per manager: count, latest entry date and whether any is published."""
    return (
        entries.where(IS_TEAM_ENTRY)
        .groupBy("manager_id")
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("max(entry_date) AS last_entry_at"),
            F.expr(f"bool_or(({IS_PUBLISHED}) IS TRUE) AS is_activated"),
        )
    )


def dim_managers(
    users: DataFrame,
    team_sizes: DataFrame,
    entries: DataFrame,
    current_subscriptions: DataFrame,
) -> DataFrame:
    """Return one row per manager, with plan, team size, activation and team activity.

    Every input is reduced to one row per manager first, so the joins neither fan out nor skew.
    """
    plans = current_subscriptions.selectExpr(
        "user_id AS manager_id", "current_plan", "is_paying"
    )
    return (
        select_managers(users)
        .join(plans, "manager_id", "left")
        .join(sum_team_sizes_by_manager(team_sizes), "manager_id", "left")
        .join(aggregate_team_activity(entries), "manager_id", "left")
        .selectExpr(
            "manager_id",
            "email",
            "signup_date",
            f"coalesce(current_plan, '{DEFAULT_PLAN}') AS current_plan",
            "coalesce(is_paying, false) AS is_paying",
            "coalesce(team_size, 0) AS team_size",
            "coalesce(is_activated, false) AS is_activated",
            "last_entry_at",
            "coalesce(entry_count, 0) AS entry_count",
        )
    )


def get_recent_window_start(run_date: date) -> date:
    """Return the earliest entry date that counts as recent on `run_date`."""
    return run_date - timedelta(RECENT_DAYS)


def is_recent(as_of_date: Column) -> Column:
    """Return whether `entry_date` is recent as of `as_of_date`. Future-dated entries count as recent."""
    return F.col("entry_date") >= F.date_sub(as_of_date, RECENT_DAYS)


def add_health_status(activity: DataFrame, as_of_date: Column) -> DataFrame:
    """Add `days_since_last_entry` and `health_status`, derived from `last_entry_at` as of `as_of_date`."""
    status_sql = f"""
        CASE WHEN days_since_last_entry <= {HEALTHY_DAYS} THEN 'healthy'
             WHEN days_since_last_entry <= {AT_RISK_DAYS} THEN 'at_risk'
             ELSE 'churning' END"""
    days_since_last_entry = F.datediff(as_of_date, "last_entry_at").cast("long")
    return activity.withColumn(
        "days_since_last_entry", days_since_last_entry
    ).withColumn("health_status", F.expr(status_sql))


def mart_manager_health(
    manager_dim: DataFrame, entries: DataFrame, run_date: date
) -> DataFrame:
    """Return the churn risk mart: one row per manager, classified by how recently their team logged work."""
    as_of_date = F.lit(run_date)
    recent_counts = (
        entries.where(IS_TEAM_ENTRY)
        .where(is_recent(as_of_date))
        .groupBy("manager_id")
        .count()
    )
    activity = manager_dim.join(recent_counts, "manager_id", "left").selectExpr(
        "manager_id",
        "last_entry_at",
        "coalesce(count, 0) AS entries_30d",
        "team_size",
        "current_plan",
    )
    return add_health_status(activity, as_of_date)
