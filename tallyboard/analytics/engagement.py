"""Activation, engagement and retention analyses for managers and their teams."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.calendar import (
    period_start_date,
    calendar_months_between,
    period_start,
    period_sequence,
    utc_day,
)
from tallyboard.functions.numbers import safe_divide
from tallyboard.models.codes import REACTIONS
from tallyboard.models.entries import IS_PUBLISHED, add_manager_columns
from tallyboard.models.managers import is_recent, add_health_status
from tallyboard.models.teams import get_team_members
from tallyboard.operators.keys import (
    broadcast_or_salted_join,
    deduplicate_by_key,
    union_by_name,
)

# Stages are cumulative: a manager must meet a stage's condition and those of all earlier stages.
FUNNEL_STAGES = {
    "with_board": "has_board",
    "with_team": "team_size > 0",
    "activated": "is_activated",
    "paying": "is_paying",
}


def build_activation_funnel(
    dim_managers: DataFrame, entries: DataFrame, boards: DataFrame
) -> DataFrame:
    """Return manager counts per funnel stage and the median days to activation, by sign-up month.

    The exact median is cheap here: Spark keeps one counter per distinct value, and the values are whole days.
    """
    activations = (
        add_manager_columns(entries.where(IS_PUBLISHED), boards, has_copies=True)
        .where("NOT is_self_entry")
        .groupBy("manager_id")
        .agg(F.expr("true AS is_activated"), F.expr("min(created_at) AS activated_at"))
    )
    board_owners = boards.selectExpr("manager_id", "true AS has_board").distinct()
    conditions = list(FUNNEL_STAGES.values())
    stage_filters = {
        stage: " AND ".join(conditions[: index + 1])
        for index, stage in enumerate(FUNNEL_STAGES)
    }
    days_to_activate = F.when(
        F.expr(stage_filters["activated"]),
        F.datediff(utc_day("activated_at"), "signup_date"),
    )
    return (
        dim_managers.drop("is_activated")
        .join(board_owners, "manager_id", "left")
        .join(activations, "manager_id", "left")
        .groupBy(period_start("signup_date", "month").alias("signup_month"))
        .agg(
            F.expr("count(*) AS signed_up"),
            *(
                F.expr(f"count_if({condition}) AS {stage}")
                for stage, condition in stage_filters.items()
            ),
            F.median(days_to_activate).alias("median_days_to_activate"),
        )
    )


def compute_publishing_retention(entries: DataFrame, end_date: date) -> DataFrame:
    """Compute monthly publishing retention, with employees cohorted by the month they first published."""
    published = entries.where(f"{IS_PUBLISHED} AND employee_id IS NOT NULL").where(
        F.col("entry_date") <= end_date
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        published.select(
            "employee_id", period_start("entry_date", "month").alias("month")
        )
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("employee_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.expr("count(*) AS active_employees"))
        .withColumn("cohort_employees", F.first("active_employees").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_employees",
            "active_employees",
            safe_divide("active_employees", "cohort_employees").alias("retention"),
        )
    )


def build_health_history(
    managers: DataFrame, team_entries: DataFrame, end_date: date
) -> DataFrame:
    """Return each manager's health status at every month end since sign-up, using entries dated up to then.

    Entries are pre-aggregated by manager and month to avoid joining them to every later month end. An
    entry counts as recent at its own month end, and at the next if it is still within the recency window.
    """
    last_month_end = period_start_date(
        end_date + timedelta(days=1), "month"
    ) - timedelta(days=1)
    next_month_end = F.last_day(F.add_months("entry_date", 1))
    monthly_counts = (
        team_entries.where(F.col("entry_date") <= last_month_end)
        .groupBy("manager_id", F.last_day("entry_date").alias("month_end"))
        .agg(
            F.expr("max(entry_date) AS latest"),
            F.expr("count(*) AS logged"),
            F.count_if(is_recent(next_month_end)).alias("lasting"),
        )
        .selectExpr(
            "manager_id",
            "latest",
            "stack(2, month_end, logged, last_day(month_end + 1), lasting) AS (month_end, recent)",
        )
    )
    month_spine = (
        managers.where(F.col("signup_date") <= last_month_end)
        .select(
            "manager_id",
            F.explode(period_sequence("signup_date", last_month_end, "month")).alias(
                "month"
            ),
        )
        .selectExpr("manager_id", "last_day(month) AS month_end", "true AS is_reported")
    )
    manager_window = Window.partitionBy("manager_id").orderBy("month_end")
    current_month_window = manager_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    activity = (
        union_by_name([month_spine, monthly_counts])
        .withColumn("last_entry_at", F.max("latest").over(manager_window))
        .withColumn(
            "entries_30d",
            F.coalesce(F.sum("recent").over(current_month_window), F.lit(0)),
        )
        .where("is_reported")
    )
    return add_health_status(activity, F.col("month_end")).select(
        "manager_id",
        "month_end",
        "last_entry_at",
        "entries_30d",
        "health_status",
        F.lag("health_status").over(manager_window).alias("previous_status"),
    )


def compute_team_participation(
    boards: DataFrame, memberships: DataFrame, entries: DataFrame, run_date: date
) -> DataFrame:
    """Return the share of each board's team that recently published on it, and its top publisher."""
    in_recent_window = is_recent(F.lit(run_date)) & (F.col("entry_date") <= run_date)
    published_counts = (
        entries.where(IS_PUBLISHED)
        .where(in_recent_window)
        .groupBy("board_id", F.expr("employee_id AS user_id"))
        .agg(F.expr("count(DISTINCT entry_id) AS published"))
    )
    team_stats = (
        get_team_members(boards, memberships)
        .join(published_counts, ["board_id", "user_id"], "left")
        .groupBy("board_id")
        .agg(
            F.expr("count(*) AS team_size"),
            F.expr("sum(published) AS published_entries"),
            F.expr("count(published) AS active_members"),
            F.expr(
                "min(if(published > 0, struct(-published, user_id), NULL)).user_id AS top_employee_id"
            ),
        )
    )
    count_cols = ["team_size", "published_entries", "active_members"]
    participation_rate = safe_divide("active_members", "team_size").alias(
        "participation_rate"
    )
    board_stats = (
        boards.select("board_id").distinct().join(team_stats, "board_id", "left")
    )
    return board_stats.fillna(0, count_cols).select(
        "board_id", *count_cols, participation_rate, "top_employee_id"
    )


def compute_announcement_engagement(
    announcements: DataFrame,
    reactions: DataFrame,
    boards: DataFrame,
    memberships: DataFrame,
) -> DataFrame:
    """Return each announcement's reaction counts by type and the share of the board's team that reacted."""
    posts = announcements.select("announcement_id", "board_id").distinct()
    members = get_team_members(boards, memberships).selectExpr(
        "board_id", "user_id", "true AS is_member"
    )
    count_conditions = {"reactions": "true"} | {
        kind: f"reaction = '{kind}'" for kind in REACTIONS
    }

    user_counts = (
        deduplicate_by_key(reactions, "reaction_id")
        .groupBy("announcement_id", "user_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.expr("min(created_at) AS first_reaction_at"),
        )
    )
    with_board_id = broadcast_or_salted_join(
        user_counts, posts, "announcement_id", spread_by=["user_id"], how="inner"
    )
    member_keys = memberships.select("board_id", "user_id")
    post_counts = (
        broadcast_or_salted_join(
            with_board_id,
            members,
            *member_keys.columns,
            spread_by=["announcement_id"],
            no_larger_than=member_keys,
        )
        .groupBy("announcement_id")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_conditions),
            F.expr("min(first_reaction_at) AS first_reaction_at"),
            F.expr("count(is_member) AS members_reacting"),
        )
    )
    team_sizes = members.groupBy("board_id").agg(F.expr("count(*) AS team_size"))
    return (
        broadcast_or_salted_join(
            posts,
            team_sizes,
            "board_id",
            spread_by=["announcement_id"],
            no_larger_than=member_keys,
        )
        .join(post_counts, "announcement_id", "left")
        .fillna(0, [*count_conditions, "team_size", "members_reacting"])
        .select(
            "announcement_id",
            "board_id",
            *count_conditions,
            "first_reaction_at",
            "team_size",
            "members_reacting",
            safe_divide("members_reacting", "team_size").alias("reach"),
        )
    )
