"""Metered feature usage. Quotas follow calendar quarters, not the financial year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import period_start, utc_day
from tallyboard.models.codes import DEFAULT_PLAN
from tallyboard.models.subscriptions import HISTORY_ORDER
from tallyboard.operators.timeline import as_of_join
from tallyboard.storage.scratch import ScratchSpace

# Allowed uses per user, feature and quarter.
DEFAULT_QUOTA = 5

HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND created_at IS NOT NULL"


def quota_quarter() -> Column:
    """Return the first day of the event's UTC calendar quarter, aliased as `quarter_start`."""
    return period_start(utc_day("created_at"), "quarter").alias("quarter_start")


def compute_quota_usage(events: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Return usage count, first and last usage time, and quota overage by user, feature and quarter."""
    return (
        events.where(f"{HAS_USER_AND_TIMESTAMP} AND feature IS NOT NULL")
        .groupBy("user_id", "feature", quota_quarter())
        .agg(
            F.expr("count(DISTINCT usage_event_id) AS used"),
            F.expr("min(created_at) AS first_used_at"),
            F.expr("max(created_at) AS last_used_at"),
        )
        .withColumn("over_quota", F.greatest(F.col("used") - quota, F.lit(0)))
    )


def usage_by_plan(
    events: DataFrame, subscriptions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Count events and distinct users by month, feature and the user's plan as of the event time."""
    version_time_col, *tiebreaker_cols = HISTORY_ORDER
    events_with_plan = as_of_join(
        scratch.keep(
            events.where(HAS_USER_AND_TIMESTAMP)
            .select("usage_event_id", "user_id", "feature", "created_at")
            .distinct()
        ),
        subscriptions.where(HAS_USER_AND_TIMESTAMP)
        .select("user_id", "plan", *HISTORY_ORDER)
        .distinct(),
        key="user_id",
        event_time="created_at",
        version_time=version_time_col,
        values=["plan"],
        tie_breaks=tiebreaker_cols,
    )
    return events_with_plan.groupBy(
        period_start(utc_day("created_at"), "month").alias("month_start"),
        F.expr(f"coalesce(in_force.plan, '{DEFAULT_PLAN}') AS plan"),
        "feature",
    ).agg(
        F.expr("count(*) AS event_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
    )
