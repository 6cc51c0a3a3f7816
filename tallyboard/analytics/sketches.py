"""Approximate distinct counts and percentiles computed from bounded-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import hours_between, utc_day, utc_midnight
from tallyboard.functions.numbers import distinct_sketch
from tallyboard.operators.keys import deduplicate_by_key, union_by_name
from tallyboard.operators.series import roll_up

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def aggregate_daily_activity(
    entries: DataFrame, usage_events: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return the exact `actions` count and a HyperLogLog sketch of distinct `users` for each UTC `day`."""

    def extract_actions(df: DataFrame, key_col: str, user_col: str) -> DataFrame:
        projected = df.select(
            key_col,
            F.col(user_col).alias("user_id"),
            utc_day("created_at").alias("day"),
        )
        return deduplicate_by_key(projected, key_col).drop(key_col).dropna()

    action_dfs = [
        extract_actions(entries, "entry_id", "created_by_user_id"),
        extract_actions(usage_events, "usage_event_id", "user_id"),
        extract_actions(reactions, "reaction_id", "user_id"),
    ]
    return (
        union_by_name(action_dfs)
        .groupBy("day")
        .agg(F.expr("count(*) AS actions"), distinct_sketch("user_id").alias("users"))
    )


def estimate_active_users(daily_activity: DataFrame) -> DataFrame:
    """Roll up `aggregate_daily_activity` output into action counts and estimated users by day, week and month."""
    return roll_up(
        daily_activity,
        "day",
        ["day", "week", "month"],
        F.expr("sum(actions) AS actions"),
        F.expr("hll_sketch_estimate(hll_union_agg(users)) AS active_users"),
    )


def compute_logging_delay_percentiles(entries: DataFrame) -> DataFrame:
    """Return approximate percentiles of the hours from UTC midnight on `entry_date` to `created_at`, by category."""
    delay_hours = hours_between(utc_midnight("entry_date"), "created_at").alias("delay")
    approx_percentiles = F.percentile_approx(
        "delay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        deduplicate_by_key(
            entries.select("entry_id", "category", delay_hours), "entry_id"
        )
        .where("delay IS NOT NULL")
        .groupBy("category")
        .agg(F.expr("count(*) AS entry_count"), approx_percentiles.alias("hours"))
        .selectExpr(
            "category",
            "entry_count",
            *(f"hours[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
        )
    )
