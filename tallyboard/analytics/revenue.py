"""Monthly recurring revenue (MRR) analyses: movements, cohort retention, plan transitions and revenue at risk."""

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
from tallyboard.functions.numbers import sum_money, safe_divide
from tallyboard.models.subscriptions import HISTORY_ORDER
from tallyboard.operators.keys import take_first_per_key

MRR_MOVEMENT_TYPES = ("new", "reactivation", "expansion", "contraction", "churned")

RENEWAL_HORIZON_DAYS = 30


def build_mrr_intervals(priced_subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Build per-user intervals in which `mrr` is constant from `first_month` to `last_month`, inclusive.

    A month's MRR comes from the user's latest record as of month end. `opening` is the previous
    interval's MRR, and `cohort_month` is the user's first month with positive MRR so far.
    Records are first deduplicated to one per user and month, which bounds the window partition size.
    """
    end_month = F.lit(period_start_date(end_date, "month"))
    with_month = (
        priced_subscriptions.where("user_id IS NOT NULL")
        .withColumn("first_month", period_start(utc_day("created_at"), "month"))
        .withColumn("mrr", F.expr("coalesce(mrr_amount, 0)"))
    )
    latest_per_month = take_first_per_key(
        with_month,
        ["user_id", "first_month"],
        [F.desc_nulls_first(c) for c in HISTORY_ORDER],
    )
    user_window = Window.partitionBy("user_id").orderBy("first_month")
    return latest_per_month.where(F.col("first_month") <= end_month).select(
        "first_month",
        F.coalesce(
            F.add_months(F.lead("first_month").over(user_window), -1), end_month
        ).alias("last_month"),
        "mrr",
        F.lag("mrr", default=0).over(user_window).alias("opening"),
        F.expr("min(if(mrr > 0, first_month, NULL))")
        .over(user_window)
        .alias("cohort_month"),
    )


def _aggregate_and_explode_months(intervals: DataFrame, group_col: str) -> DataFrame:
    """Aggregate intervals by `group_col` and bounds before exploding them into one row per month."""
    return (
        intervals.groupBy(group_col, "first_month", "last_month")
        .agg(
            F.expr("sum(mrr) AS mrr"),
            F.expr("sum(opening) AS opening"),
            F.expr("count_if(mrr > 0) AS paying"),
        )
        .withColumn(
            "month_start",
            F.explode(period_sequence("first_month", "last_month", "month")),
        )
    )


def compute_mrr_movements(priced_subscriptions: DataFrame, end_date: date) -> DataFrame:
    """Return opening MRR, closing MRR and the amount of each movement type by month."""
    movement_sql = """
        CASE WHEN opening = 0 AND mrr > 0 THEN if(cohort_month = first_month, 'new', 'reactivation')
             WHEN opening > 0 AND mrr = 0 THEN 'churned'
             WHEN mrr > opening THEN 'expansion'
             WHEN mrr < opening THEN 'contraction' END"""
    is_first_month = "month_start = first_month"
    movement_aggs = (
        sum_money(
            "abs(mrr - opening)",
            where=f"{is_first_month} AND movement = '{movement_type}'",
        ).alias(f"{movement_type}_mrr")
        for movement_type in MRR_MOVEMENT_TYPES
    )
    return (
        _aggregate_and_explode_months(
            build_mrr_intervals(priced_subscriptions, end_date).withColumn(
                "movement", F.expr(movement_sql)
            ),
            "movement",
        )
        .groupBy("month_start")
        .agg(
            sum_money(f"if({is_first_month}, opening, mrr)").alias("opening_mrr"),
            *movement_aggs,
            sum_money("mrr").alias("closing_mrr"),
            F.expr("sum(paying) AS paying_users"),
        )
    )


def compute_cohort_retention(
    priced_subscriptions: DataFrame, end_date: date
) -> DataFrame:
    """Compute monthly user and revenue retention, with users cohorted by first paying month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _aggregate_and_explode_months(
            build_mrr_intervals(priced_subscriptions, end_date).where(
                "cohort_month IS NOT NULL"
            ),
            "cohort_month",
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
        )
        .agg(F.expr("sum(paying) AS paying_users"), sum_money("mrr").alias("mrr"))
        .withColumns(
            {
                "cohort_users": F.first("paying_users").over(cohort_window),
                "cohort_mrr": F.first("mrr").over(cohort_window),
            }
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_users",
            "paying_users",
            "mrr",
            safe_divide("paying_users", "cohort_users").alias("user_retention"),
            safe_divide("mrr", "cohort_mrr").alias("revenue_retention"),
        )
    )


def compute_plan_transitions(history: DataFrame) -> DataFrame:
    """Return transition count, distinct subscribers and MRR change by previous plan, new plan and transition type."""
    return (
        history.where("user_id IS NOT NULL AND previous IS NOT NULL")
        .groupBy(
            F.expr("previous.plan AS from_plan"),
            F.expr("plan AS to_plan"),
            "transition_type",
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT user_id) AS subscribers"),
            sum_money(
                "coalesce(mrr_amount, 0) - coalesce(previous.mrr_amount, 0)"
            ).alias("mrr_change"),
        )
    )


def compute_revenue_at_risk(
    manager_health: DataFrame, current_subscriptions: DataFrame, run_date: date
) -> DataFrame:
    """Return current MRR, its share of the total and the MRR due for renewal soon, by health status and plan."""
    horizon_end = run_date + timedelta(RENEWAL_HORIZON_DAYS)
    renews_soon = (
        utc_day("current_period_end").between(run_date, horizon_end).alias("renews")
    )
    billing = current_subscriptions.select(
        F.expr("user_id AS manager_id"), "is_paying", "mrr_amount", renews_soon
    )
    accounts = manager_health.select(
        "manager_id", "health_status", "current_plan"
    ).join(billing, "manager_id", "left")
    return (
        accounts.groupBy("health_status", "current_plan")
        .agg(
            F.expr("count(*) AS managers"),
            F.expr("count_if(is_paying) AS paying_managers"),
            sum_money("mrr_amount").alias("current_mrr"),
            sum_money("mrr_amount", where="renews").alias("renewing_mrr"),
        )
        .withColumn("total_mrr", accounts.agg(F.sum("mrr_amount")).scalar())
        .withColumn("mrr_share", safe_divide("current_mrr", "total_mrr"))
        .drop("total_mrr")
    )
