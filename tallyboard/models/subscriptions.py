"""Subscription models: monthly recurring revenue (MRR) and transitions between records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY
from tallyboard.models.codes import ENDED_STATUSES, PAID_PLANS, PLANS
from tallyboard.operators.keys import (
    broadcast_or_salted_join,
    deduplicate_by_key,
    take_first_per_key,
)
from tallyboard.operators.timeline import add_previous_row

TRANSITIONS = ("new", "upgrade", "downgrade", "churn", "unchanged")

# Sort order of a subscriber's records (nulls last).
HISTORY_ORDER = ("created_at", "updated_at", "subscription_id")

IS_BILLED = "status = 'active' AND NOT is_complimentary"
IS_PAYING = f"{IS_BILLED} AND plan IN {PAID_PLANS}"

# Single source of truth for converting prices to revenue.
_MONTHLY_PRICE_SQL = "if(billing_cycle = 'annual', annual_price / 12, monthly_price)"
MRR_AMOUNT_SQL = (
    f"cast(if({IS_BILLED}, {_MONTHLY_PRICE_SQL}, 0) AS {MONEY}) AS mrr_amount"
)

# Sort keys that select a user's current record (descending, nulls last). The lowest ID breaks ties.
CURRENT_RECORD_ORDER = ("status <=> 'active'", "current_period_end", "updated_at")

CURRENT_COLUMNS = (
    "user_id",
    "subscription_id",
    "plan AS current_plan",
    "billing_cycle",
    "status",
    "is_complimentary",
    "current_period_end",
    "status = 'active' AS is_active",
    f"{IS_PAYING} AS is_paying",
    MRR_AMOUNT_SQL,
)


def add_plan_prices(subscriptions: DataFrame, pricing: DataFrame) -> DataFrame:
    """Add the plan's `monthly_price` and `annual_price`, which are null for plans without pricing."""
    return broadcast_or_salted_join(
        subscriptions, pricing, "plan", spread_by=["subscription_id"]
    )


def add_mrr(subscriptions: DataFrame, pricing: DataFrame) -> DataFrame:
    """Add `mrr_amount`.

    MRR is 0.00 for unbilled records. For billed records it is the annual price divided by 12,
    rounded to cents, on the annual cycle and the monthly price otherwise. It is null for a billed
    record whose plan has no price, so that the data quality checks catch it.
    """
    return add_plan_prices(subscriptions, pricing).selectExpr(
        *subscriptions.columns, MRR_AMOUNT_SQL
    )


def get_current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each user's current record, preferring active status, then latest period end, then latest update."""
    sort_columns = [F.expr(expr).desc_nulls_last() for expr in CURRENT_RECORD_ORDER]
    return take_first_per_key(
        subscriptions, ["user_id"], [*sort_columns, "subscription_id"]
    )


def enrich_current_subscriptions(
    current_subscriptions: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Add status flags and MRR to records already selected as each user's current subscription."""
    return add_plan_prices(current_subscriptions, pricing).selectExpr(*CURRENT_COLUMNS)


def int_subscriptions_current(
    subscriptions: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Return one row per subscriber, with their current record. Canceled subscriptions retain their plan."""
    return enrich_current_subscriptions(
        get_current_subscriptions(subscriptions), pricing
    )


def build_subscription_history(
    subscriptions: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Return one row per record, with its MRR, the user's `previous` record and the `transition_type`.

    A user's first record is `new` even if canceled, and churn takes precedence over a plan change.
    Plans not listed in `PLANS` rank below all listed plans.
    """
    *timestamp_columns, id_column = HISTORY_ORDER
    with_mrr_df = add_mrr(deduplicate_by_key(subscriptions, id_column), pricing)
    with_previous_df = add_previous_row(
        with_mrr_df,
        "user_id",
        timestamp_columns,
        id_column,
        ["plan", "status", "mrr_amount"],
        subscriptions,
    )
    rank_sql, previous_rank_sql = (
        f"coalesce(array_position(array{PLANS}, {plan_column}), 0)"
        for plan_column in ("plan", "previous.plan")
    )
    transition_sql = f"""
        CASE WHEN previous IS NULL THEN 'new'
             WHEN status IN {ENDED_STATUSES} AND previous.status NOT IN {ENDED_STATUSES} THEN 'churn'
             WHEN {rank_sql} > {previous_rank_sql} THEN 'upgrade'
             WHEN {rank_sql} < {previous_rank_sql} THEN 'downgrade'
             ELSE 'unchanged' END"""
    return with_previous_df.withColumn("transition_type", F.expr(transition_sql))


def fct_subscriptions(subscriptions: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return one row per subscription record, with its MRR and transition from the previous record."""
    return build_subscription_history(subscriptions, pricing).select(
        "subscription_id",
        "user_id",
        "plan",
        "billing_cycle",
        "status",
        "is_complimentary",
        "current_period_end",
        "mrr_amount",
        "transition_type",
    )
