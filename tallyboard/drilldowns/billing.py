"""Drill-downs into the subscription records underlying the revenue metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.functions.calendar import utc_day
from tallyboard.models import subscriptions
from tallyboard.models.codes import DEFAULT_PLAN, ENDED_STATUSES, PAID_PLANS
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.sources.tables import PRICING_TABLE


def _staged(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    return Models.over(spark, inputs)["stg_subscriptions"]


def _read_subscriptions_and_prices(
    spark: SparkSession, inputs: ModelInputs
) -> list[DataFrame]:
    return read_models(spark, inputs, "stg_subscriptions", PRICING_TABLE)


def open_paid_records(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the paid-plan subscriptions whose status is non-null and not in `ENDED_STATUSES`."""
    is_open_paid = f"plan IN {PAID_PLANS} AND status NOT IN {ENDED_STATUSES}"
    return (
        _staged(spark, inputs)
        .where(is_open_paid)
        .select("subscription_id", "user_id", "plan", "status")
        .distinct()
    )


def complimentary_records(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the subscriptions that are never billed because `is_complimentary` is true or null."""
    unbilled_df = _staged(spark, inputs).where("is_complimentary IS NOT FALSE")
    return unbilled_df.select(
        "subscription_id", "user_id", "plan", "is_complimentary"
    ).distinct()


def record_prices(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the list prices of each subscription's plan, or null if the plan has no price."""
    subscriptions_df, pricing_df = _read_subscriptions_and_prices(spark, inputs)
    priced_df = subscriptions.add_plan_prices(
        subscriptions_df.select("subscription_id", "plan").distinct(), pricing_df
    )
    return priced_df.select("subscription_id", "plan", "monthly_price", "annual_price")


def record_revenue(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each subscription's monthly recurring revenue (MRR) and the columns it is derived from."""
    subscriptions_df, pricing_df = _read_subscriptions_and_prices(spark, inputs)
    mrr_df = subscriptions.add_mrr(
        deduplicate_by_key(subscriptions_df, "subscription_id"), pricing_df
    )
    return mrr_df.select(
        "subscription_id",
        "plan",
        "billing_cycle",
        "status",
        "is_complimentary",
        "mrr_amount",
    )


def previous_records(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each subscription's plan and status alongside those of the user's previous subscription."""
    return subscriptions.build_subscription_history(
        *_read_subscriptions_and_prices(spark, inputs)
    ).selectExpr(
        "subscription_id",
        "plan",
        "status",
        "previous.plan AS previous_plan",
        "previous.status AS previous_status",
    )


def plan_changes(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each user's subscribe, upgrade, downgrade and churn transitions with their timestamps."""
    history_df = subscriptions.build_subscription_history(
        *_read_subscriptions_and_prices(spark, inputs)
    )
    changes_df = history_df.where("transition_type != 'unchanged'")
    return changes_df.select(
        "subscription_id", "user_id", "created_at", "transition_type"
    )


def current_records(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each user's current subscription and the columns used to select it."""
    current_df = subscriptions.get_current_subscriptions(_staged(spark, inputs))
    return current_df.select(
        "user_id", "subscription_id", "status", "current_period_end", "updated_at"
    )


def user_plans(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each user's plan and paying status. Users without a subscription default to the free plan."""
    users_df, current_df = read_models(
        spark, inputs, "stg_users", "int_subscriptions_current"
    )
    return (
        users_df.select("user_id")
        .distinct()
        .join(
            current_df.select("user_id", "current_plan", "is_paying"), "user_id", "left"
        )
        .fillna({"current_plan": DEFAULT_PLAN, "is_paying": False})
    )


def days_to_renewal(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the days from the run date to the end of each paying user's billing period (negative if overdue)."""
    paying_df = Models.over(spark, inputs)["int_subscriptions_current"].where(
        "is_paying"
    )
    days_left = F.datediff(utc_day("current_period_end"), F.lit(clock.today))
    return paying_df.select("user_id", "mrr_amount", days_left.alias("days_left"))
