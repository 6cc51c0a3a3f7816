"""Reconciliation queries that compare amounts and counts across models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY, sum_money
from tallyboard.quality.suite import ACTIVE_LTE_TOTAL, MRR_NEVER_NEGATIVE


def find_negative_mrr(subscriptions_df: DataFrame) -> DataFrame:
    """Return the ID and amount of each subscription record with negative MRR."""
    return subscriptions_df.where(MRR_NEVER_NEGATIVE.counted).select(
        "subscription_id", "mrr_amount"
    )


def compare_active_to_total(health_df: DataFrame, managers_df: DataFrame) -> DataFrame:
    """Return one row with the active (non-churning) and total manager counts, and whether active exceeds total."""
    active_df = health_df.where(ACTIVE_LTE_TOTAL.counted).selectExpr(
        "true AS is_active"
    )
    return (
        active_df.unionByName(managers_df.selectExpr("false AS is_active"))
        .selectExpr(
            "count_if(is_active) AS active_count",
            "count_if(NOT is_active) AS total_count",
        )
        .withColumn("violated", F.expr("active_count > total_count"))
    )


def find_mrr_mismatches(
    subscriptions_df: DataFrame, current_subscriptions_df: DataFrame
) -> DataFrame:
    """Return users whose MRR summed over all their records differs from their current record's MRR.

    The mrr metric sums the full history, so these users explain why it differs from current billing.
    """
    history_df = subscriptions_df.groupBy("user_id").agg(
        F.expr("count_if(mrr_amount != 0) AS billed_records"),
        sum_money("mrr_amount").alias("history_mrr"),
    )
    current_df = current_subscriptions_df.selectExpr(
        "user_id",
        "subscription_id AS current_subscription_id",
        f"cast(coalesce(mrr_amount, 0) AS {MONEY}) AS current_mrr",
    )
    return (
        current_df.join(history_df, "user_id")
        .where("history_mrr != current_mrr")
        .selectExpr(
            "user_id",
            "current_subscription_id",
            "billed_records",
            "history_mrr",
            "current_mrr",
            f"cast(history_mrr - current_mrr AS {MONEY}) AS overstated_by",
        )
    )
