"""Support request activity in the lookback window before churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import MICROS_PER_DAY
from tallyboard.operators.keys import (
    broadcast_or_salted_join,
    semi_join_skewed,
    union_by_name,
)
from tallyboard.operators.timeline import aggregate_preceding_rows, add_next_timestamp
from tallyboard.storage.scratch import ScratchSpace

LOOKBACK_DAYS = 90

COUNT_COLUMNS = ("requests", "bug_requests", "requesters")


def support_before_churn(
    history: DataFrame,
    requests: DataFrame,
    members: DataFrame,
    scratch: ScratchSpace,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count support requests from the subscriber and their teams in the lookback window before each churn event.

    Joining each churn event to all of its account's requests would be quadratic for large accounts.
    Instead, each request emits a positive delta when it is created and a negative delta when it leaves
    the window, and each churn event reads the running totals as of its timestamp.
    """
    churn_events = scratch.keep(
        history.where(
            "transition_type = 'churn' AND user_id IS NOT NULL AND created_at IS NOT NULL"
        ).selectExpr(
            "subscription_id", "user_id AS manager_id", "created_at AS instant"
        )
    )
    churned_accounts = churn_events.select("manager_id").distinct()
    account_users = scratch.keep(
        semi_join_skewed(
            members.select("manager_id", "user_id"),
            churned_accounts,
            spread_by=["user_id"],
        )
        .unionByName(churned_accounts.selectExpr("manager_id", "manager_id AS user_id"))
        .distinct()
    )
    deltas = _steps(requests, lookback_days, scratch)
    deltas = scratch.keep(
        broadcast_or_salted_join(
            deltas, account_users, "user_id", spread_by=["instant"], how="inner"
        )
    )

    # A churn event sorts before deltas with the same timestamp, so the window is [start, event).
    running_totals = aggregate_preceding_rows(
        union_by_name([churn_events, deltas]),
        key="manager_id",
        order=["instant", "subscription_id", "user_id"],
        aggregates={**dict.fromkeys(COUNT_COLUMNS, F.sum), "last_request_at": F.max},
    )
    return running_totals.where("subscription_id IS NOT NULL").selectExpr(
        "subscription_id",
        "manager_id AS user_id",
        "instant AS churned_at",
        *(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS),
        "if(requests > 0, last_request_at, NULL) AS last_request_at",
    )


def _steps(requests: DataFrame, lookback_days: int, scratch: ScratchSpace) -> DataFrame:
    """Convert each user's requests into timestamped deltas for `COUNT_COLUMNS`.

    A user counts as a requester from each request until its expiry or their next request, whichever
    comes first, so they are never double-counted.
    """
    request_counts = scratch.keep(
        requests.select("support_request_id", "user_id", "request_type", "created_at")
        .where("user_id IS NOT NULL AND created_at IS NOT NULL")
        .distinct()
        .groupBy("user_id", "created_at")
        .agg(
            F.expr("count(*) AS sent"), F.expr("count_if(request_type = 'bug') AS bugs")
        )
    )
    expires_at = F.expr(
        f"timestamp_micros(unix_micros(created_at) + {lookback_days * MICROS_PER_DAY})"
    )
    return (
        add_next_timestamp(request_counts, "user_id", "created_at", "next_at")
        .withColumn("expires_at", expires_at)
        .selectExpr(
            "user_id",
            f"""stack(3,
                created_at, sent, bugs, 1L, created_at,
                expires_at, -sent, -bugs, 0L, NULL,
                least(expires_at, next_at), 0L, 0L, -1L, NULL
            ) AS (instant, {", ".join(COUNT_COLUMNS)}, last_request_at)""",
        )
    )
