"""Predict a new manager's propensity to pay from their own and their team's onboarding activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import utc_day
from tallyboard.ml import logistic
from tallyboard.models.entries import IS_PUBLISHED
from tallyboard.operators.keys import (
    INPUT_PARTITION_ID_SQL,
    broadcast_or_salted_join,
    union_by_name,
)
from tallyboard.storage.scratch import ScratchSpace

ONBOARDING_DAYS = 30

# Each feature counts one type of action.
FEATURES = (
    "boards",
    "members",
    "published_entries",
    "unpublished_entries",
    "own_entries",
    "feature_uses",
)


def count_onboarding_actions(
    managers: DataFrame,
    boards: DataFrame,
    memberships: DataFrame,
    entries: DataFrame,
    usage_events: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count each manager's actions by type, up to `ONBOARDING_DAYS` after sign-up.

    An action on a board counts only if the board was also created by that deadline. Undated actions
    are excluded. Most actions occur after the deadline, so the date filter runs before deduplication.
    """

    def filter_by_deadline(
        df: DataFrame, deadlines: DataFrame, join_key: str, timestamp_col: str
    ) -> DataFrame:
        joined_df = broadcast_or_salted_join(
            df,
            deadlines,
            join_key,
            spread_by=[timestamp_col, INPUT_PARTITION_ID_SQL],
            how="inner",
        )
        return joined_df.where(utc_day(timestamp_col) <= F.col("deadline"))

    manager_deadlines = managers.selectExpr(
        "manager_id", f"date_add(signup_date, {ONBOARDING_DAYS}) AS deadline"
    )
    onboarding_boards = filter_by_deadline(
        boards, manager_deadlines, "manager_id", "created_at"
    )
    board_deadlines = scratch.keep(
        onboarding_boards.select("board_id", "manager_id", "deadline").distinct()
    )
    onboarding_members = filter_by_deadline(
        memberships, board_deadlines, "board_id", "joined_at"
    ).where("user_id != manager_id")
    onboarding_entries = filter_by_deadline(
        entries, board_deadlines, "board_id", "created_at"
    ).where("entry_date <= deadline")
    onboarding_usage = filter_by_deadline(
        usage_events.withColumnRenamed("user_id", "manager_id"),
        manager_deadlines,
        "manager_id",
        "created_at",
    )

    entry_kind_sql = f"""
        CASE WHEN employee_id = manager_id THEN 'own_entries'
             WHEN {IS_PUBLISHED} THEN 'published_entries'
             ELSE 'unpublished_entries' END"""
    action_dfs = [
        board_deadlines.selectExpr("manager_id", "board_id AS id", "'boards' AS kind"),
        onboarding_members.selectExpr(
            "manager_id", "user_id AS id", "'members' AS kind"
        ),
        onboarding_entries.selectExpr(
            "manager_id", "entry_id AS id", f"{entry_kind_sql} AS kind"
        ),
        onboarding_usage.selectExpr(
            "manager_id", "usage_event_id AS id", "'feature_uses' AS kind"
        ),
    ]
    count_exprs = (F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in FEATURES)
    return union_by_name(action_dfs).distinct().groupBy("manager_id").agg(*count_exprs)


def score_conversion_propensity(
    dim_managers: DataFrame,
    action_counts: DataFrame,
    scored_from: date,
    run_date: date,
    model_path: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Train on sign-ups before `scored_from`, save the model, and score the `propensity` of later sign-ups.

    A manager is scored only once their onboarding window has ended.
    """
    signup_date = F.col("signup_date")
    labels_df = dim_managers.select("manager_id", "signup_date", "is_paying")
    examples_df = scratch.keep(labels_df.join(action_counts, "manager_id", "left"))
    logistic.fit(
        examples_df.where(signup_date < scored_from), FEATURES, "is_paying", model_path
    )
    eligible_df = examples_df.where(
        signup_date.between(scored_from, run_date - timedelta(ONBOARDING_DAYS))
    )
    return logistic.score(eligible_df, FEATURES, model_path, "propensity").select(
        "manager_id", "is_paying", "propensity"
    )
