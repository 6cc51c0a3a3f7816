"""Saved queries for model training and scoring. Models are saved in the shared directory."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.ml import churn, conversion, segments, triage
from tallyboard.models.entries import team_entries
from tallyboard.models.managers import select_managers
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.storage.scratch import ScratchSpace, run_with_scratch_space
from tallyboard.storage.warehouse import ML, Warehouse


def churn_risk_model(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each active manager's churn risk as of a month ago, with the actual outcome."""
    users, entries, boards = read_models(
        spark, inputs, "stg_users", "stg_entries", "stg_boards"
    )
    cutoff = clock.today - timedelta(churn.DAYS_PER_MONTH)
    model_path = Warehouse.scratch(spark).path(ML, "churn_risk")
    return run_with_scratch_space(
        spark,
        partial(
            churn.churn_risk,
            select_managers(users),
            entries,
            boards,
            cutoff,
            model_path,
        ),
    )


def conversion_propensity(
    spark: SparkSession,
    inputs: ModelInputs,
    scored_from: date = date(2024, 1, 1),
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return each recent manager's propensity to pay, based on their first 30 days, with the actual outcome."""
    model_names = (
        "stg_users",
        "stg_boards",
        "stg_memberships",
        "stg_entries",
        "stg_usage_events",
        "dim_managers",
    )
    users, *activity_dfs, dim_managers = read_models(spark, inputs, *model_names)
    model_path = Warehouse.scratch(spark).path(ML, "conversion_propensity")

    def train_and_score(scratch: ScratchSpace) -> DataFrame:
        action_counts = conversion.count_onboarding_actions(
            select_managers(users), *activity_dfs, scratch
        )
        return conversion.score_conversion_propensity(
            dim_managers, action_counts, scored_from, clock.today, model_path, scratch
        )

    return run_with_scratch_space(spark, train_and_score)


def manager_segments(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Assign each manager an engagement segment based on team size, entry volume and recent activity."""
    model_names = ("stg_users", "int_board_team_size", "stg_entries", "stg_boards")
    users, team_sizes, entries, boards = read_models(spark, inputs, *model_names)
    features_df = segments.engagement_measures(
        select_managers(users), team_sizes, team_entries(entries, boards), clock.today
    )
    centroids_table = Warehouse.scratch(spark).table(ML, "segment_centres")
    return run_with_scratch_space(
        spark,
        lambda scratch: segments.segment_managers(
            scratch.keep(features_df), centroids_table
        ),
    )


def support_request_triage(
    spark: SparkSession,
    inputs: ModelInputs,
    trained_before: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the type of each new or undated support request, using a model trained on earlier requests."""
    requests = Models.over(spark, inputs)["stg_support_requests"]
    is_training_row = (F.col("created_at") < trained_before).eqNullSafe(True)
    model_path = Warehouse.scratch(spark).path(ML, "support_triage")
    triage.fit_triage_model(
        deduplicate_by_key(requests.where(is_training_row), "support_request_id"),
        model_path,
    )
    predictions_df = triage.predict_request_types(
        deduplicate_by_key(requests.where(~is_training_row), "support_request_id"),
        model_path,
    )
    return predictions_df.select("support_request_id", "request_type", "predicted_type")
