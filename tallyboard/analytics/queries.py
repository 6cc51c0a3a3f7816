"""Saved query entry points for the analytics package."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyboard.analytics import (
    engagement,
    organisation,
    revenue,
    sketches,
    support,
    usage,
)
from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.functions.text import parse_or_null
from tallyboard.models.entries import team_entries
from tallyboard.models.managers import get_recent_window_start, select_managers
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.models.staging import apply_schema
from tallyboard.models.subscriptions import build_subscription_history, add_mrr
from tallyboard.models.teams import get_team_members
from tallyboard.operators.history import backfill_scd2_history, join_version_at
from tallyboard.operators.keys import deduplicate_by_key, union_by_name
from tallyboard.sources.tables import INSTANT, PRICING_TABLE, USERS
from tallyboard.storage.scratch import run_with_scratch_space
from tallyboard.storage.warehouse import MARTS, Warehouse


def mrr_movements(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the monthly MRR bridge: new, reactivation, expansion, contraction and churned MRR."""
    priced_subscriptions = add_mrr(
        *read_models(spark, inputs, "stg_subscriptions", PRICING_TABLE)
    )
    return revenue.compute_mrr_movements(priced_subscriptions, clock.today)


def revenue_cohort_retention(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return subscriber and revenue retention, cohorted by first paying month."""
    priced_subscriptions = add_mrr(
        *read_models(spark, inputs, "stg_subscriptions", PRICING_TABLE)
    )
    return revenue.compute_cohort_retention(priced_subscriptions, clock.today)


def plan_transition_matrix(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return plan-to-plan transition counts and the MRR change for each transition type."""
    history = build_subscription_history(
        *read_models(spark, inputs, "stg_subscriptions", PRICING_TABLE)
    )
    return revenue.compute_plan_transitions(history)


def revenue_at_risk(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return current MRR by account health, including the amount due for renewal soon."""
    models = Models.over(spark, inputs, clock)
    return revenue.compute_revenue_at_risk(
        models["mart_manager_health"], models["int_subscriptions_current"], clock.today
    )


def activation_funnel(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the manager funnel by sign-up month: sign-up, board, team, first entry and payment."""
    models = Models.over(spark, inputs)
    return engagement.build_activation_funnel(
        models.manager_profiles(), models["stg_entries"], models["stg_boards"]
    )


def engagement_cohort_retention(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return monthly publishing retention for each cohort of first-time publishers."""
    return engagement.compute_publishing_retention(
        Models.over(spark, inputs)["stg_entries"], clock.today
    )


def health_history(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Reconstruct each manager's health status at past month ends, since the health mart keeps no history."""
    users, entries, boards = read_models(
        spark, inputs, "stg_users", "stg_entries", "stg_boards"
    )
    return engagement.build_health_history(
        select_managers(users), team_entries(entries, boards), clock.today
    )


def team_participation(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the share of each team that published recently, and its top publisher."""
    models = Models.over(spark, inputs)
    recent_entries = models.entries_dated(
        get_recent_window_start(clock.today), clock.today
    )
    return engagement.compute_team_participation(
        *models.several("stg_boards", "stg_memberships").values(),
        recent_entries,
        clock.today,
    )


def announcement_engagement(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return reaction counts for each announcement and the share of the team that reacted."""
    model_names = (
        "stg_announcements",
        "stg_announcement_reactions",
        "stg_boards",
        "stg_memberships",
    )
    return engagement.compute_announcement_engagement(
        *read_models(spark, inputs, *model_names)
    )


def usage_quota_by_quarter(
    spark: SparkSession, inputs: ModelInputs, quota: int = usage.DEFAULT_QUOTA
) -> DataFrame:
    """Return usage against the quota by user, feature and calendar quarter."""
    return usage.compute_quota_usage(
        Models.over(spark, inputs)["stg_usage_events"], quota
    )


def usage_by_plan_in_force(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return feature usage by the user's plan as of the event time."""
    staging_dfs = read_models(spark, inputs, "stg_usage_events", "stg_subscriptions")
    return run_with_scratch_space(spark, partial(usage.usage_by_plan, *staging_dfs))


def entry_employee_as_of(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Join each entry change to the employee's role, organisation and job title as of the change time."""
    table_names = ("users", "user_changes", "entry_changes")
    users, user_changes, entry_changes = (
        Models.over(spark, inputs).raw_tables(table_names).values()
    )
    user_records = apply_schema(
        union_by_name([user_changes, users]), USERS, "extract_date"
    )
    attribute_cols = ["role", "org_name", "job_title", "valid_from"]
    versions = backfill_scd2_history(
        user_records, "user_id", "updated_at", "extract_date"
    ).selectExpr(
        "user_id AS employee_id", "true AS matched", *attribute_cols, "valid_to"
    )
    changes = entry_changes.selectExpr(
        "id AS entry_id",
        "extract_date",
        "employeeId AS employee_id",
        f"{parse_or_null('updatedAt', INSTANT)} AS changed_at",
    )
    joined = join_version_at(
        deduplicate_by_key(changes, "entry_id", "extract_date"),
        versions,
        "employee_id",
        "changed_at",
    )
    return joined.selectExpr(
        *changes.columns, "matched IS NOT NULL AS matched", *attribute_cols
    )


def support_before_churn(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count support requests from the subscriber and their teams in the 90 days before each churn event."""
    subscriptions, pricing, requests, boards, memberships = read_models(
        spark,
        inputs,
        "stg_subscriptions",
        PRICING_TABLE,
        "stg_support_requests",
        "stg_boards",
        "stg_memberships",
    )
    history = build_subscription_history(subscriptions, pricing)
    members = get_team_members(boards, memberships)
    return run_with_scratch_space(
        spark, partial(support.support_before_churn, history, requests, members)
    )


def reporting_chain(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each user's position in the hierarchy formed by managers being on other managers' boards."""
    users, boards, memberships = read_models(
        spark, inputs, "stg_users", "stg_boards", "stg_memberships"
    )
    return run_with_scratch_space(
        spark,
        partial(
            organisation.reporting_chain, users, get_team_members(boards, memberships)
        ),
    )


def account_clusters(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Cluster users connected through boards into customer accounts, with account size and MRR."""
    users, boards, memberships, current_subscriptions = read_models(
        spark,
        inputs,
        "stg_users",
        "stg_boards",
        "stg_memberships",
        "int_subscriptions_current",
    )
    members = get_team_members(boards, memberships)
    return run_with_scratch_space(
        spark,
        partial(organisation.account_clusters, users, members, current_subscriptions),
    )


def approx_active_users(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Estimate daily, weekly and monthly active users from persisted daily sketches."""
    activity_dfs = read_models(
        spark, inputs, "stg_entries", "stg_usage_events", "stg_announcement_reactions"
    )
    sketch_table = Warehouse.scratch(spark).table(MARTS, "daily_activity")
    sketch_table.replace(sketches.aggregate_daily_activity(*activity_dfs))
    return sketches.estimate_active_users(sketch_table.read())


def approx_logging_delay(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Estimate logging delay percentiles by category, to show how long late-arriving entries affect a period."""
    return sketches.compute_logging_delay_percentiles(
        Models.over(spark, inputs)["stg_entries"]
    )
