"""Monthly time series for individual metrics: one saved query per dashboard tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.metrics.queries import report
from tallyboard.metrics.request import Request
from tallyboard.models.registry import ModelInputs


def _query_monthly_metric(
    spark: SparkSession, inputs: ModelInputs, metric: str
) -> DataFrame:
    return report(spark, inputs, Request([metric], grain="month"))


def monthly_total_managers(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count manager sign-ups per month."""
    return _query_monthly_metric(spark, inputs, "total_managers")


def monthly_active_managers(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count managers whose team has published an entry, by sign-up month."""
    return _query_monthly_metric(spark, inputs, "active_managers")


def monthly_paying_managers(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count currently paying managers, by sign-up month."""
    return _query_monthly_metric(spark, inputs, "paying_managers")


def monthly_total_team_size_metric(
    spark: SparkSession, inputs: ModelInputs
) -> DataFrame:
    """Count team members, by their manager's sign-up month."""
    return _query_monthly_metric(spark, inputs, "total_team_size_metric")


def monthly_avg_team_size(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the average team size per manager, by the manager's sign-up month."""
    return _query_monthly_metric(spark, inputs, "avg_team_size")


def monthly_conversion_rate(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the share of each month's sign-ups who are currently paying."""
    return _query_monthly_metric(spark, inputs, "conversion_rate")


def monthly_total_entry_count(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count all entries per month."""
    return _query_monthly_metric(spark, inputs, "total_entry_count")


def monthly_team_entries(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count entries per month, excluding managers' entries about themselves."""
    return _query_monthly_metric(spark, inputs, "team_entries")


def monthly_published_entries(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count published team entries per month."""
    return _query_monthly_metric(spark, inputs, "published_entries")


def monthly_feature_adoption(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count users who published their first entry, per month."""
    return _query_monthly_metric(spark, inputs, "feature_adoption")


def monthly_entries_per_manager(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each month's team entries divided by that month's sign-ups."""
    return _query_monthly_metric(spark, inputs, "entries_per_manager")


def monthly_team_adoption_rate(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return each month's published team entries divided by that month's sign-ups."""
    return _query_monthly_metric(spark, inputs, "team_adoption_rate")


def monthly_mrr(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Sum recurring revenue by the month in which the billing period ends."""
    return _query_monthly_metric(spark, inputs, "mrr")


def monthly_new_subscriptions(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count new subscriptions (each subscriber's first record), by the month in which the billing period ends."""
    return _query_monthly_metric(spark, inputs, "new_subscriptions")


def monthly_churn_count_metric(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Count churn events, by the month in which their billing period ends."""
    return _query_monthly_metric(spark, inputs, "churn_count_metric")


def monthly_churn_rate(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return churn events per new subscription, by the month in which the billing period ends."""
    return _query_monthly_metric(spark, inputs, "churn_rate")
