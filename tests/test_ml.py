"""Test the ML models for holdout performance and leakage of future data."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tallyboard.ml import logistic, queries, segments, triage
from tallyboard.plain_sql import load_statement
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    connect_duckdb,
    make_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def copy_with_overrides(source_dir, output_dir, **overrides):
    """Copy the tables in `source_dir` to `output_dir`, replacing each overridden table with its query result."""
    connection = connect_duckdb(source_dir)
    for path in Path(source_dir).glob("*.parquet"):
        sql = overrides.get(path.stem, f"FROM {path.stem}")
        connection.execute(f"COPY ({sql}) TO '{output_dir / path.name}'")
    return str(output_dir)


def test_churn_risk_meets_auc_threshold_on_following_month(spark, large_dir):
    scored_df = queries.churn_risk_model(spark, large_dir)
    assert_matches_sql(
        scored_df.drop("risk"), load_statement("churn_outcomes"), large_dir
    )
    scores_pdf = scored_df.toPandas()
    assert scores_pdf.risk.between(0, 1).all()
    assert area_under_curve(scores_pdf.went_quiet, scores_pdf.risk) >= 0.70


def test_churn_risk_ignores_entries_created_after_cutoff(spark, messy_dir, tmp_path):
    before_cutoff_sql = (
        "FROM entries WHERE createdAt::TIMESTAMPTZ < '2024-05-31 00:00:00Z'"
    )
    truncated_dir = copy_with_overrides(messy_dir, tmp_path, entries=before_cutoff_sql)
    full_scores, truncated_scores = (
        collect_by_key(
            queries.churn_risk_model(spark, source_dir), "manager_id", "risk"
        )
        for source_dir in (messy_dir, truncated_dir)
    )
    assert full_scores and truncated_scores == pytest.approx(full_scores, abs=1e-6)


def test_conversion_propensity_meets_auc_threshold_on_later_signups(spark, large_dir):
    scored_df = queries.conversion_propensity(spark, large_dir)
    assert_matches_sql(
        scored_df.drop("propensity"), load_statement("conversion_outcomes"), large_dir
    )
    scores_pdf = scored_df.toPandas()
    assert scores_pdf.propensity.between(0, 1).all()
    assert area_under_curve(scores_pdf.is_paying, scores_pdf.propensity) >= 0.60


def test_conversion_propensity_ignores_post_onboarding_activity_and_holdout_subscriptions(
    spark, messy_dir, tmp_path
):
    def onboarding_filter(manager_column, timestamp_column):
        event_date, signup_date = (
            f"timezone('UTC', {column}::TIMESTAMPTZ)::DATE"
            for column in (timestamp_column, "u.createdAt")
        )
        return f"EXISTS (FROM users u WHERE u.id = {manager_column} AND {event_date} <= {signup_date} + 30)"

    entry_filter = f"EXISTS (FROM boards b WHERE b.id = boardId AND {onboarding_filter('managerId', 'e.createdAt')})"
    training_users_sql = (
        "SELECT id FROM users WHERE createdAt::TIMESTAMPTZ < '2024-01-01 00:00:00Z'"
    )
    truncated_dir = copy_with_overrides(
        messy_dir,
        tmp_path,
        boards=f"FROM boards b WHERE {onboarding_filter('b.managerId', 'b.createdAt')}",
        entries=f"FROM entries e WHERE {entry_filter}",
        usage_events=f"FROM usage_events WHERE {onboarding_filter('user_id', 'created_at')}",
        subscriptions=f"FROM subscriptions WHERE user_id IN ({training_users_sql})",
    )
    full_scores, truncated_scores = (
        collect_by_key(
            queries.conversion_propensity(spark, source_dir), "manager_id", "propensity"
        )
        for source_dir in (messy_dir, truncated_dir)
    )
    assert full_scores and truncated_scores == pytest.approx(full_scores, abs=1e-6)


@pytest.mark.parametrize("examples", [[], [(3, True), (None, True)]])
def test_empty_or_single_class_training_data_still_yields_probabilities(
    spark, tmp_path, examples
):
    model_path = str(tmp_path / "model")
    logistic.fit(
        make_df(spark, "uses int, paid boolean", *examples),
        ["uses"],
        "paid",
        model_path,
    )
    scored_df = logistic.score(
        make_df(spark, "uses int", (5,), (None,)), ["uses"], model_path, "chance"
    )
    assert all(0 < probability < 1 for _, probability in collect_rows(scored_df))


def test_segments_are_compact_ordered_and_persisted(spark, warehouse, large_dir):
    segments_df = queries.manager_segments(spark, large_dir)
    assert_matches_sql(
        segments_df.drop("segment"), load_statement("engagement_measures"), large_dir
    )
    managers_pdf = segments_df.toPandas()
    points = np.log1p(managers_pdf[list(segments.ENGAGEMENT_FEATURES)].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[managers_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), managers_pdf.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= (points**2).sum() / 2
    assert managers_pdf.groupby("segment").entry_count.mean().is_monotonic_increasing

    centroids_table = warehouse.table("ml", "centres")
    rerun_df = segments.segment_managers(
        segments_df.drop("segment").repartition(5), centroids_table
    )
    assert collect_rows(rerun_df) == collect_rows(segments_df)
    assert (
        collect_by_key(centroids_table.read(), "segment", "managers")
        == managers_pdf.segment.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    ("entry_counts", "expected"),
    [([], []), ([7, 7], [0, 0]), ([0, 0, 0, 900, 901, 902], [0, 0, 0, 1, 2, 3])],
)
def test_small_input_gets_one_segment_per_distinct_point(
    spark, warehouse, entry_counts, expected
):
    managers_df = make_df(
        spark,
        "team_size long, entry_count long, entries_30d long",
        *[(2, n, 0) for n in entry_counts],
    )
    segments_df = segments.segment_managers(
        managers_df, warehouse.table("ml", "centres")
    )
    assert collect_rows(segments_df, "entry_count", "segment") == list(
        zip(entry_counts, expected)
    )


def test_triage_meets_accuracy_threshold_on_later_requests(spark, large_dir):
    scored_df = queries.support_request_triage(spark, large_dir)
    assert_matches_sql(
        scored_df.drop("predicted_type"),
        load_statement("requests_to_triage"),
        large_dir,
    )
    requests_pdf = scored_df.toPandas()
    labeled_pdf = requests_pdf[requests_pdf.request_type.isin(triage.REQUEST_TYPES)]
    assert requests_pdf.predicted_type.isin(triage.REQUEST_TYPES).all()
    assert (labeled_pdf.predicted_type == labeled_pdf.request_type).mean() >= 0.70


def test_triage_handles_mixed_case_long_empty_and_null_messages(spark, tmp_path):
    # Synthetic support tickets.
    training_rows = [
        ("bug", "the page crashes"),
        ("support", "how do I log in"),
        ("billing", "crashes crashes"),
    ] * 5
    model_path = str(tmp_path / "model")
    triage.fit_triage_model(
        make_df(spark, "request_type string, message string", *training_rows),
        model_path,
    )
    messages = ["HOW do i LOG in?", "well, " * 5000 + "the Page CRASHES", "", None]
    predictions_df = triage.predict_request_types(
        make_df(spark, "n int, message string", *enumerate(messages)), model_path
    )
    predicted_types = list(
        collect_by_key(predictions_df, "n", "predicted_type").values()
    )
    assert predicted_types[:2] == ["support", "bug"]
    assert set(predicted_types) <= set(triage.REQUEST_TYPES)
