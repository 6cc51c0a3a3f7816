"""Test the business rules on a hand-built company dataset that covers their boundary cases."""

from datetime import date

import pytest

from tallyboard.clock import DEFAULT_CLOCK
from tallyboard.models.registry import MODELS, BUILD_STAGES, select_models
from tallyboard.models.staging import MissingColumnsError, build_staging_model
from tallyboard.models.subscriptions import fct_subscriptions
from tallyboard.models.user_history import merge_snapshot, user_snapshot
from tallyboard.sources.tables import ENTRIES, USERS
from tallyboard.storage.warehouse import SNAPSHOTS
from tests.company import to_midnight_timestamp
from tests.support import make_raw_df, collect_rows, make_staged_df, parse_utc


def test_staging_ignores_extra_column_and_reports_missing_column(spark):
    users_df = make_raw_df(spark, USERS, {"id": "u1"})
    assert (
        "nickname"
        not in build_staging_model(
            users_df.selectExpr("*", "'x' AS nickname"), USERS, DEFAULT_CLOCK
        ).columns
    )
    with pytest.raises(MissingColumnsError, match="jobTitle"):
        build_staging_model(users_df.drop("jobTitle"), USERS, DEFAULT_CLOCK)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_fails_on_malformed_value(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        Exception, match="entryDate holds an unreadable date: 2024-02-30"
    ):
        make_staged_df(
            session, ENTRIES, {"id": "e1", "entryDate": "2024-02-30"}
        ).collect()


def test_user_history_adds_versions_only_for_newer_updates_and_new_users(
    spark, warehouse
):
    def make_snapshot(full_name, **updated_dates):
        rows = [
            {
                "id": user_id,
                "fullName": full_name,
                "updatedAt": to_midnight_timestamp(day),
            }
            for user_id, day in updated_dates.items()
        ]
        return user_snapshot(make_staged_df(spark, USERS, *rows, *rows))

    may, june = "2024-05-01", "2024-06-01"
    first_df = make_snapshot(
        "old", later=may, equal=may, earlier=june, gone=may, undated=None, nulled=may
    )
    second_df = make_snapshot(
        "new", later=june, equal=may, earlier=may, joined=june, undated=may, nulled=None
    )
    history_table = warehouse.table(SNAPSHOTS, "scd_users")
    assert [
        merge_snapshot(history_table, batch_df)
        for batch_df in (first_df, second_df, second_df, first_df)
    ] == [6, 5, 0, 0]
    assert collect_rows(
        history_table.read(), "user_id", "full_name", "valid_from", "valid_to"
    ) == [
        ("earlier", "old", parse_utc(june), None),
        ("equal", "old", parse_utc(may), None),
        ("gone", "old", parse_utc(may), None),
        ("joined", "new", parse_utc(june), None),
        ("later", "new", parse_utc(june), None),
        ("later", "old", parse_utc(may), parse_utc(june)),
        ("nulled", "old", parse_utc(may), None),
        ("undated", "new", parse_utc(may), None),
        ("undated", "old", None, parse_utc(may)),
    ]


def test_models_depend_only_on_earlier_build_stages():
    upstream_models = set()
    for stage in BUILD_STAGES:
        assert all(upstream_models.issuperset(model.parents) for model in stage)
        upstream_models.update(model.name for model in stage)
    assert len(MODELS) == sum(map(len, BUILD_STAGES)) == 20


def test_models_are_selected_by_tag_layer_or_name():
    assert select_models(["entries"]) == {
        "stg_entries",
        "int_entries_enriched",
        "fct_entries",
    }
    assert select_models(["snapshots", "dim_teams"]) == {"scd_users", "dim_teams"}
    with pytest.raises(ValueError, match="entires"):
        select_models(["entires"])
