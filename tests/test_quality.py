from collections import Counter

import pytest

from tallyboard.clock import DEFAULT_CLOCK
from tallyboard.plain_sql import load_statement
from tallyboard.quality.assertions import (
    accepted_values,
    evaluate_assertions,
    not_null,
    relationship,
    unique,
    find_violations,
)
from tallyboard.quality.consistency import compare_active_to_total
from tallyboard.quality.freshness import compute_freshness
from tallyboard.quality.queries import raw_column_profile
from tallyboard.quality.raw import profile_columns
from tallyboard.quality.suite import ACTIVE_LTE_TOTAL, ASSERTION_SUITE
from tallyboard.sources.tables import USERS
from tests.support import (
    collect_by_key,
    connect_duckdb,
    make_df,
    make_raw_df,
    collect_rows,
)


def test_suite_declares_95_distinct_assertions():
    check_counts = Counter(
        check for _, _, check in {(a.model, a.column, a.check) for a in ASSERTION_SUITE}
    )
    assert check_counts.total() == len(ASSERTION_SUITE) == 95
    assert [
        check_counts[check]
        for check in ("unique", "not_null", "accepted_values", "relationships")
    ] == [19, 50, 14, 10]


def test_violations_and_failure_counts_per_assertion_type(spark):
    tables = {
        "child": make_df(
            spark,
            "id int, code string",
            (1, "ok"),
            (1, "it's"),
            (1, "OK"),
            (None, "OK"),
            (None, None),
        ),
        "parent": make_df(spark, "code string", ("ok",), ("ok",), ("unused",), (None,)),
    }
    assertions = [
        unique("child", "id"),
        not_null("child", "code", key="id"),
        accepted_values("child", "code", ["ok", "it's"]),
        relationship("child", "code", "parent", "code"),
    ]
    assert collect_rows(
        find_violations(tables, assertions), "check_name", "value", "rows"
    ) == [
        ("accepted_values", "OK", 2),
        ("not_null", None, 1),
        ("relationships", "OK", 2),
        ("relationships", "it's", 1),
        ("unique", "1", 3),
    ]
    failures = collect_by_key(
        evaluate_assertions(tables, assertions), "check_name", "failures"
    )
    assert failures == {
        "unique": 1,
        "not_null": 1,
        "accepted_values": 1,
        "relationships": 3,
    }


def test_detects_fan_out_in_health_mart(spark):
    managers_df = make_df(spark, "manager_id string", ("a",), ("b",), ("c",))
    health_df = make_df(
        spark, "health_status string", *[("healthy",), ("at_risk",), ("churning",)] * 2
    )
    assert collect_rows(compare_active_to_total(health_df, managers_df)) == [
        (4, 3, True)
    ]
    assert collect_rows(
        compare_active_to_total(health_df.limit(0), managers_df.limit(0))
    ) == [(0, 0, False)]
    tables = {"mart_manager_health": health_df, "dim_managers": managers_df}
    assert collect_rows(
        evaluate_assertions(tables, [ACTIVE_LTE_TOTAL]), "failures"
    ) == [(1,)]


def test_table_without_timestamps_fails_freshness_check(spark):
    report_df = compute_freshness(
        {"users": make_raw_df(spark, USERS)}, [DEFAULT_CLOCK.now]
    )
    assert collect_rows(
        report_df, "table_name", "newest_at", "age_hours", "status"
    ) == [("users", None, None, "error")]


@pytest.mark.parametrize("size", ["messy", "sf0.01"])
def test_column_profile_is_exact_except_for_approx_distinct_count(
    spark, data_root, messy_dir, size
):
    source_dir = messy_dir if size == "messy" else f"{data_root}/{size}"
    expected = sorted(
        connect_duckdb(source_dir)
        .sql(load_statement("exact_column_profile"))
        .fetchall()
    )
    actual = collect_rows(raw_column_profile(spark, source_dir))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05, abs=2
    )


def test_profiles_empty_table(spark):
    assert collect_rows(profile_columns({"empty": make_df(spark, "name string")})) == [
        ("empty", "name", 0, 0, 0, 0, None, 0)
    ]
