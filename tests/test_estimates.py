"""Test the approximate, sketch-based reports against exact results from DuckDB."""

import math

import pytest

from tallyboard.analytics.queries import approx_active_users, approx_logging_delay
from tallyboard.plain_sql import load_statement
from tests.support import collect_by_key, connect_duckdb, collect_rows


@pytest.fixture(params=["messy", "sf0.1"])
def source_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else f"{data_root}/{request.param}"


def test_action_counts_are_exact_and_active_users_within_five_percent(
    spark, source_dir
):
    expected = sorted(
        connect_duckdb(source_dir).sql(load_statement("exact_active_users")).fetchall()
    )
    actual = collect_rows(approx_active_users(spark, source_dir))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05, abs=2
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, source_dir):
    delays_by_category = dict(
        connect_duckdb(source_dir)
        .sql(load_statement("sorted_logging_delays"))
        .fetchall()
    )
    report_df = approx_logging_delay(spark, source_dir)
    actual = collect_by_key(
        report_df, "category", "entry_count", "p50_hours", "p90_hours", "p99_hours"
    )
    assert actual.keys() == delays_by_category.keys()
    for category, delays in delays_by_category.items():
        count, *estimates = actual[category]
        assert count == len(delays)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert (
                delays[min_rank - 1] - 1e-6 <= estimate <= delays[max_rank - 1] + 1e-6
            )
