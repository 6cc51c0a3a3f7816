from datetime import date

import pytest
from tallyboard.metrics.request import Request, RequestError, compute_metrics
from tallyboard.metrics.trends import get_last_full_weeks_range, compute_weekly_trend
from tests.support import make_df, collect_rows

RUN_DATE = date(2024, 6, 30)


def test_fill_gaps_keeps_null_and_out_of_range_dates_and_filter_matches_null(spark):
    rows = [
        (None, None),
        ("1999-05-05", None),
        ("2024-02-02", "learning"),
        ("2042-01-01", "learning"),
    ]
    marts = {"fct_entries": make_df(spark, "entry_date date, category string", *rows)}
    filled_rows = collect_rows(
        compute_metrics(
            marts,
            Request(["total_entry_count"], grain="year", fill_gaps=True),
            RUN_DATE,
        )
    )
    assert (len(filled_rows), sum(count for _, count in filled_rows)) == (14, 4)
    assert collect_rows(
        compute_metrics(
            marts, Request(["total_entry_count"], where={"category": [None]}), RUN_DATE
        )
    ) == [(2,)]


def test_month_to_date_includes_dates_before_default_time_spine(spark):
    marts = {
        "dim_managers": make_df(
            spark, "signup_date date", ("2015-03-04",), ("2015-03-20",), ("2024-06-01",)
        )
    }
    monthly_rows = collect_rows(
        compute_metrics(marts, Request(["new_managers_mtd"], grain="month"), RUN_DATE)
    )
    assert [row for row in monthly_rows if row[1]] == [
        (date(2015, 3, 1), 2),
        (date(2024, 6, 1), 1),
    ]


@pytest.mark.parametrize(
    ("metrics", "slicing", "complaint"),
    [
        ([], {}, "no metrics"),
        (["profit"], {}, "profit"),
        (["mrr", "mrr"], {}, "twice"),
        (["mrr"], {"by": ["category"]}, "cannot be sliced by category"),
        (["total_managers"], {"where": {"plan": ["pro"]}}, "cannot be sliced by plan"),
        (["entries_per_manager"], {"by": ["category"]}, "cannot be sliced by category"),
        (["mrr", "team_entries"], {"by": ["status"]}, "cannot be sliced by status"),
        (["mrr"], {"grain": "hour"}, "grain"),
        (["mrr"], {"fill_gaps": True}, "grain"),
        (
            ["mrr"],
            {"start": date(2024, 2, 1), "end": date(2024, 1, 1)},
            "after its end",
        ),
    ],
)
def test_invalid_requests_are_rejected(metrics, slicing, complaint):
    with pytest.raises(RequestError, match=complaint):
        Request(metrics, **slicing)


def test_trend_uses_only_complete_weeks():
    assert get_last_full_weeks_range(date(2024, 6, 30), 13) == (
        date(2024, 4, 1),
        date(2024, 6, 30),
    )
    assert get_last_full_weeks_range(date(2024, 6, 29), 1) == (
        date(2024, 6, 17),
        date(2024, 6, 23),
    )


def test_trend_slope_with_even_number_of_weeks(spark):
    days = [
        "2024-03-31",
        "2024-04-08",
        "2024-04-15",
        "2024-04-21",
        *["2024-04-28"] * 3,
        "2024-04-29",
    ]
    entries_df = make_df(
        spark, "manager_id string, entry_date date", *[("m", day) for day in days]
    )
    trend_df = compute_weekly_trend(
        make_df(spark, "manager_id string", ("m",)),
        entries_df,
        date(2024, 4, 1),
        weeks=4,
    )
    assert collect_rows(trend_df) == [("m", 6, 3, 1.0, "rising", date(2024, 4, 22))]
