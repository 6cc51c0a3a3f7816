import math
from datetime import date, timedelta

import pytest

from tallyboard.functions.calendar import (
    GRAINS,
    period_start_date,
    fiscal_quarter,
    fiscal_year,
    period_start,
    utc_day,
)
from tallyboard.functions.text import is_malformed, parse_or_fail, sql_text
from tests.support import collect_by_key, make_df, collect_rows


def test_utc_day_converts_timestamp_to_utc_date(spark):
    expected = {
        "2024-03-01T01:00:00+05:30": date(2024, 2, 29),
        "2024-02-29T16:00:00-08:00": date(2024, 3, 1),
        "1969-12-31T23:59:59.999999+00:00": date(1969, 12, 31),
        None: None,
    }
    input_df = make_df(spark, "text string", *[(text,) for text in expected])
    parsed_df = input_df.selectExpr(
        "text", f"{parse_or_fail('text', 'timestamp')} AS instant"
    )
    assert (
        collect_by_key(parsed_df.withColumn("day", utc_day("instant")), "text", "day")
        == expected
    )


def test_fiscal_year_starts_in_april(spark):
    expected = {
        date(2024, 3, 31): (2023, 4),
        date(2024, 4, 1): (2024, 1),
        date(2024, 12, 31): (2024, 3),
    }
    dates_df = make_df(spark, "day date", *[(day,) for day in expected])
    fiscal_df = dates_df.withColumns(
        {"year": fiscal_year("day"), "quarter": fiscal_quarter("day")}
    )
    assert collect_by_key(fiscal_df, "day", "year", "quarter") == expected


def test_period_start_matches_between_spark_and_python(spark):
    days = [date(2023, 12, 20) + timedelta(n) for n in range(400)]
    starts_df = make_df(spark, "d date", *[(day,) for day in days]).withColumns(
        {g: period_start("d", g) for g in GRAINS}
    )
    assert collect_rows(starts_df) == [
        (day, *(period_start_date(day, grain) for grain in GRAINS)) for day in days
    ]
    assert period_start_date(date(2024, 6, 30), "week") == date(2024, 6, 24)


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "date",
            ["2024-02-29", "1500-01-01"],
            ["", "nan", "2024", "2023-02-29", "31/05/2024", "2024-05-31\n"],
        ),
        (
            "timestamp",
            ["2024-03-01T01:00:07+00:00", "2024-03-01T01:00:07.123456-08:00"],
            [
                "NaT",
                "2024-03-01",
                "2024-03-01T01:00:07",
                "2024-03-01T24:00:00+00:00",
                "2024-06-31T09:00:00+00:00",
            ],
        ),
        ("boolean", ["True", "False", "true"], ["", "yes", "1", " True"]),
    ],
)
def test_is_malformed_flags_values_not_in_source_format(spark, kind, good, bad):
    input_df = make_df(spark, "text string", *[(text,) for text in (*good, *bad, None)])
    assert collect_rows(input_df.where(is_malformed("text", kind))) == [
        (text,) for text in sorted(bad)
    ]


def test_strings_round_trip_as_sql_literals(spark):
    values = ["it's", "back\\slash\\", "line\nbreak", "", None]
    assert tuple(spark.range(1).selectExpr(*map(sql_text, values)).first()) == tuple(
        values
    )
