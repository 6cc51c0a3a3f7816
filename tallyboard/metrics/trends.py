"""Team activity over time: running counts, period-over-period comparisons and trends.

Entries are pre-aggregated per period before any window function runs, so window partitions hold
per-period counts rather than individual entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.calendar import period_start_date, period_start
from tallyboard.functions.numbers import MONEY, sum_money, safe_divide
from tallyboard.operators.keys import union_by_name
from tallyboard.operators.series import fill_gaps, period_to_date_sum


def compute_running_counts_by_category(
    entries: DataFrame, start: date, end: date
) -> DataFrame:
    """Count month-to-date and fiscal-year-to-date entries and quarter-to-date employees per day and category.

    The running distinct count is a running sum of the employees first seen on each day of the quarter.
    """
    quarter_window = Window.partitionBy(
        "category", "employee_id", period_start("date_day", "quarter")
    )
    daily_df = (
        entries.where("entry_date IS NOT NULL")
        .groupBy("category", "employee_id", F.expr("entry_date AS date_day"))
        .count()
        .withColumn("first_seen", F.min("date_day").over(quarter_window))
        .groupBy("category", "date_day")
        .agg(
            F.expr("sum(count) AS entries"),
            F.expr(
                "count_if(employee_id IS NOT NULL AND date_day = first_seen) AS newcomers"
            ),
        )
    )
    return (
        fill_gaps(
            daily_df,
            ["category"],
            "date_day",
            period_start_date(start, "fiscal_year"),
            end,
        )
        .select(
            "date_day",
            "category",
            period_to_date_sum("entries", ["category"], "date_day", "month").alias(
                "entries_mtd"
            ),
            period_to_date_sum(
                "entries", ["category"], "date_day", "fiscal_year"
            ).alias("entries_fytd"),
            period_to_date_sum("newcomers", ["category"], "date_day", "quarter").alias(
                "employees_qtd"
            ),
        )
        .where(F.col("date_day").between(start, end))
    )


def compute_signups_to_date(
    signups: DataFrame, start: date, end: date, grains: Sequence[str]
) -> DataFrame:
    """Count sign-ups per grain, period and plan, with the month-to-date count as of the period's last day in range."""
    fill_start = min(period_start_date(start, grain) for grain in ("month", *grains))
    dated_df = signups.where("signup_date IS NOT NULL")
    daily_df = dated_df.groupBy(
        "current_plan", F.expr("signup_date AS value_date")
    ).count()
    date_col = F.col("value_date")
    running_sum_args = ("count", ["current_plan"], "value_date")
    period_structs = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
            period_to_date_sum(*running_sum_args, grain).alias("new_managers"),
            (
                (date_col == end)
                | (period_start(F.date_add(date_col, 1), grain) > date_col)
            ).alias("is_last_day"),
        )
        for grain in grains
    )
    return (
        fill_gaps(daily_df, ["current_plan"], "value_date", fill_start, end)
        .withColumns(
            {
                "periods": F.array(*period_structs),
                "new_managers_mtd": period_to_date_sum(*running_sum_args, "month"),
            }
        )
        .select("*", F.inline("periods"))
        .where(F.col("is_last_day") & date_col.between(start, end))
        .select(
            "grain",
            "period_start",
            "current_plan",
            "value_date",
            "new_managers",
            "new_managers_mtd",
        )
    )


def find_restatements(
    reported_df: DataFrame, restated_df: DataFrame, period_col: str
) -> DataFrame:
    """Return each `metric` and period whose value differs between two report runs. Missing values count as 0."""
    metrics = [name for name in reported_df.columns if name != period_col]

    def unpivot_metrics(report_df: DataFrame, value_col: str) -> DataFrame:
        amounts_df = report_df.selectExpr(
            period_col, *(f"cast({name} AS {MONEY}) AS {name}" for name in metrics)
        )
        return amounts_df.unpivot(period_col, metrics, "metric", value_col)

    return (
        union_by_name(
            [
                unpivot_metrics(reported_df, "reported"),
                unpivot_metrics(restated_df, "restated"),
            ]
        )
        .groupBy("metric", period_col)
        .agg(
            *(
                sum_money(value_col).alias(value_col)
                for value_col in ("reported", "restated")
            )
        )
        .where("reported != restated")
        .withColumn("difference", F.expr(f"cast(restated - reported AS {MONEY})"))
    )


def compare_monthly_entries(team_entries: DataFrame) -> DataFrame:
    """Count each manager's entries per month, with month-over-month and year-over-year changes."""
    month_window = Window.partitionBy("manager_id").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )
    lag_cols = {
        name: F.coalesce(
            F.sum("team_entries").over(
                month_window.rangeBetween(-lag_months, -lag_months)
            ),
            F.lit(0),
        )
        for name, lag_months in {"previous_month": 1, "previous_year": 12}.items()
    }
    return (
        team_entries.where("entry_date IS NOT NULL")
        .groupBy("manager_id", period_start("entry_date", "month").alias("month_start"))
        .agg(F.expr("count(*) AS team_entries"))
        .withColumns(lag_cols)
        .withColumn(
            "month_change",
            safe_divide("team_entries - previous_month", "previous_month"),
        )
        .withColumn(
            "year_change", safe_divide("team_entries - previous_year", "previous_year")
        )
    )


def get_last_full_weeks_range(run_date: date, weeks: int) -> tuple[date, date]:
    """Return the first Monday and last Sunday of the last `weeks` full weeks ending on or before the run date."""
    next_monday = period_start_date(run_date + timedelta(days=1), "week")
    return next_monday - timedelta(weeks=weeks), next_monday - timedelta(days=1)


def compute_weekly_trend(
    managers: DataFrame, team_entries: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    """Compute the least-squares slope and peak week of each manager's weekly team entry counts.

    Week indices are mean-centred, so empty weeks contribute nothing to the slope and need no gap filling.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    first_monday_sql = f"DATE '{first_monday}'"
    sum_of_squares = weeks * (weeks**2 - 1) / 12
    trends_df = (
        team_entries.selectExpr(
            "manager_id",
            f"int(floor(datediff(entry_date, {first_monday_sql}) / 7)) AS week",
        )
        .where(f"week >= 0 AND week < {weeks}")
        .groupBy("manager_id", "week")
        .count()
        .groupBy("manager_id")
        .agg(
            F.expr("sum(count) AS team_entries"),
            F.expr("count(*) AS active_weeks"),
            F.expr(
                f"sum((2 * week - {weeks - 1}) * count) / {2 * sum_of_squares}D AS slope"
            ),
            F.expr(
                f"date_add({first_monday_sql}, 7 * max_by(week, count * {weeks} - week)) AS peak_week"
            ),
        )
    )
    return managers.join(trends_df, "manager_id", "left").selectExpr(
        "manager_id",
        "coalesce(team_entries, 0) AS team_entries",
        "coalesce(active_weeks, 0) AS active_weeks",
        "coalesce(slope, 0) AS slope",
        "CASE WHEN slope > 0 THEN 'rising' WHEN slope < 0 THEN 'falling' ELSE 'flat' END AS direction",
        "peak_week",
    )
