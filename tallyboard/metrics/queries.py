"""The standing metric reports as saved queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.functions.calendar import period_start_date, fiscal_quarter, fiscal_year
from tallyboard.loading.change_feed import compute_final_records, read_feed
from tallyboard.metrics.definitions import METRICS
from tallyboard.metrics.request import (
    METRIC_TIME,
    Request,
    compute_metrics,
    read_required_marts,
)
from tallyboard.metrics.trends import (
    get_last_full_weeks_range,
    compare_monthly_entries,
    find_restatements,
    compute_running_counts_by_category,
    compute_signups_to_date,
    compute_weekly_trend,
)
from tallyboard.models.entries import IS_PUBLISHED, team_entries, add_manager_columns
from tallyboard.models.managers import select_managers
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.operators.series import CALENDAR_END, CALENDAR_START, roll_up
from tallyboard.session import run_concurrently
from tallyboard.sources.base import DataFrameSource
from tallyboard.sources.changes import CHANGE_TABLES
from tallyboard.storage.scratch import ScratchSpace, run_with_scratch_space
from tallyboard.storage.warehouse import Warehouse

ENTRY_METRICS = (
    "total_entry_count",
    "team_entries",
    "published_entries",
    "feature_adoption",
)
SUBSCRIPTION_METRICS = ("mrr", "new_subscriptions", "churn_count_metric", "churn_rate")

PLAN_OVERVIEW_REQUEST = Request(
    [
        "total_managers",
        "conversion_rate",
        "team_entries",
        "entries_per_manager",
        "mrr",
        "churn_rate",
    ],
    by=["current_plan"],
    grain="quarter",
)


def report(
    spark: SparkSession,
    inputs: ModelInputs,
    request: Request,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Answer a request without storing any mart. Spark computes only the columns that it needs."""
    models = Models.over(spark, inputs, clock)
    if "dim_managers" in request.tables:
        models["dim_managers"] = models.manager_profiles()
    return compute_metrics(models.several(*request.tables), request, clock.today)


def metric_query(
    spark: SparkSession,
    inputs: ModelInputs,
    request: Request = PLAN_OVERVIEW_REQUEST,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Answer any request from stored marts, first storing those that it needs if they are not."""
    models = Models.over(spark, inputs, clock)
    warehouse = Warehouse.scratch(spark)
    unstored = [
        name for name in models.several(*request.tables) if name not in models.computed
    ]
    run_concurrently(spark, lambda name: models.store(name, warehouse), unstored)
    all_new = len(unstored) == len(request.tables)
    return compute_metrics(
        read_required_marts(warehouse, request) if all_new else models.computed,
        request,
        clock.today,
    )


def metrics_summary(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Every metric, in one row."""
    return report(spark, inputs, Request(list(METRICS)), clock)


def manager_metrics_by_dimension(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Manager counts, team size and conversion by plan and activation."""
    counts = [
        "total_managers",
        "active_managers",
        "paying_managers",
        "total_team_size_metric",
    ]
    request = Request(
        [*counts, "avg_team_size", "conversion_rate"],
        by=["current_plan", "is_activated"],
    )
    return report(spark, inputs, request)


def metrics_by_activation(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Conversion and team activity of activated managers beside those of the others."""
    metrics = [
        "total_managers",
        "conversion_rate",
        "team_entries",
        "entries_per_manager",
    ]
    return report(spark, inputs, Request(metrics, by=["is_activated"]))


def entry_metrics_by_dimension(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Entry volume and adoption by category and status."""
    return report(spark, inputs, Request(ENTRY_METRICS, by=["category", "status"]))


def subscription_metrics_by_dimension(
    spark: SparkSession, inputs: ModelInputs
) -> DataFrame:
    """Recurring revenue, new subscriptions and churn by plan and billing cycle."""
    return report(
        spark, inputs, Request(SUBSCRIPTION_METRICS, by=["plan", "billing_cycle"])
    )


def mrr_by_month(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Recurring revenue and churn by the month in which the billing period ends."""
    monthly = report(spark, inputs, Request(SUBSCRIPTION_METRICS, grain="month"))
    return monthly.withColumnRenamed(METRIC_TIME, "month_start")


def active_managers_by_week(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Activated and paying managers by the week in which they signed up."""
    request = Request(
        ["total_managers", "active_managers", "paying_managers", "conversion_rate"],
        grain="week",
    )
    return report(spark, inputs, request).withColumnRenamed(METRIC_TIME, "week_start")


def metrics_by_time_grain(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """The entry metrics at every calendar grain from day to year."""
    daily = report(spark, inputs, Request(ENTRY_METRICS, grain="day"))
    sums = (F.sum(name).alias(name) for name in ENTRY_METRICS)
    return roll_up(
        daily, METRIC_TIME, ["day", "week", "month", "quarter", "year"], *sums
    )


def metrics_by_entity(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Entry and subscription metrics by the plan of the manager they belong to."""
    entry_metrics = ["team_entries", "published_entries", "feature_adoption"]
    metrics = [*entry_metrics, "mrr", "new_subscriptions", "churn_count_metric"]
    return report(spark, inputs, Request(metrics, by=["current_plan", "is_paying"]))


def metrics_cross_model(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Each month's entries over that month's sign-ups, by the manager's plan."""
    metrics = [
        "team_entries",
        "published_entries",
        "total_managers",
        "entries_per_manager",
        "team_adoption_rate",
    ]
    monthly = report(
        spark, inputs, Request(metrics, by=["current_plan"], grain="month")
    )
    return monthly.withColumnRenamed(METRIC_TIME, "month_start")


def metrics_by_fiscal_quarter(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """The headline metrics by quarter of the April to March financial year."""
    metrics = [
        "total_managers",
        "conversion_rate",
        "team_entries",
        "feature_adoption",
        "mrr",
        "churn_rate",
    ]
    return report(spark, inputs, Request(metrics, grain="quarter")).select(
        fiscal_year(METRIC_TIME).alias("fiscal_year"),
        fiscal_quarter(METRIC_TIME).alias("fiscal_quarter"),
        *metrics,
    )


def new_managers_mtd(
    spark: SparkSession,
    inputs: ModelInputs,
    start: date = date(2022, 10, 15),
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Manager sign-ups on each day from `start` through the run date, and from the first of the month to that day."""
    signups = {"dim_managers": select_managers(Models.over(spark, inputs)["stg_users"])}
    request = Request(
        ["total_managers", "new_managers_mtd"],
        grain="day",
        start=start,
        end=clock.today,
    )
    return (
        compute_metrics(signups, request, clock.today)
        .fillna(0)
        .toDF("date_day", "new_managers", "new_managers_mtd")
    )


def metrics_gap_fill(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Sign-ups, entries and revenue for every day of the calendar, with zeros on empty days."""
    models = Models.over(spark, inputs)
    marts = models.several("stg_users", "fct_entries", "fct_subscriptions")
    marts["dim_managers"] = select_managers(marts["stg_users"])
    metrics = ["total_managers", "team_entries", "mrr", "entries_per_manager"]
    request = Request(
        metrics, grain="day", start=CALENDAR_START, end=CALENDAR_END, fill_gaps=True
    )
    return compute_metrics(marts, request, models.clock.today).withColumnRenamed(
        METRIC_TIME, "date_day"
    )


def metrics_grain_to_date(
    spark: SparkSession,
    inputs: ModelInputs,
    start: date = date(2022, 10, 1),
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Running counts of published team entries and of their employees, per day and category."""
    entries, boards = read_models(spark, inputs, "stg_entries", "stg_boards")
    published = add_manager_columns(
        deduplicate_by_key(entries.where(IS_PUBLISHED), "entry_id"), boards
    )
    return compute_running_counts_by_category(
        published.where("NOT is_self_entry"), start, clock.today
    )


def metrics_to_date_by_grain(
    spark: SparkSession,
    inputs: ModelInputs,
    start: date = date(2022, 10, 15),
    end: date = date(2024, 6, 26),
) -> DataFrame:
    """Manager sign-ups by plan for each week and month, with the month's running count on the period's last day."""
    return compute_signups_to_date(
        Models.over(spark, inputs).manager_profiles(), start, end, ["week", "month"]
    )


def metric_restatements(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """The monthly figures that the later extracts' records, edits and deletions move, and whether they were closed."""
    managers_metrics = [
        "total_managers",
        "active_managers",
        "paying_managers",
        "total_team_size_metric",
    ]
    request = Request(
        [*managers_metrics, *ENTRY_METRICS[1:], *SUBSCRIPTION_METRICS[:-1]],
        grain="month",
    )
    source = Models.over(spark, inputs).source
    feed = read_feed(source)
    records = {
        name: compute_final_records(source.read(name), feed, name)
        for name in CHANGE_TABLES
    }

    def compare(scratch: ScratchSpace) -> DataFrame:
        final = run_concurrently(
            spark, lambda name: scratch.keep(records[name]), records
        )
        restated = report(
            spark, Models(spark, DataFrameSource(final, source)), request, clock
        )
        moved = find_restatements(
            report(spark, inputs, request, clock), restated, METRIC_TIME
        )
        was_closed = (
            F.col(METRIC_TIME) < period_start_date(clock.today, "month")
        ).eqNullSafe(True)
        return moved.withColumn("was_closed", was_closed).withColumnRenamed(
            METRIC_TIME, "month_start"
        )

    return run_with_scratch_space(spark, compare)


def metrics_compare_periods(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Each manager's monthly team activity against the month before and the year before."""
    return compare_monthly_entries(
        team_entries(*read_models(spark, inputs, "stg_entries", "stg_boards"))
    )


def metrics_trend_by_manager(
    spark: SparkSession,
    inputs: ModelInputs,
    clock: Clock = DEFAULT_CLOCK,
    weeks: int = 13,
) -> DataFrame:
    """Whether each manager's team activity rose or fell over the last full weeks."""
    models = Models.over(spark, inputs)
    first_monday, last_sunday = get_last_full_weeks_range(clock.today, weeks)
    in_range = team_entries(
        models.entries_dated(first_monday, last_sunday), models["stg_boards"]
    )
    return compute_weekly_trend(
        select_managers(models["stg_users"]), in_range, first_monday, weeks
    )
