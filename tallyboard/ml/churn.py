"""Predict which active managers will churn, defined as having no team entries in the month after a cutoff date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import utc_day
from tallyboard.ml import logistic
from tallyboard.models.entries import IS_PUBLISHED, team_entries
from tallyboard.models.managers import RECENT_DAYS
from tallyboard.storage.scratch import ScratchSpace

# Length of both the activity window that makes a manager eligible and the label window that follows it.
DAYS_PER_MONTH = RECENT_DAYS + 1

# Aggregates over the team entries known at the cutoff; `age` is the number of days from entry to cutoff.
FEATURES = {
    "days_quiet": "min(age)",
    "last_week": "sum(if(age < 7, logged, 0))",
    "last_fortnight": "sum(if(age < 14, logged, 0))",
    "last_month": f"sum(if(age < {DAYS_PER_MONTH}, logged, 0))",
    "published_last_month": f"sum(if(age < {DAYS_PER_MONTH}, published, 0))",
    "month_before": f"sum(if(age >= {DAYS_PER_MONTH} AND age < {2 * DAYS_PER_MONTH}, logged, 0))",
    "older": f"sum(if(age >= {2 * DAYS_PER_MONTH}, logged, 0))",
}


def build_churn_examples(
    managers: DataFrame, entries: DataFrame, boards: DataFrame, last_cutoff: date
) -> DataFrame:
    """Build one row per cutoff and manager active at that cutoff, with the features and the `went_quiet` label.

    Cutoffs fall a whole number of `months_back` before `last_cutoff`, back to the earliest entries.
    Features use all entries created by the row's own cutoff. Labels for earlier cutoffs use only
    entries created by `last_cutoff`, so no later data leaks into the training set.
    """

    def months_back_sql(date_col: str) -> str:
        return (
            f"int(floor(datediff(DATE '{last_cutoff}', {date_col}) / {DAYS_PER_MONTH}))"
        )

    # Pre-aggregate entries per day before exploding them across the cutoffs they affect.
    daily_df = (
        team_entries(
            entries.where(
                F.col("entry_date") <= last_cutoff + timedelta(DAYS_PER_MONTH)
            ),
            boards,
        )
        .withColumn("created_on", utc_day("created_at"))
        .withColumn(
            "known_on", F.expr("if(created_on < entry_date, entry_date, created_on)")
        )
        .groupBy(
            "manager_id",
            "entry_date",
            F.expr(f"greatest({months_back_sql('known_on')}, -1) AS known_since"),
        )
        .agg(
            F.expr("count(*) AS logged"),
            F.expr(f"count_if({IS_PUBLISHED}) AS published"),
        )
        .withColumn("outcome_of", F.expr(f"{months_back_sql('entry_date')} + 1"))
    )
    cutoffs_sql = "array_union(if(known_since < 0, array(), sequence(0, known_since)), array(outcome_of))"
    age_sql = (
        f"datediff(DATE '{last_cutoff}', entry_date) - months_back * {DAYS_PER_MONTH}"
    )
    examples_df = (
        daily_df.withColumn("months_back", F.expr(f"explode({cutoffs_sql})"))
        .withColumn("age", F.expr(f"if(months_back <= known_since, {age_sql}, NULL)"))
        .groupBy("manager_id", "months_back")
        .agg(
            F.expr(
                "count_if(months_back = outcome_of AND (months_back = 0 OR known_since >= 0)) = 0 AS went_quiet"
            ),
            *(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in FEATURES.items()),
        )
    )
    return examples_df.where("last_month > 0").join(
        managers.select("manager_id"), "manager_id"
    )


def churn_risk(
    managers: DataFrame,
    entries: DataFrame,
    boards: DataFrame,
    cutoff: date,
    model_path: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Train on all months before `cutoff`, save the model, and score each active manager's churn `risk`."""
    examples_df = scratch.keep(build_churn_examples(managers, entries, boards, cutoff))
    logistic.fit(
        examples_df.where("months_back > 0"), list(FEATURES), "went_quiet", model_path
    )
    scored_df = logistic.score(
        examples_df.where("months_back = 0"), list(FEATURES), model_path, "risk"
    )
    return scored_df.select("manager_id", "went_quiet", "risk")
