"""Data quality checks exposed as saved queries."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.models.registry import ModelInputs, Models, read_models
from tallyboard.quality.assertions import (
    evaluate_assertions,
    get_referenced_models,
    find_violations,
)
from tallyboard.quality.consistency import find_mrr_mismatches
from tallyboard.quality.freshness import compute_freshness
from tallyboard.quality.raw import profile_columns, find_malformed_values
from tallyboard.quality.suite import ASSERTION_SUITE, get_assertions_by_check
from tallyboard.sources.tables import ENTRIES
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.warehouse import AUDIT, Warehouse


def _find_violations_by_check(
    spark: SparkSession, inputs: ModelInputs, clock: Clock, check: str
) -> DataFrame:
    assertions = get_assertions_by_check(check)
    return find_violations(
        Models.over(spark, inputs, clock).several(*get_referenced_models(assertions)),
        assertions,
    )


def check_unique(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the duplicate key values in each model."""
    return _find_violations_by_check(spark, inputs, clock, "unique").selectExpr(
        "model", "column_name", "value AS key_value", "rows AS occurrences"
    )


def check_not_null(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the keys of rows with a null in a required column, for each model."""
    return _find_violations_by_check(spark, inputs, clock, "not_null").selectExpr(
        "model", "column_name", "value AS row_key", "rows AS null_rows"
    )


def check_accepted_values(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return values of categorical columns that are not among their accepted values."""
    return _find_violations_by_check(
        spark, inputs, clock, "accepted_values"
    ).selectExpr("model", "column_name", "value AS bad_value", "rows AS occurrences")


def check_relationships(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return foreign key values that have no matching parent row."""
    return _find_violations_by_check(spark, inputs, clock, "relationships").selectExpr(
        "model",
        "column_name",
        "parent_model",
        "value AS missing_value",
        "rows AS orphan_rows",
    )


def check_suite(
    spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Evaluate every declared assertion, write the results to a report table and return them."""
    models = Models.over(spark, inputs, clock)
    model_names = get_referenced_models(ASSERTION_SUITE)
    report_table = Warehouse.scratch(spark).table(AUDIT, "assertion_results")
    with ScratchSpace(spark) as scratch:
        models.keep_shared(model_names, scratch)
        report_table.replace(
            evaluate_assertions(models.several(*model_names), ASSERTION_SUITE)
        )
    return report_table.read()


def check_source_freshness(
    spark: SparkSession,
    inputs: ModelInputs,
    clock: Clock = DEFAULT_CLOCK,
    days: int = 3,
) -> DataFrame:
    """Return each source table's age at noon UTC for `days` days from the run date, assuming no further loads."""
    check_times = [
        datetime.combine(clock.today + timedelta(offset), time(12), UTC)
        for offset in range(days)
    ]
    return compute_freshness(Models.over(spark, inputs).raw_tables(), check_times)


def check_castable(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the dates and timestamps in the daily entry extracts that would fail strict staging."""
    changes_df = Models.over(spark, inputs).source.read("entry_changes")
    return find_malformed_values(changes_df, ENTRIES, "id", "extract_date")


def check_mrr_consistency(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return users whose MRR summed over their subscription history differs from their current MRR."""
    return find_mrr_mismatches(
        *read_models(spark, inputs, "fct_subscriptions", "int_subscriptions_current")
    )


def raw_column_profile(spark: SparkSession, inputs: ModelInputs) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum length of every source column."""
    return profile_columns(Models.over(spark, inputs).raw_tables())
