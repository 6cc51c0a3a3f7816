"""Freshness checks that detect source tables that have stopped receiving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import hours_between
from tallyboard.functions.text import parse_or_fail
from tallyboard.models.staging import LOADED_AT
from tallyboard.operators.summaries import summarise_tables
from tallyboard.sources.tables import INSTANT, SOURCE_TABLES

# Warn after one missed daily load and error after two, with a one-hour grace period.
WARN_AFTER_HOURS = 25
ERROR_AFTER_HOURS = 49


def compute_freshness(
    raw_tables: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return each table's age and status (pass, warn or error) at each check time.

    Landed tables are measured by their load timestamp. Extracts have none, so their latest change
    timestamp is used instead. A table with no timestamps gets the error status.
    """

    def select_timestamps(name: str, df: DataFrame) -> DataFrame:
        changed_at = parse_or_fail(SOURCE_TABLES[name].changed_at, INSTANT)
        return df.selectExpr(LOADED_AT if LOADED_AT in df.columns else changed_at).toDF(
            "stamp"
        )

    age = F.col("age_hours")
    status = (
        F.when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    timestamp_dfs = {
        name: select_timestamps(name, df) for name, df in raw_tables.items()
    }
    return (
        summarise_tables(timestamp_dfs, F.expr("max(stamp) AS newest_at"))
        .select(
            "table_name",
            F.explode(F.lit(list(check_times))).alias("checked_at"),
            "newest_at",
        )
        .withColumn("age_hours", hours_between("newest_at", "checked_at"))
        .withColumn("status", status)
    )
