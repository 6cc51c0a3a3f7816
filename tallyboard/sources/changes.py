"""Change tables, which hold each day's inserted and updated rows in full, tagged with an `extract_date`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.keys import take_first_per_key

# Maps each table covered by the daily extracts to its change table.
CHANGE_TABLES = {
    "users": "user_changes",
    "boards": "board_changes",
    "memberships": "membership_changes",
    "entries": "entry_changes",
    "subscriptions": "subscription_changes",
}

# Tombstones for records that an extract found deleted from any of those tables.
DELETIONS_TABLE = "deletions"
DELETIONS_SCHEMA = "id string, table_name string, deleted_at string, extract_date date"


def split_daily_extracts(changes_df: DataFrame) -> dict[date, DataFrame]:
    """Split the changes by extract date, oldest first. Only the dates are collected to the driver."""
    extract_dates = sorted(
        row.extract_date
        for row in changes_df.select("extract_date").distinct().collect()
    )
    return {
        extract_date: changes_df.where(F.col("extract_date") == extract_date)
        for extract_date in extract_dates
    }


def get_latest_changes(changes_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest row per key by extract date. Undated rows come from the full extract and rank oldest."""
    return take_first_per_key(
        changes_df, [key], [F.desc_nulls_last("extract_date")]
    ).drop("extract_date")
