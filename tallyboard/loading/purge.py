"""Cascading deletion of accounts and their dependent records from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.models.managers import IS_MANAGER
from tallyboard.operators.keys import (
    INPUT_PARTITION_ID_SQL,
    broadcast_or_salted_join,
    semi_join_skewed,
)
from tallyboard.operators.summaries import summarise_tables
from tallyboard.session import run_concurrently
from tallyboard.sources.landed import LandedSource
from tallyboard.sources.tables import SOURCE_TABLES
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.retention import record_replaced_folders
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, RAW, Warehouse

# LIKE pattern matching the email addresses of demo accounts.
DEMO_EMAIL_PATTERN = "seed.%@example.com"

# Maps each table to its join key and the parent table whose deleted ids that key is matched against.
# Child rows are deleted before the parent rows that identify them, so an interrupted purge can be rerun.
PURGE_STEPS = (
    {
        "entries": ("boardId", "boards"),
        "memberships": ("boardId", "boards"),
        "announcements": ("boardId", "boards"),
        "subscriptions": ("user_id", "users"),
        "support_requests": ("userId", "users"),
        "usage_events": ("user_id", "users"),
    },
    {"boards": ("id", "boards")},
    {"users": ("id", "users")},
)
PURGE_RULES = {name: rule for step in PURGE_STEPS for name, rule in step.items()}


def find_matching_accounts(users: DataFrame, email_pattern: str) -> DataFrame:
    """Return the users whose email matches a LIKE pattern. Matching is case- and whitespace-sensitive."""
    return users.where(F.col("email").like(email_pattern))


def filter_boards_by_manager(boards: DataFrame, users: DataFrame) -> DataFrame:
    """Return the raw boards owned by a manager in the raw `users`."""
    manager_ids = users.where(IS_MANAGER).selectExpr("id AS managerId")
    return semi_join_skewed(boards, manager_ids.distinct(), spread_by=["id"])


def purge_accounts(
    warehouse: Warehouse, email_pattern: str = DEMO_EMAIL_PATTERN
) -> Table:
    """Delete the matching users along with their own records and boards, and store a report.

    Their content on other managers' boards is retained, as are reactions. Tables with no rows to
    delete are not rewritten. Older folders still contain the deleted rows; see `get_replaced_data_table`.
    """
    spark = warehouse.spark
    landed = LandedSource(warehouse)
    raw_dfs = run_concurrently(spark, landed.read, SOURCE_TABLES)
    accounts_df = find_matching_accounts(raw_dfs["users"], email_pattern)
    parent_dfs = {
        "users": accounts_df,
        "boards": filter_boards_by_manager(raw_dfs["boards"], accounts_df),
    }

    with ScratchSpace(spark) as scratch:
        purge_ids = run_concurrently(
            spark,
            lambda name: scratch.keep(parent_dfs[name].select("id").distinct()),
            parent_dfs,
        )

        def join_purge_ids(name: str, how: str) -> DataFrame:
            join_key, parent = PURGE_RULES[name]
            ids_df = purge_ids[parent].toDF(join_key)
            return broadcast_or_salted_join(
                raw_dfs[name],
                ids_df,
                join_key,
                spread_by=["id", INPUT_PARTITION_ID_SQL],
                how=how,
            )

        deleted_dfs = {
            name: join_purge_ids(name, "left_semi").select("id") for name in PURGE_RULES
        }
        summary_df = summarise_tables(deleted_dfs, F.expr("count(DISTINCT id) AS ids"))
        deleted_counts = {row.table_name: row.ids for row in summary_df.collect()}
        report_rows = [
            {
                "table_name": name,
                "rows_before": warehouse.table(RAW, name).row_count(),
                "ids_deleted": deleted_counts.get(name, 0),
            }
            for name in SOURCE_TABLES
        ]
        for step in PURGE_STEPS:
            affected_tables = [name for name in step if deleted_counts[name]]
            run_concurrently(
                spark,
                lambda name: warehouse.table(RAW, name).replace(
                    join_purge_ids(name, "anti")
                ),
                affected_tables,
            )

    remaining_counts_df = summarise_tables(
        run_concurrently(spark, landed.read, SOURCE_TABLES)
    )
    report_table = warehouse.table(AUDIT, "last_purge")
    report_table.replace(
        create_literal_df(
            spark,
            report_rows,
            "table_name string, rows_before bigint, ids_deleted bigint",
        )
        .join(remaining_counts_df, "table_name")
        .selectExpr(
            "table_name", "rows_before", "row_count AS rows_after", "ids_deleted"
        )
    )
    warehouse.discard_replaced()
    record_replaced_folders(warehouse)
    return report_table
