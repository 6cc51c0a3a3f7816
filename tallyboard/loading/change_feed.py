"""Combine the daily extracts of all tables into one change feed and merge it into the stored records.

Each feed row is either a record's full new state or a deletion. The latest extract takes precedence, and
within an extract a deletion does. A ledger tracks which extract last changed each record, so late or
replayed extracts are safe to apply. The affected keys that the marts depend on are written to the
`touched` table before any record changes, so the next run can recover from a failure at any point.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.clock import Clock
from tallyboard.loading.incremental import quarantine_malformed
from tallyboard.models.staging import LOADED_AT, malformed
from tallyboard.operators.keys import (
    take_first_per_key,
    limit_broadcast_size,
    union_by_name,
)
from tallyboard.operators.sifting import deduplicate_wide_rows
from tallyboard.session import run_concurrently
from tallyboard.sources.base import Source
from tallyboard.sources.changes import CHANGE_TABLES, DELETIONS_TABLE
from tallyboard.sources.tables import ENTRIES, SOURCE_TABLES
from tallyboard.storage.merging import sync_table
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, RAW, Warehouse

RECORD_KEY = ["table_name", "id"]
LEDGER_SCHEMA = "table_name string, id string, extract_date date, deleted_at string"
AFFECTED_RECORDS_SCHEMA = (
    "table_name string, id string, board_id string, user_id string"
)

# SQL expressions for the board and user keys that link each table's records to the marts.
BOARD_AND_USER_KEYS = {
    "users": ("NULL", "id"),
    "boards": ("id", "managerId"),
    "memberships": ("boardId", "userId"),
    "entries": ("boardId", "employeeId"),
    "subscriptions": ("NULL", "user_id"),
}


def build_change_feed(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the change tables and deletions, keyed by name, into one batch or streaming DataFrame."""
    source_names = {
        change_table: table for table, change_table in CHANGE_TABLES.items()
    }

    def to_feed_rows(name: str, df: DataFrame) -> DataFrame:
        if name == DELETIONS_TABLE:
            return df.select(*RECORD_KEY, "extract_date", "deleted_at")
        table_name_expr = f"'{source_names[name]}' AS table_name"
        columns = SOURCE_TABLES[source_names[name]].columns
        return df.selectExpr(
            table_name_expr, *columns, "extract_date", "string(NULL) AS deleted_at"
        )

    feed = union_by_name(to_feed_rows(name, df) for name, df in extracts.items())
    missing = {
        column for table in CHANGE_TABLES for column in SOURCE_TABLES[table].columns
    } - set(feed.columns)
    return feed.selectExpr(
        "*", *(f"string(NULL) AS {column}" for column in sorted(missing))
    )


def read_feed(
    source: Source, names: Iterable[str] = (*CHANGE_TABLES.values(), DELETIONS_TABLE)
) -> DataFrame:
    """Read the named change tables from a source as one change feed."""
    return build_change_feed({name: source.read(name) for name in names})


def get_table_changes(feed: DataFrame, table: str) -> DataFrame:
    """Return a table's inserts and updates from the feed, with the columns of its change table."""
    upserts_df = feed.where(f"table_name = '{table}' AND deleted_at IS NULL")
    return upserts_df.select(*SOURCE_TABLES[table].columns, "extract_date")


def _precedence() -> Column:
    return F.struct("extract_date", F.isnotnull("deleted_at").alias("is_deletion"))


def _get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each record, ignoring malformed entry changes."""
    valid_df = feed.where((F.col("table_name") != ENTRIES.name) | ~malformed(ENTRIES))
    return take_first_per_key(valid_df, RECORD_KEY, [_precedence().desc()])


def compute_final_records(
    full_extract: DataFrame, feed: DataFrame, table: str
) -> DataFrame:
    """Apply the whole feed to a table's full extract and return the result without persisting it."""
    latest_df = _get_latest_changes(feed.where(f"table_name = '{table}'"))
    unchanged = deduplicate_wide_rows(full_extract, "id", leaving_out=latest_df)
    return unchanged.select(*SOURCE_TABLES[table].columns).union(
        get_table_changes(latest_df, table).drop("extract_date")
    )


@dataclass(frozen=True)
class Records(Source):
    """The current records in one warehouse layer. Tables not yet stored there are read from `origin`."""

    warehouse: Warehouse
    origin: Source
    layer: str = RAW

    def read(self, table: str) -> DataFrame:
        stored = self.table(table)
        return stored.read() if stored.exists() else self.origin.read(table)

    def has_copies(self, table: str) -> bool:
        return self.table(table).version().unique_by != ["id"]

    def table(self, name: str) -> Table:
        return self.warehouse.table(self.layer, name)

    @property
    def ledger(self) -> Table:
        """The extract that last changed or deleted each record. Records that never changed are not listed."""
        return self.warehouse.table(AUDIT, f"{self.layer}_ledger").create(LEDGER_SCHEMA)

    @property
    def touched(self) -> Table:
        """The old and new board and user keys of each changed record that the marts have not processed yet."""
        return self.warehouse.table(AUDIT, f"{self.layer}_touched").create(
            AFFECTED_RECORDS_SCHEMA
        )

    def store(self, names: Iterable[str]) -> None:
        """Copy any of the named tables that are not yet stored from the origin, deduplicated by id."""

        def copy_table(name: str) -> None:
            self.table(name).replace(
                deduplicate_wide_rows(self.origin.read(name), "id"), unique_by=["id"]
            )

        run_concurrently(
            self.warehouse.spark,
            copy_table,
            [name for name in names if not self.table(name).exists()],
        )

    def merge(self, feed: DataFrame, clock: Clock) -> None:
        """Apply feed rows that are newer than each record's ledger entry, and quarantine malformed rows."""
        spark = self.warehouse.spark
        quarantine_malformed(self.warehouse, get_table_changes(feed, ENTRIES.name))
        with limit_broadcast_size(spark), ScratchSpace(spark) as scratch:
            ledger_df = self.ledger.read_matching(feed.select(*RECORD_KEY)).select(
                *RECORD_KEY, _precedence().alias("_seen")
            )
            is_newer = F.isnull("_seen") | (_precedence() > F.col("_seen"))
            newer_df = (
                _get_latest_changes(feed)
                .join(ledger_df, RECORD_KEY, "left")
                .where(is_newer)
            )
            count_exprs = {
                name: F.count_if(F.col("table_name") == name) for name in CHANGE_TABLES
            }
            pending = scratch.write(newer_df.drop("_seen"), **count_exprs)
            changed_tables = [name for name in CHANGE_TABLES if pending.measures[name]]
            if not changed_tables:
                return
            self.store(changed_tables)
            affected_keys = run_concurrently(
                spark, lambda name: self._ties(pending.rows, name), changed_tables
            )
            self.touched.append(union_by_name(affected_keys.values()).distinct())
            run_concurrently(
                spark,
                lambda name: self._apply(pending.rows, name, clock),
                changed_tables,
            )
            self.ledger.upsert(
                pending.rows.select(*RECORD_KEY, "extract_date", "deleted_at"),
                RECORD_KEY,
            )

    def _ties(self, changes: DataFrame, name: str) -> DataFrame:
        board_key, user_key = BOARD_AND_USER_KEYS[name]
        key_exprs = [
            f"'{name}' AS table_name",
            "id",
            f"string({board_key}) AS board_id",
            f"{user_key} AS user_id",
        ]
        existing_df = self.table(name).read_matching(_select_record_ids(changes, name))
        return existing_df.selectExpr(*key_exprs).union(
            get_table_changes(changes, name).selectExpr(*key_exprs)
        )

    def _apply(self, changes: DataFrame, name: str, clock: Clock) -> None:
        """Apply a table's changes. Non-source columns become null in changed rows, except the load timestamp."""
        table = self.table(name)
        extra_columns = {
            column: dtype
            for column, dtype in table.read().dtypes
            if column not in SOURCE_TABLES[name].columns
        }
        defaults = {LOADED_AT: clock.now}
        fill_exprs = {
            column: F.lit(defaults.get(column)).cast(dtype)
            for column, dtype in extra_columns.items()
        }
        upserts_df = (
            get_table_changes(changes, name)
            .drop("extract_date")
            .withColumns(fill_exprs)
        )
        sync_table(
            table,
            upserts_df,
            "id",
            _select_record_ids(changes, name),
            ignoring=list(extra_columns),
        )


def _select_record_ids(feed: DataFrame, table: str) -> DataFrame:
    return feed.where(f"table_name = '{table}'").select("id")
