"""Incremental mart updates that produce the same result as a full rebuild.

Each mart finds the keys affected by the changed records, recomputes only those rows with the
regular models, and writes the ones that differ. The inputs are scanned for a few columns and filtered
before any shuffle. Updates are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.clock import Clock
from tallyboard.loading.change_feed import Records
from tallyboard.models import entries, managers, subscriptions, teams
from tallyboard.models.registry import MODELS, BUILD_STAGES, Models
from tallyboard.operators.keys import (
    deduplicate_by_key,
    limit_broadcast_size,
    union_by_name,
)
from tallyboard.operators.sifting import prefilter_by_keys, semi_join_keys
from tallyboard.session import run_concurrently
from tallyboard.sources.tables import PRICING_TABLE
from tallyboard.storage.merging import sync_table
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import MARTS, Warehouse

MART_NAMES = tuple(name for name, model in MODELS.items() if model.layer == MARTS)
HEALTH_MART_NAME = "mart_manager_health"


def build_missing_marts(
    records: Records, clock: Clock, names: Collection[str] = MART_NAMES
) -> None:
    """Run a full build of each named mart that does not exist in the warehouse yet."""
    warehouse = records.warehouse
    models = Models(warehouse.spark, records, clock)
    with limit_broadcast_size(warehouse.spark):
        for stage in BUILD_STAGES:
            missing_marts = (
                m.name
                for m in stage
                if m.name in names and not warehouse.table(MARTS, m.name).exists()
            )
            run_concurrently(
                warehouse.spark,
                lambda name: models.store(name, warehouse),
                models.several(*missing_marts),
            )


def update_marts(records: Records, clock: Clock) -> dict[str, int]:
    """Apply the changed records to every existing mart and return the number of changed rows per mart."""
    warehouse, changed_counts = records.warehouse, {}
    with limit_broadcast_size(warehouse.spark), ScratchSpace(
        warehouse.spark
    ) as scratch:
        updater = _MartUpdater(
            warehouse,
            Models(warehouse.spark, records, clock),
            records.touched.read(),
            scratch,
        )
        existing_marts = [name for name in MART_NAMES if updater.mart(name).exists()]
        if records.touched.row_count():
            incremental_marts = [
                name for name in existing_marts if name != HEALTH_MART_NAME
            ]
            changed_counts = run_concurrently(
                warehouse.spark,
                lambda name: getattr(updater, name)(),
                incremental_marts,
            )
        if HEALTH_MART_NAME in existing_marts:
            changed_counts[HEALTH_MART_NAME] = updater.mart_manager_health()
    records.touched.clear()
    return changed_counts


@dataclass(frozen=True)
class _MartUpdater:
    """Updates the marts. Each update method is named after its mart and returns the changed row count."""

    warehouse: Warehouse
    models: Models
    touched: DataFrame
    scratch: ScratchSpace

    def mart(self, name: str) -> Table:
        return self.warehouse.table(MARTS, name)

    def fct_subscriptions(self) -> int:
        """Recompute each affected user's full history, since a change can alter the next record's transition."""
        history_df = self.scratch.keep(
            self._staged("subscriptions", self._ties("user_id", "subscriptions"))
        )
        recomputed_df = subscriptions.fct_subscriptions(
            history_df, self.models[PRICING_TABLE]
        )
        affected_keys = history_df.select("subscription_id").union(
            self._ties("id", "subscriptions")
        )
        return sync_table(
            self.mart("fct_subscriptions"),
            recomputed_df,
            "subscription_id",
            affected_keys,
        )

    def dim_teams(self) -> int:
        plan_changed_boards_df = self._staged(
            "boards", self._ties("user_id", "subscriptions").toDF("manager_id")
        )
        affected_keys = self._keys(
            self._ties("board_id", "boards", "memberships"),
            plan_changed_boards_df.select("board_id"),
        )
        boards_df = self.scratch.keep(self._staged("boards", affected_keys))
        recomputed_df = teams.dim_teams(
            boards_df,
            self._team_sizes(boards_df),
            self._plans(boards_df.select("manager_id")),
        )
        return sync_table(
            self.mart("dim_teams"), recomputed_df, "board_id", affected_keys
        )

    def dim_managers(self) -> int:
        """Recompute affected managers. Reassigning a board affects both, so its members and entries move too."""
        activity_manager_ids = self._staged(
            "boards", self._ties("board_id", "memberships", "entries")
        ).select("manager_id")
        affected_keys = self._keys(
            activity_manager_ids,
            self._ties("user_id", "users", "boards", "subscriptions"),
        )
        boards_df = self.scratch.keep(
            teams.get_board_managers(self._staged("boards", affected_keys))
        )
        recomputed_df = managers.dim_managers(
            self._staged("users", affected_keys.toDF("user_id")),
            self._team_sizes(boards_df),
            self._team_entries(
                self._nearby("entries", boards_df.select("board_id")), boards_df
            ),
            self._plans(affected_keys),
        )
        return sync_table(
            self.mart("dim_managers"), recomputed_df, "manager_id", affected_keys
        )

    def fct_entries(self) -> int:
        """Recompute changed entries, entries on reassigned boards, and their employees' old and new first entries."""
        fact_table = self.mart("fct_entries")
        boards_df = self.models["stg_boards"]
        hot_boards = self.models.hot_boards
        stored_df = semi_join_keys(fact_table.read(), self._ties("board_id", "boards"))
        stored_df = stored_df.withColumnRenamed("manager_id", "stored_manager")
        with_manager_df = teams.add_board_manager(
            stored_df, boards_df, "entry_id", hot=hot_boards
        )
        reassigned_df = with_manager_df.where("NOT stored_manager <=> manager_id")
        changed_df = self.touched.where("table_name = 'entries'").select(
            "id", "user_id"
        )
        affected_entries_df = self._keys(
            reassigned_df.select("entry_id", "employee_id"), changed_df
        )

        employee_ids = affected_entries_df.select("employee_id").distinct()
        first_entry_ids = self._keys(
            entries.get_first_entries(self._nearby("entries", employee_ids)).select(
                "entry_id"
            )
        )
        old_first_entries_df = semi_join_keys(
            fact_table.read().where("is_first_entry"), employee_ids
        )
        affected_keys = self._keys(
            first_entry_ids,
            affected_entries_df.select("entry_id"),
            old_first_entries_df.select("entry_id"),
        )
        flagged_df = entries.add_first_entry_flag(
            deduplicate_by_key(self._staged("entries", affected_keys), "entry_id"),
            first_entry_ids,
        )
        recomputed_df = entries.fct_entries(
            entries.add_manager_columns(flagged_df, boards_df, hot_boards)
        )
        return sync_table(fact_table, recomputed_df, "entry_id", affected_keys)

    def mart_manager_health(self) -> int:
        """Rescore all managers from the updated dimension and the last month's entries, as health depends on the date."""
        dim_table = self.mart("dim_managers")
        today = self.models.clock.today
        profiles_df = (
            dim_table.read() if dim_table.exists() else self.models.manager_profiles()
        )
        recent_entries_df = self.models.entries_dated(
            managers.get_recent_window_start(today)
        )
        team_entries_df = self._team_entries(
            recent_entries_df, self.models["stg_boards"]
        )
        return sync_table(
            self.mart(HEALTH_MART_NAME),
            managers.mart_manager_health(profiles_df, team_entries_df, today),
            "manager_id",
        )

    def _ties(self, column: str, *tables: str) -> DataFrame:
        return (
            self.touched.where(F.col("table_name").isin(*tables))
            .select(column)
            .distinct()
        )

    def _keys(self, first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        """Union by position under `first_df`'s column names, deduplicate, and materialize so the size is known."""
        return self.scratch.keep(
            union_by_name(
                df.toDF(*first_df.columns) for df in (first_df, *other_dfs)
            ).distinct()
        )

    def _staged(self, table: str, keys_df: DataFrame) -> DataFrame:
        return semi_join_keys(self.models[f"stg_{table}"], keys_df)

    def _nearby(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Approximate `_staged` without a shuffle. The next step must tolerate rows for a few extra keys."""
        return prefilter_by_keys(self.models[f"stg_{table}"], keys_df)

    def _team_entries(self, entries_df: DataFrame, boards_df: DataFrame) -> DataFrame:
        return entries.team_entries(
            entries_df,
            boards_df,
            self.models.hot_boards,
            self.models.source.has_copies("entries"),
        )

    def _team_sizes(self, boards_df: DataFrame) -> DataFrame:
        return teams.int_board_team_size(
            boards_df, self._nearby("memberships", boards_df.select("board_id"))
        )

    def _plans(self, manager_ids: DataFrame) -> DataFrame:
        subscriptions_df = self._nearby("subscriptions", manager_ids.toDF("user_id"))
        return subscriptions.int_subscriptions_current(
            subscriptions_df, self.models[PRICING_TABLE]
        )
