"""Model registry: each model's dependencies, warehouse layer and selection tags."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.models import entries, managers, subscriptions, teams
from tallyboard.models.staging import build_staging_model
from tallyboard.models.user_history import merge_snapshot, user_snapshot
from tallyboard.operators.keys import hot_keys
from tallyboard.operators.series import build_time_spine
from tallyboard.session import run_concurrently
from tallyboard.sources.base import ParquetSource, Source
from tallyboard.sources.tables import ENTRIES, PRICING_TABLE, SOURCE_TABLES
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import PartitionSpec, Table
from tallyboard.storage.warehouse import (
    INTERMEDIATE,
    MARTS,
    SNAPSHOTS,
    STAGING,
    Warehouse,
)

# Date range filters prune other months' partitions and, within a month, skip most row groups and pages.
MONTHLY_PARTITION_SPEC = PartitionSpec(
    "trunc(entry_date, 'month')", sort_by="entry_date"
)


@dataclass(frozen=True)
class Model:
    """Definition of a named table or view in the warehouse."""

    name: str
    layer: str
    tags: tuple[str, ...]
    parents: tuple[str, ...]
    derive: Callable[..., DataFrame]
    """Builds the model from its `Models`, followed by the parent DataFrames in order."""
    store: Callable[[Table, DataFrame], int] | None = None
    """Writes the DataFrame to the model's table. If None, the model is a view."""

    def answers_to(self, selector: str) -> bool:
        """Return whether `selector` matches this model's name, its layer or one of its tags."""
        return selector in (self.name, self.layer, *self.tags)


def _make_staging_model(table_name: str, *tags: str) -> Model:
    def derive(models: Models) -> DataFrame:
        return build_staging_model(
            models.source.read(table_name), SOURCE_TABLES[table_name], models.clock
        )

    return Model(f"stg_{table_name}", STAGING, tags, (), derive)


def _derive_from_parents(
    transform: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    return lambda models, *parent_dfs: transform(*parent_dfs)


def _derive_manager_health(
    models: Models, dimension: DataFrame, enriched: DataFrame
) -> DataFrame:
    today = models.clock.today
    if "int_entries_enriched" not in models.computed:
        # Duplicates affect only the recent entry count, so only recent entries are shuffled for deduplication.
        recent_entries = models.entries_dated(managers.get_recent_window_start(today))
        dimension = models.manager_profiles()
        enriched = entries.team_entries(recent_entries, models["stg_boards"])
    return managers.mart_manager_health(dimension, enriched, today)


def _derive_enriched_entries(
    models: Models, staged: DataFrame, boards: DataFrame
) -> DataFrame:
    return entries.int_entries_enriched(
        staged, boards, models.hot_boards, models.source.has_copies("entries")
    )


# Stages are in topological order: each depends only on earlier stages.
BUILD_STAGES: tuple[tuple[Model, ...], ...] = (
    (
        _make_staging_model("users", "users"),
        _make_staging_model("boards", "boards"),
        _make_staging_model("memberships", "boards"),
        _make_staging_model("entries", "entries"),
        _make_staging_model("announcements", "announcements"),
        _make_staging_model("announcement_reactions", "announcements"),
        _make_staging_model("subscriptions", "subscriptions", "revenue"),
        _make_staging_model("usage_events", "usage"),
        _make_staging_model("support_requests", "support"),
        Model(
            PRICING_TABLE,
            STAGING,
            tags=("seed", "revenue"),
            parents=(),
            derive=lambda models: models.source.read(PRICING_TABLE),
            store=Table.replace,
        ),
        Model(
            "time_spine",
            STAGING,
            tags=("metrics",),
            parents=(),
            derive=lambda models: build_time_spine(models.spark),
            store=Table.replace,
        ),
    ),
    (
        Model(
            "scd_users",
            SNAPSHOTS,
            tags=(),
            parents=("stg_users",),
            derive=_derive_from_parents(user_snapshot),
            store=merge_snapshot,
        ),
        Model(
            "int_board_team_size",
            INTERMEDIATE,
            tags=("boards",),
            parents=("stg_boards", "stg_memberships"),
            derive=_derive_from_parents(teams.int_board_team_size),
        ),
        Model(
            "int_entries_enriched",
            INTERMEDIATE,
            tags=("entries",),
            parents=("stg_entries", "stg_boards"),
            derive=_derive_enriched_entries,
        ),
        Model(
            "int_subscriptions_current",
            INTERMEDIATE,
            tags=("subscriptions", "revenue"),
            parents=("stg_subscriptions", PRICING_TABLE),
            derive=_derive_from_parents(subscriptions.int_subscriptions_current),
        ),
        Model(
            "fct_subscriptions",
            MARTS,
            tags=("fct", "subscriptions", "revenue"),
            parents=("stg_subscriptions", PRICING_TABLE),
            derive=_derive_from_parents(subscriptions.fct_subscriptions),
            store=Table.replace,
        ),
    ),
    (
        Model(
            "dim_managers",
            MARTS,
            tags=("dim", "users"),
            parents=(
                "stg_users",
                "int_board_team_size",
                "int_entries_enriched",
                "int_subscriptions_current",
            ),
            derive=_derive_from_parents(managers.dim_managers),
            store=Table.replace,
        ),
        Model(
            "dim_teams",
            MARTS,
            tags=("dim", "boards"),
            parents=("stg_boards", "int_board_team_size", "int_subscriptions_current"),
            derive=_derive_from_parents(teams.dim_teams),
            store=Table.replace,
        ),
        Model(
            "fct_entries",
            MARTS,
            tags=("fct", "entries"),
            parents=("int_entries_enriched",),
            derive=_derive_from_parents(entries.fct_entries),
            store=partial(Table.replace, layout=MONTHLY_PARTITION_SPEC),
        ),
    ),
    (
        Model(
            "mart_manager_health",
            MARTS,
            tags=("mart", "health"),
            parents=("dim_managers", "int_entries_enriched"),
            derive=_derive_manager_health,
            store=Table.replace,
        ),
    ),
)

MODELS = {model.name: model for stage in BUILD_STAGES for model in stage}


def select_models(selectors: Iterable[str]) -> set[str]:
    """Return the names of the models matching any of the given names, layers or tags."""
    selected = set()
    for selector in selectors:
        matches = {name for name, model in MODELS.items() if model.answers_to(selector)}
        if not matches:
            raise ValueError(f"no model has the name, layer or tag {selector!r}")
        selected |= matches
    return selected


class Models:
    """Resolves model names to lazy DataFrames over one source, deriving each on first access.

    A DataFrame passed in `computed` or set by item assignment is used instead of deriving that model.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        clock: Clock = DEFAULT_CLOCK,
        computed: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.clock = clock
        self.computed = dict(computed or {})
        self._frames = dict(self.computed)
        self._hot_boards: DataFrame | None = None

    @classmethod
    def over(
        cls, spark: SparkSession, inputs: ModelInputs, clock: Clock = DEFAULT_CLOCK
    ) -> Models:
        """Create a resolver for one saved query from an extract directory or an existing resolver."""
        if isinstance(inputs, Models):
            return cls(spark, inputs.source, clock, inputs.computed)
        return cls(spark, ParquetSource(spark, inputs), clock)

    def __getitem__(self, name: str) -> DataFrame:
        return self.several(name)[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = self.computed[name] = df

    def raw_tables(
        self, names: Iterable[str] = tuple(SOURCE_TABLES)
    ) -> dict[str, DataFrame]:
        """Return the untransformed source tables, keyed by name."""
        return run_concurrently(self.spark, self.source.read, names)

    def several(self, *names: str) -> dict[str, DataFrame]:
        """Return models keyed by name. Source tables are opened concurrently, as each triggers a Spark job."""
        required = set(names)
        for model in reversed(MODELS.values()):
            if model.name in required and model.name not in self._frames:
                required.update(model.parents)
        for stage in BUILD_STAGES:
            pending = [
                m.name
                for m in stage
                if m.name in required and m.name not in self._frames
            ]
            self._frames.update(run_concurrently(self.spark, self._derive, pending))
        return {name: self._frames[name] for name in names}

    def entries_dated(self, start: date, end: date = date.max) -> DataFrame:
        """Return staged entries in an inclusive date range. Raw dates sort as strings, allowing predicate pushdown."""
        raw_df = self.source.read("entries").where(
            f"entryDate >= '{start}' AND entryDate <= '{end}'"
        )
        return build_staging_model(raw_df, ENTRIES, self.clock)

    def hot_boards(self) -> DataFrame:
        """Return the bounded list of boards with too many entries for one task, cached across all models."""
        if self._hot_boards is None:
            hot_keys_df = hot_keys(
                self.source.read("entries").selectExpr("boardId AS board_id"),
                "board_id",
            )
            self._hot_boards = create_literal_df(
                self.spark,
                (row.asDict() for row in hot_keys_df.collect()),
                hot_keys_df.schema,
            )
        return self._hot_boards

    def keep_shared(self, names: Collection[str], scratch: ScratchSpace) -> None:
        """Materialize each uncomputed, non-staging model in `names` that is a parent of another model in `names`."""
        parents = {
            parent for name in names for parent in MODELS[name].parents
        }.intersection(names)
        for stage in BUILD_STAGES[1:]:
            pending = self.several(
                *(
                    m.name
                    for m in stage
                    if m.name in parents and m.name not in self.computed
                )
            )
            for name, df in run_concurrently(
                self.spark, lambda name: scratch.keep(self[name]), pending
            ).items():
                self[name] = df

    def manager_profiles(self) -> DataFrame:
        """Return `dim_managers` without `entry_count`.

        Duplicate entries affect no other column, so this skips deduplication, the only shuffle of the entries.
        """
        if "dim_managers" in self.computed:
            return self["dim_managers"].drop("entry_count")
        input_names = (
            "stg_users",
            "int_board_team_size",
            "stg_entries",
            "stg_boards",
            "int_subscriptions_current",
        )
        users, team_sizes, staged_entries, boards, current_subscriptions = self.several(
            *input_names
        ).values()
        entries_with_duplicates = entries.add_manager_columns(
            staged_entries, boards, self.hot_boards, has_copies=True
        )
        return managers.dim_managers(
            users, team_sizes, entries_with_duplicates, current_subscriptions
        ).drop("entry_count")

    def store(self, name: str, warehouse: Warehouse) -> DataFrame:
        """Write a model to its table and serve subsequent reads from that table."""
        model = MODELS[name]
        table = warehouse.table(model.layer, name)
        model.store(table, self[name])
        self[name] = table.read()
        return self[name]

    def _derive(self, name: str) -> DataFrame:
        model = MODELS[name]
        return model.derive(self, *(self._frames[parent] for parent in model.parents))


# Input to a saved query: a directory of Parquet extracts, or a resolver for a warehouse's models.
ModelInputs = str | Models


def read_models(
    spark: SparkSession, inputs: ModelInputs, *names: str
) -> list[DataFrame]:
    """Return the named models in the requested order."""
    return list(Models.over(spark, inputs).several(*names).values())
