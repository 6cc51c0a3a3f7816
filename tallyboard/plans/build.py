"""Publish models to a warehouse and run their data quality assertions."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from tallyboard.clock import Clock
from tallyboard.models.registry import MODELS, BUILD_STAGES, Models, select_models
from tallyboard.models.views import build_view_sql
from tallyboard.quality.assertions import (
    Assertion,
    evaluate_assertions,
    get_referenced_models,
    row_count,
)
from tallyboard.quality.suite import ASSERTION_SUITE
from tallyboard.session import run_concurrently
from tallyboard.sources.base import Source
from tallyboard.sources.landed import LandedSource
from tallyboard.storage.catalog import create_or_replace_view, qualified_name
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import AUDIT, INTERMEDIATE, RAW, Warehouse

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = """
    run_no int, layer string, model string, status string,
    row_count bigint, failed_checks bigint, run_passed boolean"""
RESULT_SCHEMA = """
    model string, column_name string, check_name string, failures bigint, passed boolean, run_no int"""


@dataclass(frozen=True)
class ModelOutcome:
    """The build result for one model. `status` is passed, failed or skipped."""

    model: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class BuildRun:
    """A completed build, identified by its `run_no` in the audit tables."""

    run_no: int
    outcomes: dict[str, ModelOutcome]

    @property
    def passed(self) -> bool:
        return all(outcome.status == "passed" for outcome in self.outcomes.values())


def get_model_runs_table(warehouse: Warehouse) -> Table:
    """Return the audit table with one row per build and model, including the build's overall status."""
    return warehouse.table(AUDIT, "model_runs")


def get_assertion_results_table(warehouse: Warehouse) -> Table:
    """Return the audit table with the latest result of each assertion."""
    return warehouse.table(AUDIT, "assertion_results")


def load_published_models(
    warehouse: Warehouse, source: Source, clock: Clock, rebuilt: Collection[str] = ()
) -> Models:
    """Return a resolver that reads stored tables, except those in `rebuilt`, and recomputes views from `source`."""
    resolver = Models(warehouse.spark, source, clock)
    for name, model in MODELS.items():
        if (
            model.store
            and name not in rebuilt
            and warehouse.table(model.layer, name).exists()
        ):
            resolver[name] = warehouse.table(model.layer, name).read()
    return resolver


def register_published_models(
    warehouse: Warehouse,
    source: Source,
    clock: Clock,
    select: Iterable[str] = tuple(MODELS),
) -> list[str]:
    """Register the published models as SQL views in this session and return the view names."""
    model_dfs = load_published_models(warehouse, source, clock).several(
        *sorted(select_models(select))
    )
    return [
        warehouse.publish_view(MODELS[name].layer, name, df)
        for name, df in model_dfs.items()
    ]


def build_models(
    warehouse: Warehouse,
    source: Source,
    clock: Clock,
    select: Iterable[str] | None = None,
    gated: bool = True,
    assertions: Sequence[Assertion] = ASSERTION_SUITE,
) -> BuildRun:
    """Publish and test all models, or those that `select` matches by name, layer or tag.

    In a `gated` build, a model that fails an assertion is still published for inspection, but its
    downstream models are skipped and keep their previous contents. Independent branches continue.
    In an ungated build, failures are only recorded. Unselected tables are read from storage. If the
    warehouse is in the catalog, the views are also published there, defined over its raw tables.
    """
    selected = set(MODELS) if select is None else select_models(select)
    resolver = load_published_models(warehouse, source, clock, rebuilt=selected)
    outcomes: dict[str, ModelOutcome] = {}
    results: list[dict] = []
    blocked: set[str] = set()
    catalog_names: dict[str, str] = {}

    def run_assertions(names: Sequence[str]) -> None:
        skipped = {
            name for name, outcome in outcomes.items() if outcome.status == "skipped"
        }
        applicable_assertions = [
            assertion
            for assertion in assertions
            if assertion.model in names and assertion.parent not in skipped
        ]
        new_outcomes, new_results = _test_models(resolver, names, applicable_assertions)
        outcomes.update(new_outcomes)
        results.extend(new_results)
        blocked.update(name for name in names if new_outcomes[name].status == "failed")

    with ScratchSpace(warehouse.spark) as scratch:
        for stage in BUILD_STAGES:
            blocked.update(
                model.name for model in stage if blocked.intersection(model.parents)
            )
            names = [model.name for model in stage if model.name in selected]
            outcomes.update(
                {
                    name: ModelOutcome(name, "skipped")
                    for name in names
                    if name in blocked
                }
            )
            runnable = [name for name in names if name not in blocked]
            run_concurrently(
                warehouse.spark,
                lambda name: _publish(warehouse, resolver, name, selected, scratch),
                runnable,
            )
            if warehouse.in_catalog:
                _publish_in_catalog(warehouse, runnable, clock, catalog_names)
            if gated:
                run_assertions(runnable)
        if not gated:
            run_assertions([name for name in MODELS if name in selected])

    run = _record_build_run(
        warehouse,
        {name: outcomes[name] for name in MODELS if name in selected},
        results,
    )
    warehouse.compact()
    log.info(
        "build %d: models by status %s",
        run.run_no,
        dict(Counter(outcome.status for outcome in outcomes.values())),
    )
    return run


def _publish(
    warehouse: Warehouse,
    resolver: Models,
    name: str,
    selected: set[str],
    scratch: ScratchSpace,
) -> None:
    model = MODELS[name]
    warehouse.publish_view(
        model.layer,
        name,
        resolver.store(name, warehouse) if model.store else resolver[name],
    )
    num_children = sum(
        name in MODELS[selected_name].parents for selected_name in selected
    )
    if model.layer == INTERMEDIATE and num_children > 1:
        resolver[name] = scratch.keep(resolver[name])


def _publish_in_catalog(
    warehouse: Warehouse,
    names: Sequence[str],
    clock: Clock,
    catalog_names: dict[str, str],
) -> None:
    """Register the named models in the catalog, dependencies first. `catalog_names` tracks those already registered."""

    def ensure_registered(name: str) -> str:
        if name not in catalog_names:
            model = MODELS.get(name)
            if model and not model.store:
                schema = warehouse.schema(model.layer)
                create_or_replace_view(
                    warehouse.spark,
                    schema,
                    name,
                    build_view_sql(name, ensure_registered, clock),
                )
                catalog_names[name] = qualified_name(schema, name)
            elif model:
                catalog_names[name] = warehouse.register(model.layer, name)
            else:
                catalog_names[name] = (
                    LandedSource(warehouse).holder_of(name).register(RAW, name)
                )
        return catalog_names[name]

    for name in names:
        ensure_registered(name)


def _test_models(
    resolver: Models, names: Sequence[str], assertions: Sequence[Assertion]
) -> tuple[dict[str, ModelOutcome], list[dict]]:
    """Count rows and evaluate assertions for the named models in one job, collecting one row per assertion."""
    if not names:
        return {}, []
    checks = [*assertions, *map(row_count, names)]
    rows = evaluate_assertions(
        resolver.several(*get_referenced_models(checks)), checks
    ).collect()
    row_counts = {
        row.model: row.failures for row in rows if row.check_name == "row_count"
    }
    results = [row.asDict() for row in rows if row.check_name != "row_count"]

    def build_outcome(name: str) -> ModelOutcome:
        failed_checks = sum(
            result["model"] == name and not result["passed"] for result in results
        )
        return ModelOutcome(
            name,
            "failed" if failed_checks else "passed",
            row_counts[name],
            failed_checks,
        )

    return {name: build_outcome(name) for name in names}, results


def _record_build_run(
    warehouse: Warehouse, outcomes: dict[str, ModelOutcome], results: list[dict]
) -> BuildRun:
    runs_table = get_model_runs_table(warehouse)
    run = BuildRun(runs_table.notes().get("run_no", 0) + 1, outcomes)
    run_metadata = {"run_no": run.run_no}
    results_df = create_literal_df(
        warehouse.spark, (result | run_metadata for result in results), RESULT_SCHEMA
    )
    get_assertion_results_table(warehouse).upsert(
        results_df, ["model", "column_name", "check_name"]
    )
    outcome_rows = (
        asdict(outcome)
        | run_metadata
        | {"layer": MODELS[name].layer, "run_passed": run.passed}
        for name, outcome in outcomes.items()
    )
    runs_table.append(
        create_literal_df(warehouse.spark, outcome_rows, OUTCOME_SCHEMA), run_metadata
    )
    return run
