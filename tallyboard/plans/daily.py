"""Daily pipeline, from source ingestion to the published marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.clock import Clock
from tallyboard.functions.numbers import MONEY
from tallyboard.loading.ingest import ingest, get_load_audit_table
from tallyboard.loading.landing import refresh
from tallyboard.operators.summaries import summarise_tables
from tallyboard.plans.build import build_models, get_model_runs_table
from tallyboard.sources.base import Source
from tallyboard.sources.landed import LandedSource
from tallyboard.sources.tables import PRICING_TABLE
from tallyboard.storage.retention import record_replaced_folders
from tallyboard.storage.warehouse import MARTS, RAW, SEEDS, Warehouse

# The expression summed as each mart's control total, for quick reconciliation between runs.
CONTROL_TOTALS = {
    "dim_managers": "entry_count",
    "dim_teams": "team_size",
    "fct_entries": "int(is_first_entry)",
    "fct_subscriptions": "mrr_amount",
    "mart_manager_health": "entries_30d",
}


def run_daily(
    warehouse: Warehouse,
    source: Source,
    clock: Clock,
    prices_df: DataFrame | None = None,
    resume: bool = False,
) -> DataFrame:
    """Ingest the source tables, rebuild all models and evaluate all assertions.

    Returns one row per published relation. A load error aborts the run before any model is built;
    a failed assertion is reported but does not stop the run. Rerunning does not duplicate data. If
    `prices_df` is omitted, the most recently loaded price list is used.
    """
    load_run_no = ingest(warehouse, source, clock, resume)
    if prices_df is not None:
        refresh(warehouse.table(SEEDS, PRICING_TABLE), prices_df)
    build_run_no = build_models(
        warehouse, LandedSource(warehouse), clock, gated=False
    ).run_no
    warehouse.discard_replaced()
    record_replaced_folders(warehouse)

    load_audit_df = (
        get_load_audit_table(warehouse).read().where(f"run_no = {load_run_no}")
    )
    model_runs_df = (
        get_model_runs_table(warehouse).read().where(f"run_no = {build_run_no}")
    )
    relations_df = model_runs_df.select(
        "layer", "model", "row_count", "failed_checks"
    ).unionByName(
        load_audit_df.selectExpr(
            f"'{RAW}' AS layer",
            "table_name AS model",
            "live_rows AS row_count",
            "0L AS failed_checks",
        )
    )
    totals_df = compute_control_totals(
        {name: warehouse.table(MARTS, name).read() for name in CONTROL_TOTALS}
    )
    return relations_df.join(
        totals_df.selectExpr("table_name AS model", "control_total"), "model", "left"
    ).selectExpr(
        "layer", "model AS relation_name", "row_count", "failed_checks", "control_total"
    )


def compute_control_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each relation's `table_name`, `row_count` and, for marts, `control_total`."""
    amount_dfs = {
        name: df.selectExpr(
            f"cast({CONTROL_TOTALS.get(name, 'NULL')} AS {MONEY}) AS amount"
        )
        for name, df in relations.items()
    }
    return summarise_tables(
        amount_dfs, F.expr(f"cast(sum(amount) AS {MONEY}) AS control_total")
    )
