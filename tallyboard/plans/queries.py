"""End-to-end pipeline runs over a directory of Parquet extracts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.loading.change_feed import Records, compute_final_records, read_feed
from tallyboard.loading.ingest import ingest
from tallyboard.models.entries import IS_PUBLISHED
from tallyboard.models.registry import MONTHLY_PARTITION_SPEC, MODELS, Models
from tallyboard.models.staging import malformed
from tallyboard.operators.keys import union_by_name
from tallyboard.operators.summaries import summarise_tables
from tallyboard.plans.build import build_models
from tallyboard.plans.catch_up import catch_up, get_catch_up_audit_table
from tallyboard.plans.daily import run_daily
from tallyboard.plans.mart_updates import (
    HEALTH_MART_NAME,
    build_missing_marts,
    update_marts,
)
from tallyboard.quality.suite import get_assertions_by_check
from tallyboard.session import run_concurrently
from tallyboard.sources.base import DataFrameSource, ParquetSource
from tallyboard.sources.changes import CHANGE_TABLES, get_latest_changes
from tallyboard.sources.landed import LandedSource
from tallyboard.sources.tables import ENTRIES, PRICING_TABLE
from tallyboard.storage.catalog import get_relation_type, qualified_name
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.retention import vacuum_expired_data, build_version_report
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.warehouse import MARTS, PRODUCTION, RAW, SEEDS, Warehouse

# Dates on which the saved queries below apply the week's extracts.
RUN_DATES = (date(2024, 7, 3), date(2024, 7, 7))


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    destination: str | None = None,
    target: str = PRODUCTION,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the daily pipeline into `destination`, or into a new warehouse in the cluster's shared directory."""
    warehouse = (
        Warehouse(spark, destination, target)
        if destination
        else Warehouse.scratch(spark, target)
    )
    source = ParquetSource(spark, source_dir)
    return run_daily(warehouse, source, clock, source.read(PRICING_TABLE))


def daily_catch_up(
    spark: SparkSession,
    source_dir: str,
    through: date = RUN_DATES[-1],
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Backfill each day after the full extract and report changes to the raw tables, marts and user history."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    catch_up(
        Records(warehouse, source),
        read_feed(source),
        through,
        since=clock.today + timedelta(days=1),
    )
    return get_catch_up_audit_table(warehouse).read()


def _run_incremental_updates(
    warehouse: Warehouse,
    source_dir: str,
    marts: Sequence[str],
    tables: Sequence[str],
    run_dates: Sequence[date],
) -> Iterator[date]:
    """Build the marts, then apply the tables' changes through each run date, yielding the date after each update."""
    source = ParquetSource(warehouse.spark, source_dir)
    records = Records(warehouse, source)
    pending_df = read_feed(source, [CHANGE_TABLES[name] for name in tables])
    build_missing_marts(records, DEFAULT_CLOCK, marts)
    for run_date in run_dates:
        is_due = F.col("extract_date") <= run_date
        records.merge(pending_df.where(is_due), Clock.on(run_date))
        update_marts(records, Clock.on(run_date))
        pending_df = pending_df.where(~is_due)
        yield run_date
    warehouse.compact()


def incremental_fct_entries(
    spark: SparkSession,
    source_dir: str,
    run_dates: Sequence[date] = (RUN_DATES[0], date.max),
) -> DataFrame:
    """Return `fct_entries` after a full build and an incremental update with the extracts through each run date."""
    warehouse = Warehouse.scratch(spark)
    list(
        _run_incremental_updates(
            warehouse, source_dir, ["fct_entries"], ["entries"], run_dates
        )
    )
    return warehouse.table(MARTS, "fct_entries").read()


def incremental_dim_managers(
    spark: SparkSession, source_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return a snapshot of both manager marts after each incremental update from the five change tables."""
    warehouse = Warehouse.scratch(spark)
    marts = ["dim_managers", HEALTH_MART_NAME]

    def snapshot_marts(run_date: date) -> DataFrame:
        managers_df, health_df = (warehouse.table(MARTS, name).read() for name in marts)
        joined_df = managers_df.join(
            health_df.drop("last_entry_at", "team_size", "current_plan"),
            "manager_id",
            "full",
        )
        return ScratchSpace(spark).keep(
            joined_df.select(F.lit(run_date).alias("run_date"), "*")
        )

    return union_by_name(
        map(
            snapshot_marts,
            _run_incremental_updates(
                warehouse, source_dir, marts, list(CHANGE_TABLES), run_dates
            ),
        )
    )


def retention_sweep(
    spark: SparkSession,
    source_dir: str,
    days: int = 4,
    grace_periods: Sequence[timedelta] = (timedelta(hours=48), timedelta(0)),
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Refresh three tables daily, then vacuum once per grace period the next day, reporting versions each time."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse.scratch(spark, reader_grace=timedelta.max)
    raw_tables = {name: warehouse.table(RAW, name) for name in ("users", "entries")}
    fact_table = warehouse.table(MARTS, "fct_entries")
    feed_df = read_feed(source, [CHANGE_TABLES[name] for name in raw_tables])
    for run_clock in (Clock(clock.now + timedelta(offset)) for offset in range(days)):
        changes_df = feed_df.where(F.col("extract_date") <= run_clock.today)
        for name, table in raw_tables.items():
            table.replace(
                compute_final_records(source.read(name), changes_df, name),
                at=run_clock.now,
                unique_by=["id"],
            )
        fact_table.replace(
            Models(spark, Records(warehouse, source), run_clock)["fct_entries"],
            layout=MONTHLY_PARTITION_SPEC,
            at=run_clock.now,
        )

    vacuum_clock = Clock(clock.now + timedelta(days))
    report_dfs = []
    for sweep_no, grace_period in enumerate(grace_periods, 1):
        vacuum_expired_data(warehouse, vacuum_clock, grace_period)
        report_df = build_version_report(
            {**raw_tables, "fct_entries": fact_table}, vacuum_clock, grace_period
        )
        report_dfs.append(
            ScratchSpace(spark).keep(
                report_df.select(F.lit(sweep_no).alias("sweep_no"), "*")
            )
        )
    return union_by_name(report_dfs)
