"""The command line. Each command is one job for a scheduler to call, and exits non-zero if it fails."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.clock import Clock
from tallyboard.functions.calendar import GRAINS
from tallyboard.loading.change_feed import Records, read_feed
from tallyboard.loading.ingest import ingest, get_load_audit_table
from tallyboard.loading.landing import load_price_list
from tallyboard.loading.purge import DEMO_EMAIL_PATTERN, purge_accounts
from tallyboard.loading.screening import screen
from tallyboard.metrics.definitions import METRICS
from tallyboard.metrics.request import (
    Request,
    RequestError,
    compute_metrics,
    read_required_marts,
)
from tallyboard.models.registry import Models
from tallyboard.plans.build import (
    register_published_models,
    build_models,
    get_model_runs_table,
    load_published_models,
)
from tallyboard.plans.catch_up import catch_up, get_catch_up_audit_table
from tallyboard.plans.daily import run_daily
from tallyboard.quality.assertions import evaluate_assertions, get_referenced_models
from tallyboard.quality.freshness import compute_freshness
from tallyboard.quality.suite import ASSERTION_SUITE
from tallyboard.reports import REPORTS
from tallyboard.session import build_session
from tallyboard.sources.base import ParquetSource, Source
from tallyboard.sources.changes import CHANGE_TABLES, DELETIONS_TABLE
from tallyboard.sources.jdbc import JdbcSource
from tallyboard.sources.json_export import JsonExportSource
from tallyboard.sources.landed import LandedSource
from tallyboard.sources.tables import PRICING_TABLE
from tallyboard.storage.retention import record_replaced_folders, vacuum_expired_data
from tallyboard.storage.warehouse import AUDIT, PRODUCTION, Warehouse
from tallyboard.streaming.jobs import STREAMS
from tallyboard.streaming.mirror import mirror_changes, read_change_feed_stream
from tallyboard.streaming.runner import (
    Schedule,
    read_parquet_stream,
    run_with_daily_restart,
)

MAX_DISPLAY_ROWS = 100

Command = Callable[[Warehouse, Clock, Namespace], bool]


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if args.jdbc_url:
        options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        return JdbcSource(spark, args.jdbc_url, options, args.slices)
    return (
        JsonExportSource(spark, args.json_export)
        if args.json_export
        else ParquetSource(spark, args.parquet)
    )


def _clock(args: Namespace) -> Clock:
    return Clock.on(args.run_date) if args.run_date else Clock.system()


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _refresh(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Land the source tables, rebuild every model and evaluate every assertion."""
    source = _create_source(warehouse.spark, args)
    if args.prices:
        load_price_list(warehouse, args.prices)
    prices = source.read(PRICING_TABLE) if args.parquet and not args.prices else None
    _write_or_show(run_daily(warehouse, source, clock, prices, args.resume), args)
    return True


def _ingest(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Refresh the raw tables only."""
    run_no = ingest(
        warehouse, _create_source(warehouse.spark, args), clock, args.resume
    )
    _write_or_show(
        get_load_audit_table(warehouse).read().where(f"run_no = {run_no}"), args
    )
    return True


def _changes(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Apply each day's changes and deletions through the run date to the raw tables, the marts and the history."""
    feed = read_feed(ParquetSource(warehouse.spark, args.extracts), args.tables)
    catch_up(Records(warehouse, LandedSource(warehouse)), feed, clock.today, args.since)
    record_replaced_folders(warehouse)
    _write_or_show(
        get_catch_up_audit_table(warehouse)
        .read()
        .orderBy(F.desc("run_date"), "relation_name"),
        args,
    )
    return True


def _sweep(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Record which replaced data has outlived its grace period, and list the folders that await deletion."""
    _write_or_show(
        vacuum_expired_data(warehouse, clock, timedelta(hours=args.grace_hours))
        .read()
        .where("NOT is_removed"),
        args,
    )
    return True


def _prices(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Replace the price list from a CSV file."""
    _write_or_show(load_price_list(warehouse, args.csv).read(), args)
    return True


def _build(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Build and test models from the raw tables, skipping those below a failed one."""
    source = (
        screen(warehouse, LandedSource(warehouse))
        if args.screen
        else LandedSource(warehouse)
    )
    run = build_models(warehouse, source, clock, args.select, gated=not args.ungated)
    _write_or_show(
        get_model_runs_table(warehouse).read().where(f"run_no = {run.run_no}"), args
    )
    return run.passed


def _check(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Evaluate every assertion on the published models."""
    models = load_published_models(warehouse, LandedSource(warehouse), clock).several(
        *get_referenced_models(ASSERTION_SUITE)
    )
    results = warehouse.table(AUDIT, "last_check")
    results.replace(evaluate_assertions(models, ASSERTION_SUITE))
    _write_or_show(results.read().orderBy("passed", "model"), args)
    return results.read().where("NOT passed").isEmpty()


def _freshness(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Check how long ago each raw table was loaded."""
    raw_tables = Models(warehouse.spark, LandedSource(warehouse)).raw_tables()
    results = warehouse.table(AUDIT, "last_freshness")
    results.replace(compute_freshness(raw_tables, [clock.now]))
    _write_or_show(results.read(), args)
    return results.read().where("status = 'error'").isEmpty()


def _metrics(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Report metrics from the stored marts."""
    where = defaultdict(list)
    for condition in args.where:
        dimension, equals, value = condition.partition("=")
        where[dimension].append(value if equals else None)
    request = Request(
        args.names, args.by, args.grain, args.start, args.end, where, args.fill_gaps
    )
    result = compute_metrics(
        read_required_marts(warehouse, request), request, clock.today
    )
    _write_or_show(result.orderBy(*result.columns), args)
    return True


def _report(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Run a saved query on the published models."""
    query = REPORTS[args.name]
    dated = {"clock": clock} if "clock" in inspect.signature(query).parameters else {}
    _write_or_show(
        query(
            warehouse.spark,
            load_published_models(warehouse, LandedSource(warehouse), clock),
            **dated,
        ),
        args,
    )
    return True


def _stream(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Keep a live table current from Parquet files of raw rows that arrive in a folder."""
    schema, start = STREAMS[args.name]
    arrivals = read_parquet_stream(
        warehouse.spark, args.arrivals, schema, args.files_per_batch
    )

    def start_on(day: Clock) -> StreamingQuery:
        models = Models(warehouse.spark, LandedSource(warehouse), day)
        return start(
            arrivals, models, warehouse=warehouse, schedule=Schedule(args.every)
        )

    run_with_daily_restart(start_on, warehouse, partial(_clock, args))
    return True


def _mirror(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Keep the marts current from changes and deletions that arrive in a subfolder per change table."""
    feed = read_change_feed_stream(warehouse.spark, args.arrivals, args.files_per_batch)
    start_on = partial(
        mirror_changes,
        feed,
        LandedSource(warehouse),
        warehouse,
        schedule=Schedule(args.every),
    )
    run_with_daily_restart(start_on, warehouse, partial(_clock, args))
    return True


def _sql(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Run a SQL query over the models, which are named <schema>__<model>."""
    register_published_models(warehouse, LandedSource(warehouse), clock)
    _write_or_show(warehouse.spark.sql(args.query), args)
    return True


def _purge(warehouse: Warehouse, clock: Clock, args: Namespace) -> bool:
    """Delete accounts and everything that hangs on them from the raw tables."""
    _write_or_show(purge_accounts(warehouse, args.email_pattern).read(), args)
    return True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallyboard", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Command) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        sub.add_argument(
            "--target",
            default=PRODUCTION,
            help="any other than prod gets schemas of its own",
        )
        sub.add_argument(
            "--catalog",
            action="store_true",
            help="also publish the tables and views in Spark's catalog",
        )
        sub.add_argument(
            "--run-date", type=date.fromisoformat, help="the day to treat as today"
        )
        sub.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing it",
        )
        sub.set_defaults(run=run)
        return sub

    def loading_command(run: Command) -> ArgumentParser:
        sub = command(run)
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--parquet", help="folder with one <table>.parquet per table"
        )
        source.add_argument(
            "--json-export",
            help="folder with one subfolder of JSON Lines files per table",
        )
        source.add_argument("--jdbc-url", help="the operational database")
        sub.add_argument(
            "--jdbc-options",
            type=Path,
            help="JSON file with options such as user and password",
        )
        sub.add_argument(
            "--slices",
            type=int,
            default=JdbcSource.slices,
            help="parallel reads per database table",
        )
        sub.add_argument(
            "--resume",
            action="store_true",
            help="keep the tables that the last run finished",
        )
        return sub

    def streaming_command(run: Command) -> ArgumentParser:
        sub = command(run)
        sub.add_argument("--arrivals", required=True, help="the folder to watch")
        sub.add_argument("--files-per-batch", type=int)
        sub.add_argument(
            "--every",
            help="an interval such as '1 minute'; without it, take what has arrived and stop",
        )
        return sub

    loading_command(_refresh).add_argument(
        "--prices", help="CSV file to load the price list from first"
    )
    loading_command(_ingest)
    command(_prices).add_argument("csv")

    sub = command(_changes)
    delivered = [*CHANGE_TABLES.values(), DELETIONS_TABLE]
    sub.add_argument(
        "extracts", help="folder with one <table>.parquet per change table"
    )
    sub.add_argument(
        "--tables",
        nargs="+",
        choices=delivered,
        default=delivered,
        help="those that are delivered",
    )
    sub.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the day after the full extract in the raw tables",
    )

    command(_sweep).add_argument("--grace-hours", type=float, default=48)

    sub = command(_build)
    sub.add_argument("--select", nargs="+", help="model names, layers or tags")
    sub.add_argument(
        "--screen",
        action="store_true",
        help="first quarantine rows that fail a staging assertion",
    )
    sub.add_argument(
        "--ungated", action="store_true", help="build below failed models too"
    )

    command(_check)
    command(_freshness)

    sub = command(_metrics)
    glossary = "; ".join(
        f"{name}: {metric.description}" for name, metric in METRICS.items()
    )
    sub.add_argument("names", nargs="+", metavar="metric", help=glossary)
    sub.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    sub.add_argument("--grain", choices=GRAINS)
    sub.add_argument("--start", type=date.fromisoformat)
    sub.add_argument("--end", type=date.fromisoformat)
    sub.add_argument(
        "--where",
        nargs="+",
        default=[],
        metavar="DIMENSION[=VALUE]",
        help="without a value: null",
    )
    sub.add_argument(
        "--fill-gaps",
        action="store_true",
        help="give periods without data a row of zeros",
    )

    streaming_command(_stream).add_argument("name", choices=STREAMS)
    streaming_command(_mirror)

    command(_report).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(sorted(REPORTS))
    )
    command(_sql).add_argument("query")
    command(_purge).add_argument(
        "--email-pattern", default=DEMO_EMAIL_PATTERN, help="a SQL LIKE pattern"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyboard").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or build_session(), args.warehouse, args.target, in_catalog=args.catalog
    )
    try:
        return 0 if args.run(warehouse, _clock(args), args) else 1
    except RequestError as error:
        parser.error(str(error))
