"""Tests that streaming jobs match batch SQL over the full input, despite out-of-order rows and restarts."""

import random
from datetime import date
from threading import current_thread, main_thread

import pyarrow.parquet as pq
import pytest

from tallyboard.clock import DEFAULT_CLOCK
from tallyboard.models.registry import read_models
from tallyboard.plain_sql import load_statement
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.tables import (
    ENTRIES,
    PRICING_TABLE,
    SUBSCRIPTIONS,
    USAGE_EVENTS,
    USERS,
)
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import QUARANTINE, Warehouse
from tallyboard.streaming import changes, health, revenue, usage
from tallyboard.streaming.runner import Schedule, read_parquet_stream
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_raw_df,
    collect_rows,
    parse_utc,
)

AVAILABLE_NOW = Schedule(settings={"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def feed(spark, warehouse, messy_dir, tmp_path, monkeypatch):
    """Return a function that streams a messy table in two micro-batches, restarting the job for each.

    If `stop_after` names a table, the second batch fails right after committing to it, so the
    next restart replays that batch.
    """

    def feed_batches(table_name, schema, job, stop_after=None):
        arrow_table = pq.read_table(f"{messy_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(table_name).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def run_job():
            job(
                read_parquet_stream(spark, str(landing_dir), schema),
                Warehouse(spark, warehouse.root),
            ).awaitTermination()

        pq.write_table(
            arrow_table.take(shuffled_indices[::2]), landing_dir / "first.parquet"
        )
        run_job()
        pq.write_table(
            arrow_table.take(shuffled_indices[1::2]), landing_dir / "second.parquet"
        )
        if stop_after:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped on purpose"
            ):
                patch.setattr(
                    Table, "_publish", make_failing_publish(Table._publish, stop_after)
                )
                run_job()
        run_job()

    return feed_batches


def make_failing_publish(publish, table_name):
    def publish_then_fail(table, *args, **kwargs):
        publish(table, *args, **kwargs)
        if (
            table.path.endswith(f"/{table_name}")
            and current_thread() is not main_thread()
        ):
            raise InterruptedError("stopped on purpose")

    return publish_then_fail


def test_usage_events_are_appended_exactly_once(feed, warehouse, messy_dir):
    feed(
        "usage_events",
        USAGE_EVENTS.raw_schema,
        lambda stream_df, target: usage.append_events(stream_df, target, AVAILABLE_NOW),
    )
    assert_matches_sql(
        usage.read_committed_events(warehouse),
        load_statement("distinct_usage_events"),
        messy_dir,
    )


def test_daily_counts_are_exact(feed, warehouse, messy_dir):
    feed(
        "usage_events",
        USAGE_EVENTS.raw_schema,
        lambda stream_df, target: usage.track_daily_counts(
            stream_df, target, AVAILABLE_NOW
        ),
        "usage_daily",
    )
    assert_matches_sql(
        usage.daily_counts_table(warehouse).read(),
        load_statement("daily_usage_counts"),
        messy_dir,
    )


def test_quota_alerts_are_idempotent_on_batch_replay(feed, warehouse, messy_dir):
    def start_query(stream_df, target):
        return usage.alert_on_quota(stream_df, target, schedule=AVAILABLE_NOW)

    feed(
        "usage_events", USAGE_EVENTS.raw_schema, start_query, stop_after="quota_meters"
    )
    assert usage.alerts_table(warehouse).row_count() > 0
    assert_matches_sql(
        usage.alerts_table(warehouse).read(), load_statement("quota_alerts"), messy_dir
    )


def test_alert_fires_on_quota_breach_and_late_event_backdates_it(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def ingest_and_collect_alerts(*days):
        base_event = {"user_id": "u", "feature": "ai_summary"}
        events = [
            base_event
            | {"id": f"v{day}", "created_at": f"2024-05-0{day}T00:00:00+00:00"}
            for day in days
        ]
        make_raw_df(spark, USAGE_EVENTS, *events).write.mode("append").parquet(
            landing_dir
        )
        stream_df = read_parquet_stream(spark, landing_dir, USAGE_EVENTS.raw_schema)
        usage.alert_on_quota(
            stream_df, warehouse, quota=2, schedule=AVAILABLE_NOW
        ).awaitTermination()
        return collect_rows(
            usage.alerts_table(warehouse).read(),
            "used",
            "breach_event_id",
            "breached_at",
        )

    assert ingest_and_collect_alerts(3, 5, 5) == []
    assert ingest_and_collect_alerts(3, 7) == [(3, "v7", parse_utc("2024-05-07"))]
    assert ingest_and_collect_alerts(1) == [(4, "v5", parse_utc("2024-05-05"))]


def test_merge_keeps_latest_version_of_each_entry(spark, feed, warehouse, messy_dir):
    def start_query(stream_df, target):
        return changes.merge_entry_changes(
            stream_df, ParquetSource(spark, messy_dir).read("entries"), target
        )

    feed("entry_changes", ENTRIES.change_schema, start_query, stop_after="entries")
    current_df = changes.current_entries_table(warehouse).read().drop("extract_date")
    assert_matches_sql(current_df, load_statement("newest_entries"), messy_dir)
    malformed = connect_duckdb(messy_dir).sql(
        f"SELECT DISTINCT id, extract_date FROM ({load_statement('check_castable')})"
    )
    quarantined_df = warehouse.table(QUARANTINE, "entry_changes").read()
    assert collect_rows(quarantined_df, "id", "extract_date") == sorted(
        malformed.fetchall()
    )


def test_late_arriving_user_versions_are_ordered_by_event_time(
    spark, feed, warehouse, messy_dir
):
    def start_query(stream_df, target):
        return changes.track_user_history(
            stream_df, ParquetSource(spark, messy_dir).read("users"), target
        )

    feed("user_changes", USERS.change_schema, start_query, stop_after="user_history")
    history_df = changes.user_history_table(warehouse).read().drop("extract_date")
    assert_matches_sql(history_df, load_statement("user_versions_in_time"), messy_dir)


def test_streaming_health_matches_batch_mart(
    spark, feed, warehouse, messy_dir, monkeypatch
):
    monkeypatch.setattr(health, "MAX_APPENDED_BATCHES", 2)
    users_df, boards_df = read_models(spark, messy_dir, "stg_users", "stg_boards")

    def start_query(stream_df, target):
        return health.track_manager_health(
            stream_df, users_df, boards_df, target, DEFAULT_CLOCK.today, AVAILABLE_NOW
        )

    feed("entries", ENTRIES.raw_schema, start_query, stop_after="team_entries_by_day")
    assert_matches_sql(
        health.health_table(warehouse).read(),
        load_statement("health_ratings"),
        messy_dir,
    )


@pytest.mark.parametrize("stop_after", ["current_subscriptions", "current_mrr"])
def test_revenue_counts_each_subscriber_once(
    spark, feed, warehouse, messy_dir, stop_after
):
    def start_query(stream_df, target):
        return revenue.track_current_mrr(
            stream_df, ParquetSource(spark, messy_dir).read(PRICING_TABLE), target
        )

    feed("subscriptions", SUBSCRIPTIONS.raw_schema, start_query, stop_after)
    assert_matches_sql(
        revenue.plan_totals_table(warehouse).read(),
        load_statement("current_plan_totals"),
        messy_dir,
    )


def test_revenue_micro_batch_reads_only_affected_subscribers(
    spark, feed, messy_dir, monkeypatch
):
    full_table_reads, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: full_table_reads.append(table.path.rpartition("/")[2])
        or original_read(table),
    )
    prices_df = ParquetSource(spark, messy_dir).read(PRICING_TABLE)
    feed(
        "subscriptions",
        SUBSCRIPTIONS.raw_schema,
        lambda stream_df, target: revenue.track_current_mrr(
            stream_df, prices_df, target
        ),
    )
    query_start_count = 2
    assert full_table_reads.count("current_subscriptions") == query_start_count
