"""Test incremental updates and deletes against full DuckDB rebuilds from each day's source data."""

import re
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tallyboard.clock import Clock
from tallyboard.loading.change_feed import Records, read_feed
from tallyboard.metrics.queries import metric_restatements
from tallyboard.plain_sql import load_statement
from tallyboard.plans import queries
from tallyboard.plans.catch_up import catch_up, get_catch_up_audit_table
from tallyboard.plans.mart_updates import MART_NAMES
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.changes import CHANGE_TABLES, DELETIONS_TABLE
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import MARTS, Warehouse
from tallyboard.streaming import mirror
from tests.support import assert_matches_sql, connect_duckdb, make_raw_df, collect_rows

CONTROL_TOTALS = {
    "dim_managers": "entry_count",
    "dim_teams": "team_size",
    "fct_entries": "is_first_entry::INT",
    "fct_subscriptions": "mrr_amount",
    "mart_manager_health": "entries_30d",
}


def july_date(day):
    return date(2024, 6, 30) + timedelta(day)


def extracts_as_of(source_dir, day):
    """Return a DuckDB connection with the full extract and the daily extracts through the given day of July."""
    connection = connect_duckdb(source_dir)
    for name in (*CHANGE_TABLES.values(), DELETIONS_TABLE):
        extracts_sql = f"FROM '{source_dir}/{name}.parquet' WHERE extract_date <= '{july_date(day)}'"
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS {extracts_sql}")
    return connection


def source_tables_as_of(source_dir, day, tables=tuple(CHANGE_TABLES), deleting=True):
    """Return a DuckDB connection with the source tables as of the end of the given day of July."""
    connection = extracts_as_of(source_dir, day)
    for name in tables:
        versions_sql = f"SELECT *, DATE '0001-01-01' AS extract_date FROM {name} UNION ALL BY NAME FROM {CHANGE_TABLES[name]}"
        versions_sql = (
            load_statement("entry_states") if name == "entries" else versions_sql
        )
        delete_condition = f"{deleting} AND d.table_name = '{name}' AND d.id = s.id AND d.extract_date >= s.extract_date"
        connection.execute(f"""
            CREATE TABLE current_{name} AS SELECT * EXCLUDE (extract_date)
            FROM (SELECT DISTINCT ON (id) * FROM ({versions_sql}) ORDER BY id, extract_date DESC) s
            WHERE NOT EXISTS (FROM deletions d WHERE {delete_condition})""")
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM current_{name}")
    return connection


def mart_sql_as_of(name, day):
    """Return a mart's SQL with its run date shifted to the given day of July."""
    return re.sub(
        r"DATE '2024-[\d-]+'",
        lambda match: f"({match[0]} + {day})",
        load_statement(name),
    )


def fetch_by_key(connection, sql, key=0):
    return {row[key]: row for row in connection.sql(sql).fetchall()}


def expected_audit(source_dir, num_days):
    previous_tables = {}
    for day in range(num_days + 1):
        connection = source_tables_as_of(source_dir, day)
        current_tables = {
            name: fetch_by_key(connection, f"FROM {name}") for name in CHANGE_TABLES
        }
        current_tables |= {
            name: fetch_by_key(connection, mart_sql_as_of(name, day))
            for name in MART_NAMES
        }
        current_tables["scd_users"] = fetch_by_key(
            extracts_as_of(source_dir, day), load_statement("scd_users"), key=-3
        )
        for name, old in previous_tables.items():
            new = current_tables[name]
            total_sql = (
                f"SELECT sum({CONTROL_TOTALS[name]}) FROM ({mart_sql_as_of(name, day)})"
                if name in CONTROL_TOTALS
                else None
            )
            updated_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
            change_counts = (
                len(new.keys() - old.keys()),
                len(old.keys() - new.keys()),
                updated_count,
            )
            yield july_date(day), name, len(
                new
            ), *change_counts, total_sql and connection.sql(total_sql).fetchall()[0][0]
        previous_tables = current_tables


def assert_marts_match_rebuild(warehouse, source_dir, day):
    connection = source_tables_as_of(source_dir, day)
    for name in MART_NAMES:
        assert_matches_sql(
            warehouse.table(MARTS, name).read(), mart_sql_as_of(name, day), connection
        )


def expect_failure_after_publish(monkeypatch, table_name):
    original_upsert = Table.upsert

    def upsert_then_fail(table, *args):
        count = original_upsert(table, *args)
        if table.path.endswith(table_name):
            monkeypatch.setattr(Table, "upsert", original_upsert)
            raise InterruptedError("stopped on purpose")
        return count

    monkeypatch.setattr(Table, "upsert", upsert_then_fail)
    return pytest.raises(Exception, match="stopped on purpose")


def test_catch_up_audits_daily_changes_after_two_interruptions(
    spark, warehouse, messy_dir, monkeypatch
):
    source = ParquetSource(spark, messy_dir)

    def run_catch_up():
        catch_up(
            Records(Warehouse(spark, warehouse.root), source),
            read_feed(source),
            through=july_date(2),
        )

    for table_name in ("raw/boards", "marts/dim_managers"):
        with expect_failure_after_publish(monkeypatch, table_name):
            run_catch_up()
    run_catch_up()
    assert collect_rows(get_catch_up_audit_table(warehouse).read()) == sorted(
        expected_audit(messy_dir, 2)
    )
    assert_marts_match_rebuild(warehouse, messy_dir, 2)

    versions = [table.version() for table in warehouse.stored_tables().values()]
    run_catch_up()
    assert [table.version() for table in warehouse.stored_tables().values()] == versions


def test_manager_marts_match_full_rebuild_after_each_update(spark, messy_dir):
    actual_df = queries.incremental_dim_managers(spark, messy_dir)
    for day in (3, 7):
        sql = f"""
            SELECT DATE '{july_date(day)}' AS run_date, m.*, entries_30d, days_since_last_entry, health_status
            FROM ({load_statement("dim_managers")}) m JOIN ({mart_sql_as_of("mart_manager_health", day)}) h USING (manager_id)"""
        assert_matches_sql(
            actual_df.where(actual_df.run_date == july_date(day)),
            sql,
            source_tables_as_of(messy_dir, day, deleting=False),
        )


def test_restatements_list_changed_monthly_metrics(spark, messy_dir):
    metrics_by_mart = {
        ("dim_managers", "signup_date"): {
            "total_managers": "1",
            "active_managers": "is_activated::INT",
            "paying_managers": "is_paying::INT",
            "total_team_size_metric": "team_size",
        },
        ("fct_entries", "entry_date"): {
            "team_entries": "(NOT is_self_entry)::INT",
            "published_entries": "(NOT is_self_entry AND status = 'published')::INT",
            "feature_adoption": "is_first_entry::INT",
        },
        ("fct_subscriptions", "current_period_end"): {
            "mrr": "mrr_amount",
            "new_subscriptions": "(transition_type = 'new')::INT",
            "churn_count_metric": "(transition_type = 'churn')::INT",
        },
    }

    def compute_monthly_totals(connection):
        totals = Counter()
        for (mart, date_column), metrics in metrics_by_mart.items():
            sums = ", ".join(
                f"ifnull(sum({expression}), 0)" for expression in metrics.values()
            )
            sql = f"SELECT date_trunc('month', {date_column})::DATE, {sums} FROM ({load_statement(mart)}) GROUP BY 1"
            for month, *values in connection.sql(sql).fetchall():
                totals.update(
                    {(metric, month): value for metric, value in zip(metrics, values)}
                )
        return totals

    old = compute_monthly_totals(connect_duckdb(messy_dir))
    new = compute_monthly_totals(source_tables_as_of(messy_dir, 7))
    assert set(collect_rows(metric_restatements(spark, messy_dir))) == {
        (
            *key,
            old[key],
            new[key],
            new[key] - old[key],
            key[1] is not None and key[1] < date(2024, 6, 1),
        )
        for key in old.keys() | new.keys()
        if old[key] != new[key]
    }


def test_mirror_matches_full_rebuild_after_out_of_order_changes_and_restarts(
    spark, warehouse, messy_dir, tmp_path, monkeypatch
):
    source = ParquetSource(spark, messy_dir)
    landing_dir = tmp_path / "landing"

    def write_batch(batch_index):
        for name in (*CHANGE_TABLES.values(), DELETIONS_TABLE):
            (landing_dir / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pq.read_table(f"{messy_dir}/{name}.parquet")[batch_index::2],
                landing_dir / name / f"{batch_index}.parquet",
            )

    def run_stream():
        feed = mirror.read_change_feed_stream(spark, str(landing_dir))
        mirror.mirror_changes(
            feed, source, Warehouse(spark, warehouse.root), Clock.on(july_date(7))
        ).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    with expect_failure_after_publish(monkeypatch, "mirror_ledger"):
        run_stream()
    run_stream()
    assert_marts_match_rebuild(warehouse, messy_dir, 7)

    connection = source_tables_as_of(messy_dir, 7)
    versions_sql = (
        f"FROM '{messy_dir}/users.parquet' UNION ALL BY NAME FROM user_changes"
    )
    sql = f"""
        WITH e AS ({load_statement("fct_entries")}), s AS ({load_statement("fct_subscriptions")}), seen AS (
            SELECT id, count(DISTINCT updatedAt::TIMESTAMPTZ) AS versions, max(updatedAt::TIMESTAMPTZ) AS latest
            FROM ({versions_sql}) GROUP BY id
        ), ends AS (
            SELECT id, arg_max(deleted_at, extract_date)::TIMESTAMPTZ AS ended FROM deletions
            WHERE table_name = 'users' AND id NOT IN (SELECT id FROM users) GROUP BY id
        )
        SELECT u.id AS user_id, ended IS NOT NULL AS is_deleted, versions,
               if(ended IS NOT NULL AND versions > 0, timezone('UTC', greatest(ended, latest)), NULL) AS closed_at,
               (SELECT count(*) FROM e WHERE employee_id = u.id) AS own_entries,
               (SELECT entry_id FROM e WHERE employee_id = u.id AND is_first_entry) AS first_entry_id,
               (SELECT count(*) FROM boards WHERE managerId = u.id) AS teams,
               (SELECT ifnull(sum(mrr_amount), 0) FROM s WHERE s.user_id = u.id)::DECIMAL(18, 2) AS mrr,
               m.current_plan, m.team_size, m.entry_count, health_status
        FROM seen u LEFT JOIN ends ON ends.id = u.id
        LEFT JOIN ({load_statement("dim_managers")}) m ON m.manager_id = u.id
        LEFT JOIN ({mart_sql_as_of("mart_manager_health", 7)}) h ON h.manager_id = u.id"""
    user_ids_df = (
        source.read("users")
        .select("id")
        .union(source.read("user_changes").select("id"))
        .toDF("user_id")
    )
    assert_matches_sql(
        mirror.find_remaining_user_data(warehouse, user_ids_df), sql, connection
    )
