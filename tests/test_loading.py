import re
from datetime import date

import pytest

from tallyboard.clock import DEFAULT_CLOCK
from tallyboard.loading.drift import get_drift_audit_table, load_with_drift_audit
from tallyboard.loading.incremental import (
    get_entries_table,
    load_entries,
    load_entry_changes,
    reconcile,
)
from tallyboard.loading.paging import get_page
from tallyboard.loading.screening import read_quarantine_report, screen
from tallyboard.models.registry import Models
from tallyboard.quality.assertions import evaluate_assertions
from tallyboard.quality.suite import ASSERTION_SUITE
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.tables import ENTRIES, SOURCE_TABLES, USERS
from tallyboard.storage.warehouse import AUDIT, QUARANTINE, RAW, Warehouse
from tests.company import to_midnight_timestamp
from tests.support import (
    collect_by_key,
    get_final_plan,
    make_df,
    make_raw_df,
    collect_rows,
)


def read_stored_ids(warehouse):
    return {
        name: {key for (key,) in collect_rows(warehouse.table(RAW, name).read(), "id")}
        for name in SOURCE_TABLES
    }


def test_schema_drift_is_applied_to_raw_table_and_audited(spark, warehouse):
    users_df = make_raw_df(spark, USERS, {"id": "u1"}, {"id": "u1"})
    for extract_df in (
        users_df,
        users_df.selectExpr("*", "1 AS Zone", "2 AS age"),
        users_df.drop("email"),
    ):
        load_with_drift_audit(warehouse, USERS, extract_df, DEFAULT_CLOCK)
    assert "email" not in warehouse.table(RAW, "users").read().columns
    assert collect_rows(
        get_drift_audit_table(warehouse, USERS).read().drop("raw_columns")
    ) == [
        (1, None, None, 2, True, 2),
        (2, "Zone,age", None, 2, True, 2),
        (3, None, "Zone,age,email", 2, False, None),
    ]


def test_watermark_skips_stale_rows_and_ignores_malformed_rows(spark, warehouse):
    def make_change(entry_id, updated_date, extract_date, **overrides):
        return {
            "id": entry_id,
            "updatedAt": to_midnight_timestamp(updated_date),
            "title": "changed",
            "extract_date": extract_date,
        } | overrides

    load_entries(
        warehouse,
        make_raw_df(
            spark,
            ENTRIES,
            {"id": "a", "updatedAt": to_midnight_timestamp("2024-06-01")},
            {"id": "b"},
        ),
    )
    rows = [
        make_change("a", "2024-06-02", "2024-07-01"),
        make_change("b", "2024-06-01", "2024-07-01"),
        make_change("bad", "2030-01-01", "2024-07-01", entryDate="nan"),
        make_change("late", "2024-06-02", "2024-07-02"),
        make_change("new", "2024-06-03", "2024-07-02"),
    ]
    for _ in range(2):
        load_entry_changes(
            Warehouse(spark, warehouse.root), make_raw_df(spark, ENTRIES, *rows, *rows)
        )
        titles = collect_by_key(
            get_entries_table(warehouse).read(), "entry_id", "title"
        )
        assert titles == {"a": "changed", "b": None, "new": "changed"}
    assert collect_rows(
        warehouse.table(QUARANTINE, "entry_changes").read(), "id", "entryDate"
    ) == [("bad", "nan")]
    july_1 = date(2024, 7, 1)
    july_2 = date(2024, 7, 2)
    expected_runs = [
        (july_1, 0, 2, 1),
        (july_1, 1, 1, 1),
        (july_2, 0, 2, 0),
        (july_2, 1, 1, 0),
    ]
    assert collect_rows(warehouse.table(AUDIT, "entry_loads").read()) == expected_runs


def test_reconciliation_records_source_and_target_row_counts(spark, warehouse):
    source_df = make_df(spark, "id int, value int", (1, 1), (2, 2))
    assert collect_rows(
        reconcile(warehouse, "things", source_df, source_df.limit(1), "id").read()
    ) == [(2, "missing", None)]
    assert collect_rows(warehouse.table(AUDIT, "things_reconciliations").read()) == [
        (2, 1, False, 1)
    ]


def test_screened_tables_pass_staging_assertions_without_data_loss(
    spark, warehouse, messy_dir
):
    source = ParquetSource(spark, messy_dir)
    screen(warehouse, source)
    valid_source = screen(warehouse, source)
    staging_assertions = [
        assertion for assertion in ASSERTION_SUITE if assertion.model.startswith("stg_")
    ]
    assert (
        collect_rows(
            evaluate_assertions(Models(spark, valid_source), staging_assertions),
            "passed",
        )
        == [(True,)] * 33
    )
    quarantined_counts = dict(
        read_quarantine_report(warehouse)
        .groupBy("table_name")
        .sum("rows_quarantined")
        .collect()
    )
    assert quarantined_counts == {
        name: warehouse.table(QUARANTINE, name).row_count() for name in SOURCE_TABLES
    }
    assert all(
        valid_source.read(name).count() + quarantined_counts[name]
        == source.read(name).count()
        for name in SOURCE_TABLES
    )


@pytest.mark.parametrize("copies", [1, 9])
def test_pagination_has_no_overlaps_or_gaps(spark, copies):
    keys = sorted("qwertyQWE")
    df = make_df(spark, "id string", *[(key,) for key in keys * copies]).repartition(3)
    pages = [
        [row.id for row in get_page(df, "id", 4, offset).collect()]
        for offset in (0, 4, 8)
    ]
    assert pages == [keys[:4], keys[4:8], keys[8:]]
    assert [row.id for row in get_page(df, "id", 4, after=keys[3]).collect()] == keys[
        4:8
    ]


@pytest.mark.parametrize("offset", [11, 250, 498, 501])
def test_deep_pagination_avoids_single_task_scan_of_preceding_keys(
    spark, monkeypatch, offset
):
    monkeypatch.setattr("tallyboard.loading.paging.MAX_SKIPPED_KEYS", 10)
    monkeypatch.setattr("tallyboard.loading.paging.CUTS", 7)
    keys = [
        None,
        *sorted(f"é{number}" if number % 2 else str(number) for number in range(500)),
    ]
    page_df = get_page(
        make_df(spark, "id string", *[(key,) for key in keys * 2]).repartition(3),
        "id",
        5,
        offset,
    )
    assert [row.id for row in page_df.collect()] == keys[offset : offset + 5]
    assert all(
        int(limit) <= 15
        for limit in re.findall(r"limit=(\d+)", get_final_plan(page_df))
    )
