"""Tests for the driver traffic and shuffle volume of merges and updates. All data is synthetic."""

import re
from datetime import date

import pytest

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.loading.change_feed import (
    Records,
    build_change_feed,
    compute_final_records,
    read_feed,
)
from tallyboard.operators import keys, sifting
from tallyboard.plans.mart_updates import (
    HEALTH_MART_NAME,
    build_missing_marts,
    update_marts,
)
from tallyboard.session import settings_applied
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.tables import USERS
from tallyboard.storage.warehouse import MARTS, RAW
from tallyboard.streaming.runner import (
    Schedule,
    start_foreach_batch,
    read_parquet_stream,
)
from tests.support import assert_matches_sql, make_df, make_raw_df, collect_rows
from tests.test_catch_up import mart_sql_as_of, source_tables_as_of


def get_broadcast_join_keys(df):
    """Return the join key columns of all broadcast hash joins in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"BroadcastHashJoin .*", plan)))
    )


def make_hashed_ids(spark, *bounds):
    return spark.range(*bounds).selectExpr("md5(string(id)) AS id")


def test_large_batch_keys_are_broadcast_only_as_bloom_filter(spark, warehouse):
    table = warehouse.table(RAW, "things")
    batch_df = make_hashed_ids(spark, 15_000, 25_000)
    table.replace(make_hashed_ids(spark, 20_000).selectExpr("id", "false AS is_new"))
    table.upsert(batch_df.selectExpr("id", "true AS is_new"), ["id"])
    full_df = table.read()
    matched_df = table.read_matching(batch_df)
    assert collect_rows(full_df.groupBy("is_new").count()) == [
        (False, 15_000),
        (True, 10_000),
    ]
    assert collect_rows(matched_df.groupBy("is_new").count()) == [(True, 10_000)]
    for df in (full_df, matched_df):
        assert get_broadcast_join_keys(df) & {"_block", "_lookup_0"} == {"_block"}


@pytest.mark.parametrize("blocks", [1, sifting.MAX_BLOCKS])
def test_semi_and_anti_joins_are_exact_with_nulls_duplicates_wider_types_and_saturated_filter(
    spark, monkeypatch, blocks
):
    for name, value in {
        "FEW_KEYS": 0,
        "UNCOUNTED_BYTES": 0,
        "MAX_BLOCKS": blocks,
    }.items():
        monkeypatch.setattr(sifting, name, value)
    rows = [
        (name, number)
        for name in ("a", None)
        for number in (*range(600), 0, None, None)
    ]
    lookup_keys = [*rows[::3], (None, None), ("a", 2**40)]
    df = make_df(spark, "name string, number int", *rows)
    keys_df = make_df(spark, "name string, number long", *lookup_keys)
    rows = collect_rows(df)
    assert collect_rows(sifting.semi_join_keys(df, keys_df)) == [
        row for row in rows if row in lookup_keys
    ]
    assert collect_rows(sifting.anti_join_keys(df, keys_df, len(lookup_keys))) == [
        row for row in rows if row not in lookup_keys
    ]


def test_broadcast_limit_is_restored_on_context_exit(spark):
    ids_df = make_hashed_ids(spark, 20_000)
    with keys.limit_broadcast_size(spark):
        assert not keys.fits_broadcast(ids_df) and not get_broadcast_join_keys(
            ids_df.join(ids_df, "id")
        )
    assert keys.fits_broadcast(ids_df) and get_broadcast_join_keys(
        ids_df.join(ids_df, "id")
    )


def test_stream_does_not_broadcast_micro_batches(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    broadcast_keys = []
    make_hashed_ids(spark, 20_000).write.parquet(landing_dir)

    def process_batch(batch_df, batch_id):
        broadcast_keys.append(
            get_broadcast_join_keys(
                batch_df.join(keys.broadcast_if_small(batch_df), "id")
            )
        )

    start_foreach_batch(
        read_parquet_stream(spark, landing_dir, "id string"),
        process_batch,
        warehouse,
        "ids",
        Schedule(),
    ).awaitTermination()
    assert broadcast_keys == [set()]


def get_shuffle_bytes(node):
    """Return the total shuffle input size in bytes. The plan must already have run with AQE disabled."""
    node_bytes = (
        node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_unique_unchanged_records_are_not_shuffled(spark):
    filler_exprs = (f"repeat(id, 2) AS {name}" for name in list(USERS.columns)[1:])
    users_df = (
        make_hashed_ids(spark, 5000)
        .union(make_hashed_ids(spark, 50))
        .selectExpr("id", *filler_exprs)
    )
    ids = [row.id for row in make_hashed_ids(spark, 5000).collect()]
    changes = (
        {"id": user_id, "role": "manager", "extract_date": "2024-07-01"}
        for user_id in (ids[0], ids[-1], "new")
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        final_df = compute_final_records(
            users_df,
            build_change_feed({"user_changes": make_raw_df(spark, USERS, *changes)}),
            "users",
        )
        rows = final_df.collect()
    assert sorted(row.id for row in rows) == sorted([*ids, "new"])
    assert {row.id for row in rows if row.role == "manager"} == {ids[0], ids[-1], "new"}
    output_bytes = sum(len(value or "") for row in rows for value in row)
    assert (
        0
        < get_shuffle_bytes(final_df._jdf.queryExecution().executedPlan())
        < output_bytes / 5
    )


@pytest.fixture
def broadcast_sides(monkeypatch):
    """Capture the columns of each DataFrame chosen for broadcast, with every batch treated as large."""
    broadcast_columns = []
    original_fits_broadcast = keys.fits_broadcast

    def fits_broadcast_spy(df):
        if fits := original_fits_broadcast(df):
            broadcast_columns.append(df.columns)
        return fits

    monkeypatch.setattr(keys, "fits_broadcast", fits_broadcast_spy)
    monkeypatch.setattr(keys, "SMALL_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sifting, "FEW_KEYS", 0)
    monkeypatch.setattr(sifting, "UNCOUNTED_BYTES", 0)
    # Saturate the Bloom filter so that it produces many false positives.
    monkeypatch.setattr(sifting, "MAX_BLOCKS", 1)
    monkeypatch.setattr(sifting, "WORDS_PER_BLOCK", 1)
    return broadcast_columns


def assert_update_equals_rebuild(records, mart_names):
    clock = Clock.on(date(2024, 7, 1))
    source_dir = records.origin.folder
    build_missing_marts(records, DEFAULT_CLOCK, mart_names)
    records.merge(
        read_feed(records.origin).where(f"extract_date <= '{clock.today}'"), clock
    )
    update_marts(records, clock)
    for name in mart_names:
        assert_matches_sql(
            records.warehouse.table(MARTS, name).read(),
            mart_sql_as_of(name, 1),
            source_tables_as_of(source_dir, 1),
        )


def test_manager_marts_build_and_update_without_broadcasting_tables(
    spark, warehouse, messy_dir, broadcast_sides
):
    records = Records(warehouse, ParquetSource(spark, messy_dir))
    assert_update_equals_rebuild(
        records, ["dim_managers", "dim_teams", HEALTH_MART_NAME]
    )
    assert broadcast_sides == []


def test_fct_entries_builds_and_updates_without_broadcasting_tables(
    spark, warehouse, messy_dir, broadcast_sides, monkeypatch
):
    monkeypatch.setattr(
        keys,
        "hot_keys",
        lambda *_: pytest.fail("a join looked for the hot boards again"),
    )
    records = Records(warehouse, ParquetSource(spark, messy_dir))
    records.store(["entries"])
    assert_update_equals_rebuild(records, ["fct_entries"])
    assert broadcast_sides == []
