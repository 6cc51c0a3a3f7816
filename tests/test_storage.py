from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.storage import table as table_module
from tallyboard.storage.retention import vacuum_expired_data
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import CHANGE, REMOVED, PartitionSpec, Table
from tallyboard.storage.warehouse import MARTS, Warehouse
from tests.support import make_failing_df, make_df, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value int", *rows)


def list_data_folders(table):
    return {str(path) for path in Path(table.path).glob("data-*")}


def test_table_does_not_exist_until_write_succeeds(table, pairs):
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(make_failing_df(pairs(("a", 1))))
    assert (table.exists(), table.row_count()) == (False, None)
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize(
    "change", [Table.replace, Table.append, partial(Table.upsert, key=["key"])]
)
def test_failed_write_leaves_data_and_metadata_unchanged(table, pairs, change):
    table.replace(pairs(("a", 1)), {"mark": 1})
    with pytest.raises(Exception, match="broken on purpose"):
        change(
            table,
            pairs(("a", 2)).union(make_failing_df(pairs(("b", 2)))),
            notes={"mark": 2},
        )
    assert (collect_rows(table.read()), table.notes()) == ([("a", 1)], {"mark": 1})


def test_replace_overwrites_schema_and_preserves_snapshot_isolation(
    spark, table, pairs
):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    for row_count in (4, 3, 2):
        table.replace(spark.range(row_count))
    assert collect_rows(snapshot_df) == [("a", 1)]
    assert collect_rows(Table(spark, table.path).read()) == [(0,), (1,)]


def test_discard_replaced_deletes_only_data_from_current_run(spark, table, pairs):
    Table(spark, table.path).replace(pairs(("earlier run", 0)))
    previous_run_folders = list_data_folders(table)
    for value in range(3):
        table.replace(pairs(("a", value)))
    table.discard_replaced()
    assert len(list_data_folders(table)) == 2
    assert set(table.superseded()) == previous_run_folders
    assert collect_rows(table.read()) == [("a", 2)]


def test_long_run_deletes_replaced_data_after_reader_grace_period(table, pairs):
    for minutes in (0, 10, 20, 75):
        table.replace(
            pairs(("a", minutes)), at=DEFAULT_CLOCK.now + timedelta(minutes=minutes)
        )
    retained_rows = [
        collect_rows(table.remains(version)) for version in table.versions()
    ]
    assert retained_rows == [[], [("a", 10)], [("a", 20)], [("a", 75)]]


def test_vacuum_logs_expired_data_from_previous_runs_and_deletes_only_its_own(
    spark, warehouse, pairs
):
    later_warehouse = Warehouse(spark, warehouse.root, reader_grace=timedelta.max)
    for day, run_warehouse in enumerate(
        [warehouse, later_warehouse, later_warehouse, later_warehouse]
    ):
        run_warehouse.table(MARTS, "pairs").replace(
            pairs(("a", day)), at=DEFAULT_CLOCK.now + timedelta(day)
        )
    table = later_warehouse.table(MARTS, "pairs")
    clock = Clock(DEFAULT_CLOCK.now + timedelta(4))
    vacuum_log = vacuum_expired_data(later_warehouse, clock, grace=timedelta(2))
    assert [table.remains(version).count() for version in table.versions()] == [
        1,
        0,
        1,
        1,
    ]
    assert [
        is_removed
        for _, is_removed in collect_rows(
            vacuum_log.read(), "replaced_at", "is_removed"
        )
    ] == [False, True]
    assert (
        vacuum_log.version()
        == vacuum_expired_data(later_warehouse, clock, grace=timedelta(2)).version()
    )


def test_partitioned_table_preserves_rows_and_partitioning_after_deletes_and_compaction(
    table, pairs
):
    table.replace(
        pairs(("a", 1), ("b", 2), ("c", None)),
        layout=PartitionSpec("value % 2", sort_by="key"),
    )
    table.append(pairs(("d", 3)))
    table.upsert(pairs(("a", None)).withColumn(CHANGE, F.lit(REMOVED)), ["key"])
    table.upsert(pairs(("b", 5)), ["key"])
    rows_before = collect_rows(table.read())
    table.compact()
    assert (
        rows_before == collect_rows(table.read()) == [("b", 5), ("c", None), ("d", 3)]
    )
    assert collect_rows(table.read(partitions=lambda partition: partition == 1)) == [
        ("b", 5),
        ("d", 3),
    ]


def test_append_keeps_duplicates_and_existing_files(table, pairs):
    table.append(pairs(("a", 1)))
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }
    assert [
        table.append(pairs(("a", 1), ("b", 2)).select("value", "key")),
        table.append(pairs()),
    ] == [2, 0]
    assert (collect_rows(table.read()), table.row_count()) == (
        [("a", 1), ("a", 1), ("b", 2)],
        3,
    )
    assert table.version().number == 2
    assert file_mtimes == {path: path.stat().st_mtime_ns for path in file_mtimes}


def test_append_rejects_schema_mismatch(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        table.append(pairs(("b", 2)).withColumn("value", F.lit("two")))


def test_upsert_replaces_whole_rows_with_null_safe_key_matching(spark, table, pairs):
    table.replace(pairs(("a", 1), ("b", 1), (None, 1)))
    for batch in (
        [("a", 2), ("c", 2)],
        [],
        [("a", None), (None, 3)],
        [("a", None), (None, 3)],
    ):
        table.upsert(pairs(*batch), ["key"])
    assert (collect_rows(table.read()), table.row_count()) == (
        [("a", None), ("b", 1), ("c", 2), (None, 3)],
        4,
    )

    keys_df = make_df(
        spark, "key string", ("a",), ("a",), ("b",), ("unknown",), (None,)
    )
    assert collect_rows(table.read_matching(keys_df)) == [
        ("a", None),
        ("b", 1),
        (None, 3),
    ]
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(pairs(("a", 1)), ["value"])


@pytest.mark.parametrize(("other_rows", "is_rewritten"), [(1, True), (50, False)])
def test_pending_upserts_are_compacted_and_rewrite_base_only_when_relatively_large(
    table, pairs, monkeypatch, other_rows, is_rewritten
):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 3)
    unchanged_rows = [(f"other{n:02d}", 0) for n in range(other_rows)]
    table.replace(pairs(("a", 0), *unchanged_rows), {"kept": True})
    base_folders = table.version().folders
    for row in (("a", 1), ("b", 1), ("a", 2), ("b", 2)):
        table.upsert(pairs(row), ["key"])
    assert (table.version().folders != base_folders, len(table.version().upserts)) == (
        is_rewritten,
        1 if is_rewritten else 2,
    )
    assert (collect_rows(table.read()), table.notes()) == (
        [("a", 2), ("b", 2), *unchanged_rows],
        {"kept": True},
    )


def test_version_file_count_is_capped(table):
    table.create("key string")
    for batch_id in range(2 * table_module.MAX_VERSION_FILES):
        table.annotate({"batch": batch_id})
    assert (
        len(list(Path(table.path).glob("version-*"))) == table_module.MAX_VERSION_FILES
    )
    assert table.notes() == {"batch": batch_id}


def test_empty_batch_preserves_aggregate_metadata(table, pairs):
    table.replace(pairs(("a", 1), ("b", 7)), {"highest": F.max("value")})
    table.upsert(pairs(), ["key"], {"highest": F.max("value")})
    assert table.notes() == {"highest": 7}


def test_concurrent_write_conflict_fails_slower_writer(spark, table, pairs):
    def commit_concurrent_write(row_count):
        return Table(spark, table.path).replace(pairs(("faster", 1))) > 0

    with pytest.raises(FileExistsError):
        table.replace(pairs(("slower", 1)), accept=commit_concurrent_write)
    assert collect_rows(table.read()) == [("faster", 1)]


def test_schemas_are_prefixed_for_non_production_targets(spark):
    prod = Warehouse(spark, "/unused")
    dev = Warehouse(spark, "/unused", "dev", default_schema="sandbox")
    assert [prod.schema(MARTS), dev.schema(MARTS), dev.schema(None)] == [
        "marts",
        "dev_marts",
        "sandbox",
    ]
    with pytest.raises(ValueError):
        prod.path(MARTS, "../elsewhere")


def test_catalog_view_reflects_every_write(spark, tmp_path, pairs):
    table = Warehouse(spark, str(tmp_path), "listed", in_catalog=True).table(
        MARTS, "pairs"
    )
    operations = [
        lambda: table.create("key string, value int"),
        lambda: table.append(pairs(("a", 1), (None, 1))),
        lambda: table.append(pairs(("b", 1))),
        lambda: table.upsert(pairs(("a", 2), (None, 2)), ["key"]),
        lambda: table.upsert(pairs(("a", 3)), ["key"]),
        lambda: table.upsert(
            pairs(("b", 0)).withColumn(CHANGE, F.lit(REMOVED)), ["key"]
        ),
        table.compact,
        lambda: table.replace(spark.range(2)),
        lambda: table.replace(spark.range(3), layout=PartitionSpec("id % 2")),
    ]
    for operation in operations:
        operation()
        view_df = spark.newSession().table("listed_marts.pairs")
        assert (view_df.dtypes, collect_rows(view_df)) == (
            table.read().dtypes,
            collect_rows(table.read()),
        )


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_output = ScratchSpace(spark).write(spark.range(1))
    with ScratchSpace(spark) as scratch:
        output = scratch.write(spark.range(5), total=F.sum("id"))
        assert (output.count, output.measures, output.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
    assert output.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (Path(output.path).exists(), Path(other_output.path).exists()) == (
        False,
        True,
    )
