"""Tests for the physical plan properties that jobs need to scale to large, skewed input."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyboard.analytics import queries as analytics
from tallyboard.drilldowns import activity
from tallyboard.loading import queries as loading
from tallyboard.metrics import queries as metrics
from tallyboard.metrics.request import Request, compute_metrics, read_required_marts
from tallyboard.models import entries, registry
from tallyboard.models import queries as models
from tallyboard.models.registry import Models
from tallyboard.models.user_history import merge_extracts
from tallyboard.operators import keys
from tallyboard.operators.keys import broadcast_or_salted_join, join_dimension
from tallyboard.operators.timeline import as_of_join, add_previous_row
from tallyboard.plain_sql import load_statement
from tallyboard.quality import queries as quality
from tallyboard.session import settings_applied
from tallyboard.sources.base import DataFrameSource, ParquetSource
from tallyboard.sources.tables import BOARDS, ENTRIES
from tallyboard.storage import scratch, table
from tallyboard.storage.files import write_parquet
from tallyboard.storage.warehouse import RAW, SNAPSHOTS
from tests.support import assert_matches_sql, get_final_plan, make_raw_df

ROW_COUNT = 60_000

# Simulate joins where neither side can be broadcast, with thresholds scaled down to the test data.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Yield about a year of rows, a third of them sharing one hot key, with large-scale settings applied."""
    with settings_applied(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
            "md5(string(id)) AS id",
            "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
            "timestamp_seconds(id * 500) AS instant",
        )


def max_task_row_fraction(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = [
        row["count"]
        for row in df.groupBy(F.spark_partition_id())
        .agg(*full_scan_aggregates(df))
        .collect()
    ]
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def full_scan_aggregates(df):
    return [F.count("*").alias("count"), F.max(F.xxhash64(*df.columns))]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_dimension_splits_hot_key_unlike_plain_join(skewed):
    dim_df = skewed.groupBy("key").agg(F.max("instant").alias("latest"))
    assert max_task_row_fraction(skewed.join(dim_df, "key", "left")) > 0.33
    assert max_task_row_fraction(join_dimension(skewed, dim_df, "key")) < 0.1


@pytest.mark.parametrize(
    "instant", ["instant", "timestamp(NULL)", "timestamp_seconds(7)"]
)
def test_add_previous_row_distributes_hot_key_even_with_null_or_tied_timestamps(
    skewed, instant
):
    df = skewed.withColumn("instant", F.expr(instant))
    assert (
        max_task_row_fraction(add_previous_row(df, "key", ["instant"], "id", ["id"]))
        < 0.1
    )


def test_add_previous_row_uses_one_scan_and_one_shuffle_without_skew(skewed):
    plan = get_physical_plan(
        add_previous_row(skewed.where("key != 'hot'"), "key", ["instant"], "id", ["id"])
    )
    assert (plan.count("Range ("), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("instant", ["instant", "timestamp_seconds(7)"])
def test_as_of_join_handles_skew_on_both_sides_without_join_operator(skewed, instant):
    df = skewed.withColumn("instant", F.expr(instant))
    joined_df = as_of_join(
        df, df.toDF("version", "key", "since"), "key", "instant", "since", ["version"]
    )
    assert "Join" not in get_physical_plan(joined_df)
    assert max_task_row_fraction(joined_df) < 0.1


def test_broadcasts_only_small_dimensions(spark, skewed):
    def get_join_plan(row_count):
        dim_df = spark.range(row_count).selectExpr("string(id) AS key")
        return get_physical_plan(
            broadcast_or_salted_join(skewed, dim_df, "key", spread_by=["id"])
        )

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(10**9)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_salted_join_distributes_hot_key_without_aqe_and_matches_plain_join(
    spark, skewed, monkeypatch, hot_key
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    df = skewed.withColumn("key", F.expr(f"if(key = 'hot', {hot_key}, key)"))
    dim_df = (
        df.where("key IS DISTINCT FROM '7'")
        .groupBy("key")
        .agg(F.max("instant").alias("latest"))
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_task_row_fraction(
                broadcast_or_salted_join(df, dim_df, "key", spread_by=["id"])
            )
            < 0.1
        )
    for how in ("left", "inner", "left_semi", "anti"):
        salted_df = broadcast_or_salted_join(
            df, dim_df, "key", spread_by=["id"], how=how
        )
        expected_df = df.join(dim_df, "key", how)
        checksum_aggs = [F.count("*"), F.sum(F.hash(*salted_df.columns))]
        assert (
            salted_df.agg(*checksum_aggs).first()
            == expected_df.agg(*checksum_aggs).first()
        )


@pytest.mark.parametrize(
    "query", [models.dim_managers, models.fct_entries, loading.quarantine_load]
)
def test_results_match_sql_when_broadcast_limit_is_zero(
    spark, messy_dir, monkeypatch, query
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(
        query(spark, messy_dir), load_statement(query.__name__), messy_dir
    )


def test_small_key_lookup_does_not_shuffle_table(spark, warehouse):
    numbers_table = warehouse.table(RAW, "numbers")
    numbers_table.replace(spark.range(ROW_COUNT))
    numbers_table.upsert(spark.range(10), ["id"])
    plan = get_final_plan(numbers_table.read_matching(spark.range(3)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [
        models.int_entries_enriched,
        models.int_subscriptions_current,
        quality.check_not_null,
        metrics.metrics_summary,
        metrics.metrics_gap_fill,
        metrics.metrics_grain_to_date,
        metrics.new_managers_mtd,
        analytics.mrr_movements,
        analytics.revenue_at_risk,
        analytics.health_history,
        analytics.entry_employee_as_of,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_global_windows(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        r"Cartesian|NestedLoop|Python|Window \[.*\n.*Sort .*\n.*SinglePartition", plan
    )
    assert plan.count("row_number() windowspec") == len(
        re.findall(r"WindowGroupLimit .* Final", plan)
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(models.int_subscriptions_current(spark, small_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_not_null_filter_on_parsed_column_is_pushed_down(spark, small_dir):
    filtered_df = models.stg_usage_events(spark, small_dir).where(
        "created_at IS NOT NULL"
    )
    assert "PushedFilters: [IsNotNull(created_at)]" in get_physical_plan(filtered_df)


def test_salting_preserves_column_pruning(spark, small_dir, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            models.int_entries_enriched(spark, small_dir).select(
                "entry_id", "manager_id"
            )
        )
    assert re.findall(r"entries\.parquet.*ReadSchema: (.*)", plan) == [
        "struct<id:string,boardId:string>"
    ]


def test_report_scans_only_required_tables_and_columns(spark, small_dir):
    with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        health_plan = get_physical_plan(
            Models.over(spark, small_dir)["mart_manager_health"]
        )
        managers_plan = get_physical_plan(
            Models.over(spark, small_dir)["dim_managers"].select("current_plan")
        )
    assert set(re.findall(r"entries\.parquet.*ReadSchema: (.*)", health_plan)) == {
        "struct<boardId:string,employeeId:string,entryDate:string>",
        "struct<id:string,boardId:string,employeeId:string,entryDate:string>",
    }
    assert "EqualTo(role,manager)" in health_plan
    assert set(re.findall(r"(\w+)\.parquet", managers_plan)) == {
        "users",
        "subscriptions",
        "plan_pricing",
    }


@pytest.fixture
def long_plans(spark):
    with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def written_plans(monkeypatch, long_plans):
    """Capture the physical plan of every DataFrame written to a table or scratch file."""
    plans = []

    def write_parquet_spy(df, *args, **options):
        plans.append(get_physical_plan(df))
        return write_parquet(df, *args, **options)

    for module in (table, scratch):
        monkeypatch.setattr(module, "write_parquet", write_parquet_spy)
    return plans


def test_filters_are_pushed_down_through_salted_board_join(
    spark, small_dir, monkeypatch, long_plans
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    resolver = Models.over(spark, small_dir)
    joined_df = entries.add_manager_columns(
        resolver["stg_entries"], resolver["stg_boards"], resolver.hot_boards
    )
    assert "EqualTo(status,draft)" in get_physical_plan(
        joined_df.where("status = 'draft'")
    )
    assert "EqualTo(id,e1)" in get_physical_plan(
        resolver["int_entries_enriched"].where("entry_id = 'e1'")
    )


def test_hot_boards_are_computed_once_for_all_models(
    spark, small_dir, monkeypatch, long_plans
):
    hot_key_calls = []
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(
        registry,
        "hot_keys",
        lambda *args: hot_key_calls.append(args) or keys.hot_keys(*args),
    )
    model_dfs = Models.over(spark, small_dir).several(
        "dim_managers", "fct_entries", "mart_manager_health"
    )
    assert len(hot_key_calls) == 1
    assert get_physical_plan(model_dfs["dim_managers"]).count("entries.parquet") == 1


@pytest.mark.parametrize(
    ("row_id", "board"),
    [("id", "key"), ("id", "nullif(key, 'hot')"), ("if(key = 'hot', key, id)", "key")],
)
def test_board_join_handles_skew_from_hot_key_null_key_and_duplicates(
    spark, skewed, monkeypatch, row_id, board
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    null_exprs = (f"string(NULL) AS {name}" for name in list(ENTRIES.columns)[2:])
    entries_df = skewed.selectExpr(
        f"{row_id} AS id", f"{board} AS boardId", *null_exprs
    )
    boards_df = make_raw_df(spark, BOARDS, {"id": "hot", "managerId": "m"})
    resolver = Models(
        spark, DataFrameSource({"entries": entries_df, "boards": boards_df})
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = resolver["int_entries_enriched"]
        partition_sizes = (
            enriched_df.groupBy(F.spark_partition_id())
            .agg(*full_scan_aggregates(enriched_df))
            .collect()
        )
        assert max(row["count"] for row in partition_sizes) < 0.1 * ROW_COUNT
        staging_dfs = resolver.several("stg_entries", "stg_boards").values()
        with_duplicates_df = entries.add_manager_columns(
            *staging_dfs, resolver.hot_boards, has_copies=True
        )
        assert max_task_row_fraction(with_duplicates_df) < 0.15


@pytest.mark.parametrize("job", [loading.upsert_by_key, models.scd_users])
def test_table_is_read_without_shuffle_after_job_completes(spark, messy_dir, job):
    assert not re.search("Exchange|Join", get_physical_plan(job(spark, messy_dir)))


def test_scd_merge_reads_only_open_partition(
    spark, warehouse, messy_dir, written_plans
):
    merge_extracts(
        warehouse.table(SNAPSHOTS, "scd_users"),
        [ParquetSource(spark, messy_dir).read("users")] * 2,
    )
    assert re.search(r"PartitionFilters: \[.*_partition#\d+ = open", written_plans[-1])


@pytest.mark.parametrize(
    "query",
    [
        activity.recent_entries,
        metrics.metrics_trend_by_manager,
        analytics.team_participation,
    ],
)
def test_date_filter_is_pushed_down_to_raw_entries_scan(
    spark, small_dir, long_plans, query
):
    assert "GreaterThanOrEqual(entryDate,2024-" in get_physical_plan(
        query(spark, small_dir)
    )


def test_date_filter_prunes_monthly_partitions_of_fact_table(
    spark, warehouse, messy_dir, long_plans
):
    Models.over(spark, messy_dir).store("fct_entries", warehouse)
    request = Request(["team_entries"], start=date(2024, 5, 31))
    plan = get_physical_plan(
        compute_metrics(
            read_required_marts(warehouse, request), request, date(2024, 6, 30)
        )
    )
    assert re.search(r"PartitionFilters: \[.*_partition#\d+ >= 2024-05-01", plan)


def test_check_suite_computes_enriched_entries_once(spark, small_dir, written_plans):
    quality.check_suite(spark, small_dir)
    staging_test_scans = 1
    entry_row_scans = 1
    first_entry_scans = 1
    assert (
        "".join(written_plans).count("entries.parquet")
        == staging_test_scans + entry_row_scans + first_entry_scans
    )
