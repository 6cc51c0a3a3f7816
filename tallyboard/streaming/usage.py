"""Streaming jobs over the usage log: the typed event table, daily counts and quota alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.analytics.usage import (
    DEFAULT_QUOTA,
    HAS_USER_AND_TIMESTAMP,
    quota_quarter,
)
from tallyboard.functions.calendar import utc_day
from tallyboard.models.staging import apply_schema
from tallyboard.operators.keys import take_first_per_key, union_by_name
from tallyboard.sources.tables import USAGE_EVENTS
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import LIVE, Warehouse
from tallyboard.streaming.runner import (
    Schedule,
    build_batch_metadata,
    start_foreach_batch,
    is_batch_committed,
    start,
)

METERED_FEATURE = "ai_summary"

METER_KEY = ["user_id", "quarter_start"]


def _parse_events(raw_events: DataFrame) -> DataFrame:
    return apply_schema(raw_events, USAGE_EVENTS).withColumn(
        "event_date", utc_day("created_at")
    )


def read_committed_events(warehouse: Warehouse) -> DataFrame:
    """Read the events committed by `append_events`."""
    schema = "usage_event_id string, user_id string, feature string, created_at timestamp, event_date date"
    return warehouse.spark.read.schema(schema).parquet(
        warehouse.path(LIVE, "usage_events")
    )


def append_events(
    raw_events: DataFrame, warehouse: Warehouse, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Append each event exactly once, with typed columns and its UTC `event_date`."""
    events_df = _parse_events(raw_events).dropDuplicates(["usage_event_id"])
    writer = events_df.writeStream.format("parquet").option(
        "path", warehouse.path(LIVE, "usage_events")
    )
    return start(writer, warehouse, "usage_events", schedule)


def daily_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of exact event and user counts per UTC day and feature."""
    schema = "event_date date, feature string, event_count bigint, user_count bigint"
    return warehouse.table(LIVE, "usage_daily").create(schema)


def track_daily_counts(
    raw_events: DataFrame, warehouse: Warehouse, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Maintain the daily counts. A late-arriving event updates the counts for its event date.

    Structured Streaming does not support distinct aggregations, so each event is unpivoted into two rows,
    one for its event ID and one for its user ID. These are deduplicated and then counted, which
    partitions the state by ID instead of holding a set per day.
    """
    group_cols = ["event_date", "feature"]
    counts_df = (
        _parse_events(raw_events)
        .selectExpr(
            *group_cols,
            "stack(2, true, usage_event_id, false, user_id) AS (is_event, seen)",
        )
        .where("event_date IS NOT NULL AND seen IS NOT NULL")
        .dropDuplicates()
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(is_event) AS event_count"),
            F.expr("count_if(NOT is_event) AS user_count"),
        )
    )
    table = daily_counts_table(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, group_cols)

    return start(
        counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        "usage_daily",
        schedule,
    )


def alerts_table(warehouse: Warehouse) -> Table:
    """Return the alerts table: one row per user and quarter in which the quota was exceeded."""
    schema = "user_id string, quarter_start date, used bigint, breach_event_id string, breached_at timestamp"
    return warehouse.table(LIVE, "quota_alerts").create(schema)


def alert_on_quota(
    raw_events: DataFrame,
    warehouse: Warehouse,
    quota: int = DEFAULT_QUOTA,
    feature: str = METERED_FEATURE,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Write one alert when a user exceeds the quota, and update it as more events arrive.

    A usage meter per user and quarter stores the event count and only the earliest `quota` + 1 events,
    which is enough to recompute the breach when a late-arriving event moves it earlier.
    """
    alerts = alerts_table(warehouse)
    meters = warehouse.table(LIVE, "quota_meters").create(
        "user_id string, quarter_start date, used bigint,"
        " earliest array<struct<created_at: timestamp, usage_event_id: string>>"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = batch_df.select(*METER_KEY)
        if not is_batch_committed(meters, batch_id):
            updated_meters_df = _update_meters(
                meters.read_matching(affected_keys_df), batch_df, quota
            )
            meters.upsert(updated_meters_df, METER_KEY, build_batch_metadata(batch_id))
        breaches_df = (
            meters.read_matching(affected_keys_df)
            .where(f"used > {quota}")
            .selectExpr(
                *METER_KEY,
                "used",
                f"earliest[{quota}].usage_event_id AS breach_event_id",
                f"earliest[{quota}].created_at AS breached_at",
            )
        )
        alerts.upsert(breaches_df, METER_KEY)

    metered_events_df = (
        apply_schema(raw_events.where(F.col("feature") == feature), USAGE_EVENTS)
        .where(HAS_USER_AND_TIMESTAMP)
        .select("usage_event_id", "user_id", "created_at", quota_quarter())
        .dropDuplicates(["usage_event_id"])
    )
    return start_foreach_batch(
        metered_events_df, process_batch, warehouse, "quota_alerts", schedule
    )


def _update_meters(
    meters_df: DataFrame, new_events_df: DataFrame, quota: int
) -> DataFrame:
    counts_df = new_events_df.groupBy(*METER_KEY).agg(F.expr("count(*) AS used"))
    earliest_df = take_first_per_key(
        new_events_df, METER_KEY, ["created_at", "usage_event_id"], quota + 1
    )
    candidates_df = earliest_df.selectExpr(
        *METER_KEY, "array(struct(created_at, usage_event_id)) AS earliest"
    )
    return (
        union_by_name([meters_df, counts_df, candidates_df])
        .groupBy(*METER_KEY)
        .agg(
            F.expr("sum(used) AS used"),
            F.expr(
                f"slice(sort_array(flatten(collect_list(earliest))), 1, {quota + 1}) AS earliest"
            ),
        )
    )
