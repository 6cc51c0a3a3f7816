"""Registry of streaming jobs, keyed by the name of the live table that each maintains.

Each entry holds the input file schema and a function that starts the query. The function takes the
input stream, a model resolver for static inputs, and the keyword arguments `warehouse` and `schedule`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyboard.models.registry import Models
from tallyboard.sources.tables import (
    ENTRIES,
    PRICING_TABLE,
    SUBSCRIPTIONS,
    USAGE_EVENTS,
    USERS,
)
from tallyboard.streaming import changes, health, revenue, usage


def _start_usage_events(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    return usage.append_events(rows, **options)


def _start_usage_daily(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    return usage.track_daily_counts(rows, **options)


def _start_quota_alerts(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    return usage.alert_on_quota(rows, **options)


def _start_entries(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    return changes.merge_entry_changes(rows, models.source.read("entries"), **options)


def _start_user_history(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    return changes.track_user_history(rows, models.source.read("users"), **options)


def _start_manager_health(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    users = models["stg_users"]
    boards = models["stg_boards"]
    return health.track_manager_health(
        rows, users, boards, run_date=models.clock.today, **options
    )


def _start_current_mrr(rows: DataFrame, models: Models, **options) -> StreamingQuery:
    return revenue.track_current_mrr(rows, models[PRICING_TABLE], **options)


STREAMS = {
    "usage_events": (USAGE_EVENTS.raw_schema, _start_usage_events),
    "usage_daily": (USAGE_EVENTS.raw_schema, _start_usage_daily),
    "quota_alerts": (USAGE_EVENTS.raw_schema, _start_quota_alerts),
    "entries": (ENTRIES.change_schema, _start_entries),
    "user_history": (USERS.change_schema, _start_user_history),
    "manager_health": (ENTRIES.raw_schema, _start_manager_health),
    "current_mrr": (SUBSCRIPTIONS.raw_schema, _start_current_mrr),
}
