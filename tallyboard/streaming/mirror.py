"""Change data capture (CDC) mirror of the source, propagating changes and deletions to the history and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.clock import Clock
from tallyboard.functions.numbers import MONEY
from tallyboard.functions.text import parse_or_fail
from tallyboard.loading.change_feed import (
    RECORD_KEY,
    Records,
    build_change_feed,
    get_table_changes,
)
from tallyboard.operators.keys import union_by_name
from tallyboard.plans.mart_updates import (
    HEALTH_MART_NAME,
    MART_NAMES,
    build_missing_marts,
    update_marts,
)
from tallyboard.sources.base import Source
from tallyboard.sources.changes import CHANGE_TABLES, DELETIONS_TABLE, DELETIONS_SCHEMA
from tallyboard.sources.tables import INSTANT, SOURCE_TABLES
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.warehouse import MARTS, MIRROR, Warehouse
from tallyboard.streaming.changes import merge_user_versions, initialize_user_history
from tallyboard.streaming.runner import (
    Schedule,
    start_foreach_batch,
    read_parquet_stream,
)


def read_change_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from a directory with one subdirectory per change table and one for deletions."""
    schemas = {
        change_table: SOURCE_TABLES[table].change_schema
        for table, change_table in CHANGE_TABLES.items()
    }
    schemas[DELETIONS_TABLE] = DELETIONS_SCHEMA
    return build_change_feed(
        {
            name: read_parquet_stream(
                spark, f"{input_dir}/{name}", schemas[name], files_per_batch
            )
            for name in schemas
        }
    )


def mirror_changes(
    feed: DataFrame,
    origin: Source,
    warehouse: Warehouse,
    clock: Clock,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain the current records, the user history and the target's five marts, bootstrapping from `origin`.

    A deleted record is restored only by a change from a later extract, regardless of arrival order. A deleted
    user's last version is closed at the deletion time. Deletions do not cascade. The stream must be the
    only writer of the marts, so use a separate target if they are also built daily.
    """
    records = Records(warehouse, origin, MIRROR)
    records.store(CHANGE_TABLES)
    history_table = initialize_user_history(
        warehouse.table(MIRROR, "user_history"), origin.read("users")
    )
    if warehouse.table(MARTS, HEALTH_MART_NAME).exists():
        update_marts(records, clock)
    build_missing_marts(records, clock)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records.merge(batch_df, clock)
        with ScratchSpace(warehouse.spark) as scratch:
            user_states_df = records.ledger.read_matching(
                batch_df.where("table_name = 'users'").select(*RECORD_KEY)
            )
            end_times_df = user_states_df.selectExpr(
                "id AS user_id", f"{parse_or_fail('deleted_at', INSTANT)} AS ended_at"
            )
            merge_user_versions(
                history_table,
                get_table_changes(batch_df, "users"),
                scratch.keep(end_times_df),
            )
        update_marts(records, clock)

    return start_foreach_batch(feed, process_batch, warehouse, "mirror", schedule)


def find_remaining_user_data(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Summarize the data remaining for each `user_id` in the mirror's current users, its history and the marts."""
    marts = {name: warehouse.table(MARTS, name).read() for name in MART_NAMES}
    user_data_dfs = [
        user_ids.selectExpr("user_id", "true AS is_asked"),
        warehouse.table(MIRROR, "users")
        .read()
        .selectExpr("id AS user_id", "true AS is_current"),
        warehouse.table(MIRROR, "user_history")
        .read()
        .select("user_id", "valid_from", "valid_to"),
        marts["fct_entries"].selectExpr(
            "employee_id AS user_id", "entry_id", "is_first_entry"
        ),
        marts["dim_teams"].selectExpr("manager_id AS user_id", "board_id"),
        marts["fct_subscriptions"].select("user_id", "mrr_amount"),
        marts["dim_managers"].selectExpr(
            "manager_id AS user_id", "current_plan", "team_size", "entry_count"
        ),
        marts[HEALTH_MART_NAME].selectExpr("manager_id AS user_id", "health_status"),
    ]
    agg_exprs = [
        "count(is_current) = 0 AS is_deleted",
        "count(valid_from) AS versions",
        "max_by(valid_to, valid_from) AS closed_at",
        "count(entry_id) AS own_entries",
        "max(if(is_first_entry, entry_id, NULL)) AS first_entry_id",
        "count(board_id) AS teams",
        f"cast(coalesce(sum(mrr_amount), 0) AS {MONEY}) AS mrr",
        *(
            f"max({name}) AS {name}"
            for name in ("current_plan", "team_size", "entry_count", "health_status")
        ),
        "bool_or(is_asked) AS is_asked",
    ]
    return (
        union_by_name(user_data_dfs)
        .groupBy("user_id")
        .agg(*map(F.expr, agg_exprs))
        .where("is_asked")
        .drop("is_asked")
    )
