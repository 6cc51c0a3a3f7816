"""Monthly recurring revenue (MRR) per plan, updated incrementally as subscription records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.functions.numbers import sum_money
from tallyboard.models.staging import apply_schema
from tallyboard.models.subscriptions import (
    get_current_subscriptions,
    enrich_current_subscriptions,
)
from tallyboard.operators.keys import union_by_name
from tallyboard.sources.tables import SUBSCRIPTIONS
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import LIVE, Warehouse
from tallyboard.streaming.runner import (
    Schedule,
    build_batch_metadata,
    start_foreach_batch,
    is_batch_committed,
    get_last_batch_id,
)

# Columns needed to rank a user's subscriptions and price the current one.
RECORD_COLUMNS = (
    "user_id",
    "subscription_id",
    "plan",
    "billing_cycle",
    "status",
    "is_complimentary",
    "current_period_end",
    "updated_at",
)


def plan_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of subscriber counts and current MRR per plan."""
    schema = "current_plan string, subscribers bigint, paying_subscribers bigint, current_mrr decimal(18,2)"
    return warehouse.table(LIVE, "current_mrr").create(schema)


def track_current_mrr(
    raw_subscriptions: DataFrame,
    pricing: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain each user's current subscription and update the per-plan totals after every batch.

    Totals are fully recomputed when the stream starts, using the prices at that time. Each batch then
    applies only the deltas for its own subscribers, using the batch ID to make the write idempotent.
    """
    subscriptions_df = apply_schema(
        raw_subscriptions.where("user_id IS NOT NULL"), SUBSCRIPTIONS
    ).select(*RECORD_COLUMNS)
    current_table = warehouse.table(LIVE, "current_subscriptions").create(
        subscriptions_df.schema
    )
    totals_table = plan_totals_table(warehouse)
    totals_table.replace(
        _sum_plan_deltas(_compute_plan_deltas(current_table.read(), pricing, 1)),
        build_batch_metadata(get_last_batch_id(current_table)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = current_table.read_matching(batch_df.select("user_id"))
        current_df = get_current_subscriptions(batch_df.unionByName(existing_df))
        # Update the totals first: the upsert overwrites the old records whose values must be subtracted.
        if not is_batch_committed(totals_table, batch_id):
            totals_and_deltas_df = union_by_name(
                [
                    totals_table.read(),
                    _compute_plan_deltas(current_df, pricing, 1),
                    _compute_plan_deltas(existing_df, pricing, -1),
                ]
            )
            totals_table.replace(
                _sum_plan_deltas(totals_and_deltas_df), build_batch_metadata(batch_id)
            )
        current_table.upsert(current_df, ["user_id"], build_batch_metadata(batch_id))

    return start_foreach_batch(
        subscriptions_df, process_batch, warehouse, "current_mrr", schedule
    )


def _compute_plan_deltas(
    subscriptions_df: DataFrame, pricing: DataFrame, sign: int
) -> DataFrame:
    return enrich_current_subscriptions(subscriptions_df, pricing).selectExpr(
        "current_plan",
        f"{sign}L AS subscribers",
        f"if(is_paying, {sign}L, 0L) AS paying_subscribers",
        f"{sign} * mrr_amount AS current_mrr",
    )


def _sum_plan_deltas(deltas_df: DataFrame) -> DataFrame:
    count_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("subscribers", "paying_subscribers")
    )
    totals_df = deltas_df.groupBy("current_plan").agg(
        *count_exprs, sum_money("current_mrr").alias("current_mrr")
    )
    return totals_df.where("subscribers > 0")
