"""Reporting hierarchies and customer accounts derived from the board membership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import sum_money
from tallyboard.models.managers import IS_MANAGER
from tallyboard.operators.graph import connected_components, nearest_roots
from tallyboard.operators.keys import broadcast_or_salted_join
from tallyboard.storage.scratch import ScratchSpace


def build_reporting_edges(users: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct edges from team member (`src`) to manager (`dst`) where both exist in `users`."""
    user_ids = users.select("user_id").distinct()
    edges = members.selectExpr("user_id AS src", "manager_id AS dst")
    for endpoint in ("src", "dst"):
        edges = broadcast_or_salted_join(
            edges,
            user_ids.toDF(endpoint),
            endpoint,
            spread_by=["src", "dst"],
            how="left_semi",
        )
    return edges.distinct()


def reporting_chain(
    users: DataFrame, members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each user's nearest root in the reporting hierarchy, depth and direct report count.

    A user with no manager is their own root. The root is null if all upward paths end in cycles.
    """
    edges = scratch.keep(build_reporting_edges(users, members))
    roots = nearest_roots(edges, scratch).selectExpr(
        "node AS user_id", "root", "depth", "true AS has_manager"
    )
    report_counts = edges.groupBy(F.expr("dst AS user_id")).count()
    return (
        users.select("user_id")
        .distinct()
        .join(roots, "user_id", "left")
        .join(report_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "if(has_manager, root, user_id) AS top_user_id",
            "int(if(has_manager, depth, 0)) AS depth",
            "coalesce(count, 0) AS direct_reports",
        )
    )


def account_clusters(
    users: DataFrame,
    members: DataFrame,
    current_subscriptions: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each user's account (their connected component in the reporting graph) with its size and MRR."""
    components = connected_components(build_reporting_edges(users, members), scratch)
    user_components = scratch.keep(
        users.selectExpr("user_id", f"{IS_MANAGER} AS is_manager")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(current_subscriptions.select("user_id", "mrr_amount"), "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    accounts = user_components.groupBy("component").agg(
        F.expr("min(user_id) AS account_id"),
        F.expr("count(*) AS account_users"),
        F.expr("count_if(is_manager) AS account_managers"),
        sum_money("mrr_amount").alias("account_mrr"),
    )
    user_accounts = broadcast_or_salted_join(
        user_components.select("user_id", "component"),
        accounts,
        "component",
        spread_by=["user_id"],
    )
    return user_accounts.drop("component")
