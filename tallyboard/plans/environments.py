"""Test a revenue change in one target environment and compare the results with another."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY
from tallyboard.models.registry import Models
from tallyboard.operators.keys import union_by_name
from tallyboard.sources.base import Source
from tallyboard.sources.tables import PRICING_TABLE
from tallyboard.storage.warehouse import MARTS, Warehouse


def build_revenue_mart(warehouse: Warehouse, source: Source) -> None:
    """Materialise the source's price list and the subscription fact table priced from it in one target."""
    resolver = Models(warehouse.spark, source)
    resolver.store(PRICING_TABLE, warehouse)
    resolver.store("fct_subscriptions", warehouse)


def summarise_revenue_by_target(warehouses: Iterable[Warehouse]) -> DataFrame:
    """Return the record count and MRR per plan from each target's stored subscription fact table."""
    subscriptions_df = union_by_name(
        warehouse.table(MARTS, "fct_subscriptions")
        .read()
        .selectExpr(
            "*",
            f"'{warehouse.target}' AS target",
            f"'{warehouse.schema(MARTS)}' AS schema_name",
        )
        for warehouse in warehouses
    )
    return subscriptions_df.groupBy("target", "schema_name", "plan").agg(
        F.expr("count(*) AS records"),
        F.expr(f"cast(sum(mrr_amount) AS {MONEY}) AS mrr"),
    )
