"""Column expressions for monetary sums, ratios and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# 2^14 registers per sketch give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def sum_money(amount: str, where: str = "true") -> Column:
    """Sum `amount` over the rows matching `where`, returning 0.00 if there are none."""
    return F.expr(f"cast(coalesce(sum(if({where}, {amount}, NULL)), 0) AS {MONEY})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is zero or null."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def distinct_sketch(value_sql: str) -> Column:
    """Aggregate the non-null values of a SQL expression into a mergeable HyperLogLog sketch."""
    # Hash each value first because hll_sketch_agg ignores empty strings.
    return F.expr(
        f"hll_sketch_agg(if({value_sql} IS NULL, NULL, xxhash64({value_sql})), {HLL_LG_CONFIG_K})"
    )
