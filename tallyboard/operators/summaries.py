"""Per-table summary statistics for multiple tables, computed in a single job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.keys import union_by_name


def summarise_tables(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Return `table_name`, `row_count` and `aggregates` for each table, including empty tables.

    Columns missing from a table are filled with null, so the aggregates must ignore nulls.
    """
    spark = next(iter(tables.values())).sparkSession
    table_names = F.explode(F.lit(list(tables))).alias("table_name")
    placeholders_df = spark.range(0, 1, numPartitions=1).select(
        table_names, F.expr("0L AS _rows")
    )
    tagged_dfs = (
        df.selectExpr(
            f"'{name}' AS table_name", "1L AS _rows", *(["*"] if aggregates else [])
        )
        for name, df in tables.items()
    )
    return (
        union_by_name([placeholders_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.expr("sum(_rows) AS row_count"), *aggregates)
    )
