"""Checks on raw string data, before type casting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import distinct_sketch
from tallyboard.functions.text import is_malformed, quoted, sql_text
from tallyboard.operators.keys import union_by_name
from tallyboard.sources.tables import SourceTable

# Values that loaders produce when they serialize a null as a string.
NULL_LIKE_STRINGS = ("None", "nan", "NaT", "NULL")


def count_rows_per_id(raw_df: DataFrame) -> DataFrame:
    """Count the rows for each record ID in a raw table."""
    return raw_df.groupBy("id").agg(F.expr("count(*) AS copies"))


def find_malformed_values(
    raw_df: DataFrame, table: SourceTable, *key_columns: str
) -> DataFrame:
    """Return each distinct combination of key, column and `raw_value` that staging would reject."""
    malformed_exprs = ", ".join(
        f"if({is_malformed(name, data_type)}, struct('{name}' AS column_name, {name} AS raw_value), NULL)"
        for name, data_type in table.typed_columns.items()
    )
    return (
        raw_df.selectExpr(*key_columns, f"inline(array({malformed_exprs}))")
        .where("column_name IS NOT NULL")
        .distinct()
    )


def profile_columns(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per string column, to detect truncation, empty columns and stringified nulls.

    Each table is scanned once and only fixed-size aggregates are shuffled. `distinct_estimate` is the
    only approximate metric.
    """
    label_exprs, unpivoted_dfs = [], []
    for table, df in raw_tables.items():
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        values_df = df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, string_columns))})) AS (position, text)"
        )
        unpivoted_dfs.append(
            values_df.selectExpr(
                f"{len(label_exprs)} + position AS place", "1L AS cells", "text"
            )
        )
        label_exprs += [
            f"struct({sql_text(table)} AS table_name, {sql_text(name)} AS column_name)"
            for name in string_columns
        ]

    column_indexes_df = unpivoted_dfs[0].sparkSession.range(
        0, len(label_exprs), numPartitions=1
    )
    aggregates = {
        "row_count": F.expr("sum(cells)"),
        "null_count": F.expr("sum(cells) - count(text)"),
        "blank_count": F.expr("count_if(trim(text) = '')"),
        "null_word_count": F.expr(f"count_if(text IN {NULL_LIKE_STRINGS})"),
        "max_length": F.expr("bigint(max(length(text)))"),
        "distinct_estimate": F.hll_sketch_estimate(distinct_sketch("text")),
    }
    return (
        union_by_name(
            [
                *unpivoted_dfs,
                column_indexes_df.selectExpr("int(id) AS place", "0L AS cells"),
            ]
        )
        .groupBy("place")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("label", F.expr(f"array({', '.join(label_exprs)})[place]"))
        .select("label.*", *aggregates)
    )
