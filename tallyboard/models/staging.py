"""Staging layer: rename and cast the string columns of raw tables, one output row per input row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.clock import Clock
from tallyboard.functions.text import is_malformed, parse_or_fail, parse_or_null
from tallyboard.sources.tables import TEXT, SourceTable

LOADED_AT = "_loaded_at"


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns required for staging."""


def build_staging_expressions(
    table: SourceTable, parse: Callable[[str, str], str] = parse_or_fail
) -> list[str]:
    """Return SQL expressions that parse and rename each of the table's declared columns."""

    def build_column_sql(name: str, data_type: str) -> str:
        value_sql = name if data_type == TEXT else parse(name, data_type)
        staged_name = table.staged_name(name)
        # A redundant alias can prevent Spark from reusing a shuffle exchange shared by two branches.
        return (
            value_sql if value_sql == staged_name else f"{value_sql} AS {staged_name}"
        )

    return [
        build_column_sql(name, data_type) for name, data_type in table.columns.items()
    ]


def build_loaded_at_sql(clock: Clock) -> str:
    """Return the SQL expression for `_loaded_at`, the last column of every staging model."""
    return f"TIMESTAMP '{clock.now.isoformat()}' AS {LOADED_AT}"


def _rename_and_parse(
    raw_df: DataFrame,
    table: SourceTable,
    parse: Callable[[str, str], str],
    extra_exprs: Sequence[str],
) -> DataFrame:
    raw_columns = set(raw_df.columns)
    missing_columns = [name for name in table.columns if name not in raw_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"raw {table.name} lacks {', '.join(missing_columns)}"
        )
    return raw_df.selectExpr(*build_staging_expressions(table, parse), *extra_exprs)


def apply_schema(raw_df: DataFrame, table: SourceTable, *extra_exprs: str) -> DataFrame:
    """Select the table's declared columns, renamed and parsed, followed by the SQL in `extra_exprs`.

    Undeclared columns are ignored. A missing column raises immediately, and a malformed value raises
    when it is evaluated; neither is silently converted to null.
    """
    return _rename_and_parse(raw_df, table, parse_or_fail, extra_exprs)


def build_staging_model(
    raw_df: DataFrame, table: SourceTable, clock: Clock
) -> DataFrame:
    """Apply the table's schema and add the load timestamp from `clock`. Duplicates are preserved."""
    return apply_schema(raw_df, table, build_loaded_at_sql(clock))


def malformed(table: SourceTable) -> Column:
    """Return a predicate matching raw rows with a value that staging cannot parse."""
    return F.expr(
        " OR ".join(
            is_malformed(name, data_type)
            for name, data_type in table.typed_columns.items()
        )
    )


def apply_schema_dropping_malformed(
    raw_df: DataFrame, table: SourceTable, *extra_exprs: str
) -> DataFrame:
    """Like `apply_schema`, but drop malformed rows, for loads that quarantine them and continue."""
    # Spark may evaluate a downstream filter before this one, so parsing must never raise.
    return _rename_and_parse(
        raw_df.where(~malformed(table)), table, parse_or_null, extra_exprs
    )
