"""Spark SQL definitions of the staging and intermediate models, for persistent catalog views.

The catalog stores only a view's SQL text. Business rules reuse the DataFrame models' expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from tallyboard.clock import Clock
from tallyboard.models.entries import (
    FIRST_ENTRY_ORDER,
    ENRICHED_COLUMNS,
    IS_PUBLISHED,
    IS_SELF_ENTRY,
)
from tallyboard.models.staging import build_loaded_at_sql, build_staging_expressions
from tallyboard.models.subscriptions import CURRENT_COLUMNS, CURRENT_RECORD_ORDER
from tallyboard.sources.tables import PRICING_TABLE, SOURCE_TABLES

# Maps a raw table or model name to its catalog name.
NameResolver = Callable[[str], str]


def _build_first_per_key_sql(from_clause: str, key: str, order_by: str) -> str:
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS _position FROM {from_clause}"
    return f"(SELECT * EXCEPT (_position) FROM ({ranked_sql}) WHERE _position = 1)"


def build_view_sql(model_name: str, named: NameResolver, clock: Clock) -> str:
    """Return the SQL query that defines a view model."""
    if model_name in _INTERMEDIATE_SQL_BUILDERS:
        return _INTERMEDIATE_SQL_BUILDERS[model_name](named)
    table = SOURCE_TABLES[model_name.removeprefix("stg_")]
    return f"SELECT {', '.join(build_staging_expressions(table))}, {build_loaded_at_sql(clock)} FROM {named(table.name)}"


def _build_board_managers_sql(named: NameResolver) -> str:
    return f"(SELECT DISTINCT board_id, manager_id FROM {named('stg_boards')})"


def _build_board_team_size_sql(named: NameResolver) -> str:
    return f"""
        SELECT board_id, manager_id, count_if(user_id != manager_id) AS team_size
        FROM {_build_board_managers_sql(named)}
        LEFT JOIN (SELECT DISTINCT board_id, user_id FROM {named("stg_memberships")}) USING (board_id)
        GROUP BY board_id, manager_id"""


def _build_entries_enriched_sql(named: NameResolver) -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in FIRST_ENTRY_ORDER)
    first_entries_sql = _build_first_per_key_sql(
        f"{named('stg_entries')} WHERE {IS_PUBLISHED}", "employee_id", order_by
    )
    return f"""
        SELECT {", ".join(ENRICHED_COLUMNS)} FROM (
            SELECT *, {IS_SELF_ENTRY} AS is_self_entry, _first IS NOT NULL AS is_first_entry
            FROM {_build_first_per_key_sql(named("stg_entries"), "entry_id", "entry_id")}
            LEFT JOIN (SELECT entry_id, true AS _first FROM {first_entries_sql}) USING (entry_id)
            LEFT JOIN {_build_board_managers_sql(named)} USING (board_id))"""


def _build_subscriptions_current_sql(named: NameResolver) -> str:
    order_by = ", ".join(f"{expr} DESC NULLS LAST" for expr in CURRENT_RECORD_ORDER)
    current_records_sql = _build_first_per_key_sql(
        named("stg_subscriptions"), "user_id", f"{order_by}, subscription_id"
    )
    return f"SELECT {', '.join(CURRENT_COLUMNS)} FROM {current_records_sql} LEFT JOIN {named(PRICING_TABLE)} USING (plan)"


_INTERMEDIATE_SQL_BUILDERS = {
    "int_board_team_size": _build_board_team_size_sql,
    "int_entries_enriched": _build_entries_enriched_sql,
    "int_subscriptions_current": _build_subscriptions_current_sql,
}
