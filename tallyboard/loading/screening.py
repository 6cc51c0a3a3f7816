"""Validate the extracts against the staging assertions and split them into valid and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.keys import (
    INPUT_PARTITION_ID_SQL,
    broadcast_if_small,
    broadcast_or_salted_join,
    union_by_name,
)
from tallyboard.quality.assertions import Assertion
from tallyboard.quality.suite import get_assertions_by_check
from tallyboard.session import run_concurrently
from tallyboard.sources.base import DataFrameSource, Source
from tallyboard.sources.tables import SOURCE_TABLES, SourceTable
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.warehouse import QUARANTINE, SCREENED, Warehouse


def _get_staging_assertions(table_name: str, check: str) -> list[Assertion]:
    return [
        assertion
        for assertion in get_assertions_by_check(check)
        if assertion.model == f"stg_{table_name}"
    ]


def _find_rejected_ids(
    raw_df: DataFrame, table: SourceTable, screened_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `id` and first `reason` of each failing record. Row-level checks precede the duplicate check."""
    not_null, relationships, accepted_values = (
        _get_staging_assertions(table.name, c)
        for c in ("not_null", "relationships", "accepted_values")
    )
    df = raw_df.selectExpr(
        *(f"{name} AS {table.staged_name(name)}" for name in table.columns)
    )
    for relationship in relationships:
        parent_df = screened_dfs[relationship.parent.removeprefix("stg_")]
        parent_keys_df = parent_df.selectExpr(
            f"id AS {relationship.column}", f"true AS {relationship.column}_found"
        )
        df = broadcast_or_salted_join(
            df,
            parent_keys_df,
            relationship.column,
            spread_by=[table.key, INPUT_PARTITION_ID_SQL],
        )

    failure_conditions = {
        "null_reference": [assertion.counted for assertion in not_null],
        "orphan": [
            f"{relationship.counted} AND {relationship.column}_found IS NULL"
            for relationship in relationships
        ],
        "bad_value": [assertion.counted for assertion in accepted_values],
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, conditions in failure_conditions.items()
        for condition in conditions
    )
    return (
        df.selectExpr(f"{table.key} AS id", f"CASE {when_clauses} END AS fault")
        .groupBy("id", "fault")
        .count()
        .where("fault IS NOT NULL OR count > 1")
        .selectExpr("id", "coalesce(fault, 'repeated_row') AS reason")
    )


def screen(warehouse: Warehouse, source: Source) -> Source:
    """Overwrite the screened and quarantine tables of each source table, and return the screened tables.

    If a record lacks a required value, references a missing or rejected parent, or has a value that is
    not accepted, all of its rows are removed. A record that is only duplicated keeps one row. Each removed
    row is quarantined in full with its `reason`, so the two tables together contain the entire input.
    """
    screened_dfs: dict[str, DataFrame] = {}

    def screen_table(name: str) -> DataFrame:
        raw_df = source.read(name)
        screened_table = warehouse.table(SCREENED, name)
        with ScratchSpace(warehouse.spark) as scratch:
            # Materialize the ids so their size is known: a small set is broadcast, avoiding a shuffle of full rows.
            rejected_ids = scratch.keep(
                _find_rejected_ids(raw_df, SOURCE_TABLES[name], screened_dfs)
            )
            valid_df, flagged_df = (
                broadcast_or_salted_join(
                    raw_df,
                    rejected_ids,
                    "id",
                    spread_by=[INPUT_PARTITION_ID_SQL],
                    how=how,
                )
                for how in ("anti", "inner")
            )
            # Materialized row ids distinguish duplicates, so one can be kept without shuffling them all to one partition.
            numbered_df = scratch.keep(
                flagged_df.withColumn("_row", F.monotonically_increasing_id())
            )
            duplicate_groups = numbered_df.where("reason = 'repeated_row'").groupBy(
                "id"
            )
            retained_row_ids = broadcast_if_small(
                duplicate_groups.agg(F.expr("min(_row) AS _row")).select("_row")
            )
            warehouse.table(QUARANTINE, name).replace(
                numbered_df.join(retained_row_ids, "_row", "anti").drop("_row")
            )
            screened_table.replace(
                valid_df.unionByName(
                    numbered_df.join(retained_row_ids, "_row", "semi").drop(
                        "_row", "reason"
                    )
                )
            )
        return screened_table.read()

    child_tables = [
        name for name in SOURCE_TABLES if _get_staging_assertions(name, "relationships")
    ]
    for names in (
        [name for name in SOURCE_TABLES if name not in child_tables],
        child_tables,
    ):
        screened_dfs.update(run_concurrently(warehouse.spark, screen_table, names))
    return DataFrameSource(screened_dfs, fallback=source)


def read_quarantine_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per record quarantined by the last `screen` run, across all tables."""
    quarantined_df = union_by_name(
        warehouse.table(QUARANTINE, name)
        .read()
        .selectExpr(f"'{name}' AS table_name", "id", "reason")
        for name in SOURCE_TABLES
    )
    return quarantined_df.groupBy("table_name", "id", "reason").agg(
        F.expr("count(*) AS rows_quarantined")
    )
