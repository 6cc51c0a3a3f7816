"""Register stored tables in the Spark catalog so that any metastore SQL client can query them by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyboard.functions.text import quoted, sql_text
from tallyboard.storage.table import CHANGE, REMOVED, Table, TableVersion

VIEW, TABLE = "view", "table"


def get_relation_type(spark: SparkSession, schema: str, name: str) -> str | None:
    """Return VIEW or TABLE for <schema>.<name>, or None if it does not exist."""
    full_name = qualified_name(schema, name)
    if not spark.catalog.tableExists(full_name):
        return None
    return VIEW if spark.catalog.getTable(full_name).tableType == "VIEW" else TABLE


def qualified_name(schema: str, name: str) -> str:
    return f"{quoted(schema)}.{quoted(name)}"


def create_or_replace_view(
    spark: SparkSession, schema: str, name: str, query: str
) -> None:
    """Define <schema>.<name> as a persistent view of `query`, creating the schema if needed."""
    # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
    command = (
        "ALTER"
        if _drop_conflicting_relation(spark, schema, name, keep=VIEW)
        else "CREATE"
    )
    spark.sql(f"{command} VIEW {qualified_name(schema, name)} AS {query}")


def register(table: Table, schema: str, name: str, as_table: bool) -> None:
    """Register the table's current version in the catalog as <schema>.<name>.

    With `as_table`, register an external table if the data is in a single directory, as it is between jobs.
    Otherwise register a view, whose updates every session sees without a REFRESH TABLE.
    """
    spark, current = table.spark, table.version()
    if not as_table or len(current.folders) != 1 or current.upserts:
        create_or_replace_view(
            spark, schema, name, _build_live_rows_sql(table, current)
        )
        return
    full_name = qualified_name(schema, name)
    location = sql_text(f"{table.path}/{current.folders[0]}")
    columns = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromJson(current.schema)
    ]
    schema_matches = get_relation_type(spark, schema, name) == TABLE and columns == [
        (column.name, column.dataType)
        for column in spark.catalog.listColumns(full_name)
    ]
    if _drop_conflicting_relation(
        spark, schema, name, keep=TABLE if schema_matches else None
    ):
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION {location}")
    else:
        columns_ddl = ", ".join(
            f"{quoted(column)} {data_type}" for column, data_type in columns
        )
        source_clause = (
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )
        spark.sql(f"CREATE TABLE {full_name} ({columns_ddl}) {source_clause}")


def _drop_conflicting_relation(
    spark: SparkSession, schema: str, name: str, keep: str | None
) -> bool:
    """Drop the catalog entry (never its data) unless its type is `keep`. Return whether an entry remains."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    relation_type = get_relation_type(spark, schema, name)
    full_name = qualified_name(schema, name)
    if relation_type and spark.catalog.getTable(full_name).tableType == "MANAGED":
        raise ValueError(f"{full_name} is a managed table that holds data of its own")
    if relation_type and relation_type != keep:
        spark.sql(f"DROP {relation_type} {full_name}")
    return relation_type is not None and relation_type == keep


def _build_live_rows_sql(table: Table, version: TableVersion) -> str:
    """Build the SQL equivalent of `Table.read`."""
    schema = StructType.fromJson(version.schema)
    columns = ", ".join(map(quoted, schema.names))

    def build_scan_sql(folders: Sequence[str], select_list: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM parquet.{quoted(f'{table.path}/{name}')}"
            for name in folders
        )

    null_columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    base_sql = (
        build_scan_sql(version.folders, columns)
        or f"SELECT {', '.join(null_columns)} WHERE false"
    )
    if not version.upserts:
        return base_sql
    key_columns = [quoted(name) for name in version.key]
    join_condition = " AND ".join(
        f"base.{name} <=> upserts.{name}" for name in key_columns
    )
    return f"""
        WITH base AS ({base_sql}), upserts AS ({build_scan_sql(version.upserts, "*")})
        SELECT * FROM base ANTI JOIN upserts ON {join_condition}
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(key_columns)} ORDER BY _version DESC) AS _position
              FROM upserts)
        WHERE _position = 1 AND {CHANGE} IS DISTINCT FROM '{REMOVED}'"""
