"""Reader for tables exported as paginated JSON Lines files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.base import Source
from tallyboard.sources.tables import SOURCE_TABLES

CORRUPT_RECORD_COLUMN = "_broken_line"


@dataclass(frozen=True)
class JsonExportSource(Source):
    """Reads each table from its own subdirectory of JSON Lines files, using the declared schema.

    Missing fields are read as null and unknown fields are ignored. Lines that are not JSON objects are
    skipped by `read` and returned by `broken_lines`.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return (
            self._lines(table)
            .where(f"{CORRUPT_RECORD_COLUMN} IS NULL AND id IS NOT NULL")
            .drop(CORRUPT_RECORD_COLUMN)
        )

    def broken_lines(self, table: str) -> DataFrame:
        """Return the `file_name` and text of each `line` that cannot be parsed or has no id."""
        fields = ", ".join(SOURCE_TABLES[table].columns)
        return (
            self._lines(table)
            .where(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL OR id IS NULL")
            .selectExpr(
                "_metadata.file_name",
                f"coalesce({CORRUPT_RECORD_COLUMN}, to_json(struct({fields}))) AS line",
            )
        )

    def _lines(self, table: str) -> DataFrame:
        return self.spark.read.json(
            f"{self.folder}/{table}",
            schema=SOURCE_TABLES[table].raw_schema.add(CORRUPT_RECORD_COLUMN, "string"),
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
