"""The data source interface used by loads and builds, and its basic implementations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class Source(ABC):
    """A set of tables that can be read by name."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the full table."""

    def row_count(self, table: str) -> int | None:
        """Return the row count reported by the source, or None if it is unavailable without a scan."""
        return None

    def broken_lines(self, table: str) -> DataFrame | None:
        """Return the corrupt records that `read` skips, or None if the format has no line-level corruption."""
        return None

    def has_copies(self, table: str) -> bool:
        """Return whether the table may contain duplicate records."""
        return True


@dataclass(frozen=True)
class ParquetSource(Source):
    """Reads each table from <name>.parquet in a directory."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        # Infer the schema from the files: an explicit schema would silently read a missing column as nulls.
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


@dataclass(frozen=True)
class DataFrameSource(Source):
    """Serves tables from existing DataFrames. Any other table is read from `fallback`."""

    frames: Mapping[str, DataFrame]
    fallback: Source | None = None

    def read(self, table: str) -> DataFrame:
        return (
            self.fallback.read(table) if self._passes_on(table) else self.frames[table]
        )

    def row_count(self, table: str) -> int | None:
        return self.fallback.row_count(table) if self._passes_on(table) else None

    def broken_lines(self, table: str) -> DataFrame | None:
        return self.fallback.broken_lines(table) if self._passes_on(table) else None

    def _passes_on(self, table: str) -> bool:
        return self.fallback is not None and table not in self.frames
