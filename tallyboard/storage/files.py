"""Parquet writes and small-file I/O on the file system that Spark is configured to use."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class Folder:
    """A directory on a Hadoop file system. An instance can delete only the paths it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subdirectory name and track it for cleanup."""
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(name)
        return name

    def remove_own(self, keep: Iterable[str] = ()) -> None:
        """Delete the subdirectories and files created by this instance, except those in `keep`."""
        self.remove_if_own(self._made - set(keep))

    def remove_if_own(self, names: Iterable[str]) -> None:
        """Delete the named subdirectories and files, skipping any not created by this instance."""
        for name in self._made.intersection(names):
            self._fs.delete(self._hadoop_path(self / name), True)
            self._made.discard(name)

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern. Hadoop returns them sorted."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, or None, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, contents: Any) -> None:
        """Create a small JSON file."""
        self.create(name, json.dumps(contents).encode())

    def create(self, name: str, contents: bytes) -> None:
        """Atomically create a small file. Raise FileExistsError if it already exists."""
        temp_path = self._hadoop_path(self / f"_draft-{uuid4().hex}")
        final_path = self._hadoop_path(self / name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self / name)
        self._made.add(name)


@dataclass(frozen=True)
class WriteResult:
    """The result of a Parquet write, including the metrics observed during it."""

    source: DataFrame
    path: str
    count: int
    measures: Mapping[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """A DataFrame that reads the written files."""
        return self.source.sparkSession.read.schema(self.source.schema).parquet(
            self.path
        )


def write_parquet(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    by: str | None = None,
    codec: str | None = None,
) -> WriteResult:
    """Write `df` to a new directory, optionally partitioned `by` a column, and observe its row count and `metrics`."""
    observation = Observation()
    aggregates = [value.alias(name) for name, value in metrics.items()]
    observed_df = df.observe(observation, F.expr("count(*) AS _count"), *aggregates)
    observed_df.write.parquet(path, partitionBy=by, compression=codec)
    metric_values = dict(observation.get)
    return WriteResult(df, path, metric_values.pop("_count"), metric_values)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of run metadata, without using a Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), ArrayType(row_type)
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
