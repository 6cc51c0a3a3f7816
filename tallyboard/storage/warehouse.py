"""Access to the tables and views of a deployment target, such as prod or dev."""

from __future__ import annotations

import re
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyboard.session import run_concurrently
from tallyboard.storage.catalog import qualified_name, register
from tallyboard.storage.files import Folder
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import READER_GRACE_PERIOD, Table

PRODUCTION = "prod"

RAW = "raw"
SEEDS = "seeds"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
SNAPSHOTS = "snapshots"
QUARANTINE = "quarantine"
AUDIT = "audit"
SCREENED = "screened"
LIVE = "live"
MIRROR = "mirror"
ML = "ml"

TABLE_LAYERS = (
    RAW,
    SEEDS,
    STAGING,
    MARTS,
    SNAPSHOTS,
    QUARANTINE,
    AUDIT,
    SCREENED,
    LIVE,
    MIRROR,
    ML,
)

_IDENTIFIER_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(_IDENTIFIER_PATTERN, name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name


class Warehouse:
    """Manages tables stored at <root>/<schema>/<name>. Schemas are created with their first table.

    Targets can share a root: each has its own schemas, so development builds are isolated from production.
    With `in_catalog`, every table commit also updates <schema>.<name> in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = PRODUCTION,
        default_schema: str = "default",
        in_catalog: bool = False,
        reader_grace: timedelta = READER_GRACE_PERIOD,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = _validate_identifier(target)
        self.default_schema = _validate_identifier(default_schema)
        self.in_catalog = in_catalog
        self.reader_grace = reader_grace
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, target: str = PRODUCTION, **options: Any
    ) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, ScratchSpace(spark).new_path(), target, **options)

    def schema(self, layer: str | None) -> str:
        """Return <layer> for prod, <target>_<layer> for other targets, or the default schema if `layer` is None."""
        if layer is None:
            return self.default_schema
        return _validate_identifier(
            layer if self.target == PRODUCTION else f"{self.target}_{layer}"
        )

    def path(self, layer: str | None, name: str) -> str:
        """Return the storage path of a table, fitted model or streaming checkpoint."""
        return f"{self.root}/{self.schema(layer)}/{_validate_identifier(name)}"

    def table(self, layer: str | None, name: str) -> Table:
        """Return a handle to a table in this target, whether or not it exists yet."""
        path = self.path(layer, name)
        if path not in self._tables:
            on_change = partial(self.register, layer, name) if self.in_catalog else None
            self._tables.setdefault(
                path, Table(self.spark, path, on_change, self.reader_grace)
            )
        return self._tables[path]

    def register(self, layer: str | None, name: str) -> str:
        """Register a table in the catalog and return its qualified name. Marts use external tables where possible."""
        register(
            self.table(layer, name), self.schema(layer), name, as_table=layer == MARTS
        )
        return qualified_name(self.schema(layer), name)

    def stored_tables(self) -> dict[tuple[str, str], Table]:
        """Return every table in this target that has a directory in storage, keyed by layer and name."""
        folders = {
            layer: Folder(self.spark, f"{self.root}/{self.schema(layer)}")
            for layer in TABLE_LAYERS
        }
        candidates = (
            (layer, name)
            for layer, folder in folders.items()
            for name in folder.names("*")
        )
        return {
            (layer, name): self.table(layer, name)
            for layer, name in candidates
            if re.fullmatch(_IDENTIFIER_PATTERN, name)
        }

    def publish_view(self, layer: str | None, name: str, df: DataFrame) -> str:
        """Register `df` as the temporary view <schema>__<name> and return the view name."""
        view_name = f"{self.schema(layer)}__{_validate_identifier(name)}"
        df.createOrReplaceTempView(view_name)
        return view_name

    def compact(self) -> None:
        """Compact the modified tables. Call at the end of a job that upserts, so later readers avoid merge-on-read."""
        run_concurrently(
            self.spark,
            Table.compact,
            [table for table in self._tables.values() if table.was_changed],
        )

    def discard_replaced(self) -> None:
        """Delete unreferenced data that was written through this instance."""
        for table in self._tables.values():
            table.discard_replaced()
