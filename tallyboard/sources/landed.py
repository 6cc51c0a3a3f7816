"""Reader for source data that has already been loaded into the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyboard.sources.base import Source
from tallyboard.sources.tables import PRICING_TABLE
from tallyboard.storage.warehouse import RAW, SEEDS, Warehouse


@dataclass(frozen=True)
class LandedSource(Source):
    """Reads the most recently loaded raw tables and pricing seed.

    A target falls back to production for any table it has not loaded, so a development build needs no load.
    """

    warehouse: Warehouse

    def read(self, table: str) -> DataFrame:
        return self.holder_of(table).table(_get_layer(table), table).read()

    def holder_of(self, table: str) -> Warehouse:
        """Return the current target's warehouse if it has the table, otherwise the production warehouse."""
        exists_in_target = self.warehouse.table(_get_layer(table), table).exists()
        return (
            self.warehouse
            if exists_in_target
            else Warehouse(self.warehouse.spark, self.warehouse.root)
        )


def _get_layer(table: str) -> str:
    return SEEDS if table == PRICING_TABLE else RAW
