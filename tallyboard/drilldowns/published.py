"""Publish a single raw table, view or mart in isolation and read it back as a downstream consumer would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.clock import DEFAULT_CLOCK, Clock
from tallyboard.loading.landing import load_raw
from tallyboard.models.registry import Models
from tallyboard.plans.build import register_published_models
from tallyboard.sources.base import ParquetSource
from tallyboard.sources.landed import LandedSource
from tallyboard.storage.warehouse import Warehouse


def landed_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str = "boards",
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Load one source table into the raw layer and read it back by name, including the load timestamp."""
    warehouse = Warehouse.scratch(spark)
    load_raw(warehouse, ParquetSource(spark, source_dir), table_name, clock.now)
    return LandedSource(warehouse).read(table_name)


def published_view(
    spark: SparkSession,
    source_dir: str,
    model_name: str = "int_board_team_size",
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Register one model as a view, without materializing it, and read it through Spark SQL."""
    (view_name,) = register_published_models(
        Warehouse.scratch(spark), ParquetSource(spark, source_dir), clock, [model_name]
    )
    return spark.table(view_name)


def trial_table(
    spark: SparkSession,
    source_dir: str,
    model_name: str = "dim_teams",
    target: str = "dev",
) -> DataFrame:
    """Materialize one mart in a non-production target and read it back."""
    return Models.over(spark, source_dir).store(
        model_name, Warehouse.scratch(spark, target)
    )
