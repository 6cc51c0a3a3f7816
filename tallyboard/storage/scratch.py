"""Temporary storage in the checkpoint directory shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tallyboard.storage.files import Folder, WriteResult, write_parquet


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyboard-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """Materialises intermediate results as Parquet to truncate lineage and survive executor loss.

    As a context manager, it deletes its files on exit. Otherwise the files are kept, so that
    results can be read later.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove_own()

    def new_path(self) -> str:
        """Return a unique path for a directory that does not exist yet."""
        return self._folder / self._folder.new_subfolder("tallyboard")

    def write(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Write `df` to scratch storage, observing the aggregate `metrics` during the write."""
        return write_parquet(df, self.new_path(), metrics)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise `df` so that it can be read repeatedly without recomputation."""
        return self.write(df).rows


def run_with_scratch_space(
    spark: SparkSession, job: Callable[[ScratchSpace], DataFrame]
) -> DataFrame:
    """Run `job`, materialise its result in the checkpoint directory, and delete its intermediate files."""
    with ScratchSpace(spark) as scratch:
        return ScratchSpace(spark).keep(job(scratch))
