"""Run NumPy and Arrow code in Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyboard.llm.arrays import chunk_by_size, find_run_offsets
from tallyboard.storage.files import Folder
from tallyboard.storage.scratch import get_checkpoint_dir

# Text is processed in chunks of this size. A chunk's intermediate arrays can use up to 20 times as much memory.
CHUNK_BYTES = 2 * 1024 * 1024

# Maximum size of an Arrow batch sent by the JVM, unless the session overrides it. Does not affect results.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 15 * 1024 * 1024

Columns = Sequence[np.ndarray | pa.Array | list]


def _set_default_batch_size(spark: SparkSession) -> None:
    _ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which would otherwise be unavailable to NumPy for the worker's lifetime."""
    pa.default_memory_pool().release_unused()


@cache
def _ship_package(context: SparkContext) -> None:
    """Make this package importable on the executors without installing it there."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if context.master.startswith("local"):
        python_path = context.environment.get("PYTHONPATH")
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [str(package_dir.parent), python_path])
        )
    elif (
        package_dir.is_dir()
    ):  # Otherwise it runs from an archive that spark-submit has already distributed.
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, get_checkpoint_dir(spark))
        archive_name = f"tallyboard-{uuid4().hex}.zip"
        folder.create(archive_name, archive.getvalue())
        context.addPyFile(folder / archive_name)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It must yield lists of columns in `schema` order."""
    _set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing the offsets of the group boundaries.

    This handles many small groups more efficiently than applyInArrow, which makes one call per group.
    The keys must be numeric, and each group must fit in memory.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk in split_batch_evenly(batch):
                buffered = pa.concat_batches([*pending, chunk])
                group_starts = find_run_offsets(
                    *(buffered[key].to_numpy() for key in keys)
                )[:-1]
                if group_starts[-1]:
                    yield from func(buffered.slice(0, group_starts[-1]), group_starts)
                pending = [buffered.slice(group_starts[-1])]
        for last_group in pending:
            yield from func(last_group, np.array([0, last_group.num_rows]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to chunks of a string, binary or array column. Other columns stay in the JVM."""
    _set_default_batch_size(SparkSession.active())

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        results = []
        for start, stop in iter_chunk_ranges(values):
            results.append(func(values[start:stop]))
            _release_memory()
        return pa.concat_arrays(results or [func(values)])

    return F.arrow_udf(apply_in_chunks, result_type)(column)


def iter_chunk_ranges(
    values: pa.Array, target_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) row ranges that each hold about `target_size` bytes, or elements for list arrays."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return chunk_by_size(sizes.fill_null(0).to_numpy(), target_size)


def split_batch_evenly(
    batch: pa.RecordBatch, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about `target_bytes`, assuming all rows are the same size."""
    rows_per_chunk = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
    return (
        batch.slice(start, rows_per_chunk)
        for start in range(0, batch.num_rows, rows_per_chunk)
    )
