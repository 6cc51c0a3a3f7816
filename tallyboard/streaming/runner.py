"""Helpers for reading file streams and starting queries that resume from checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyboard.clock import Clock
from tallyboard.operators.keys import limit_broadcast_size
from tallyboard.session import settings_applied
from tallyboard.storage.scratch import ScratchSpace
from tallyboard.storage.table import Table
from tallyboard.storage.warehouse import Warehouse

# Warehouse layer that holds the streaming checkpoints.
CHECKPOINT_DIR = "progress"

# How often to check for a date rollover while a stream is running.
POLL_SECONDS = 60

# Deduplication state grows with the data, so RocksDB keeps it on executor disk instead of the heap.
# Changelog checkpointing saves only each batch's changes, and disabling row counts avoids an extra lookup per write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a stream. By default it processes all available data and then stops."""

    every: str | None = None
    """Processing-time interval, such as "1 minute". If set, the stream keeps running."""
    settings: Mapping[str, str] = field(default_factory=dict)
    """Spark settings for this stream only, such as the number of shuffle partitions for its state."""


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that checkpoints to the warehouse under `name`."""
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    with settings_applied(
        warehouse.spark, {**STATE_STORE_SETTINGS, **schedule.settings}
    ):
        return (
            writer.option("checkpointLocation", warehouse.path(CHECKPOINT_DIR, name))
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that materializes each micro-batch and, if non-empty, passes it and its ID to `process_batch`.

    Materializing runs the stream's stateful operators exactly once, however often the callback reads the batch.
    It also gives the callback's joins size statistics and adaptive query execution, which a stateful
    stream disables. A failed batch is replayed, so `process_batch` must be idempotent.
    Broadcast joins are limited to very small inputs, so that no batch is collected on the driver.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with limit_broadcast_size(warehouse.spark), ScratchSpace(
            warehouse.spark
        ) as scratch:
            write_result = scratch.write(batch_df)
            if write_result.count:
                process_batch(
                    warehouse.spark.read.schema(batch_df.schema).parquet(
                        write_result.path
                    ),
                    batch_id,
                )

    return start(
        stream_df.writeStream.foreachBatch(materialize_and_process),
        warehouse,
        name,
        schedule,
    )


def run_with_daily_restart(
    start_query: Callable[[Clock], StreamingQuery],
    warehouse: Warehouse,
    now: Callable[[], Clock] = Clock.system,
) -> None:
    """Run a stream until it terminates, then compact the warehouse.

    On each date rollover, the stream is stopped and restarted from its checkpoint. This refreshes
    date-dependent health statuses and reloads static inputs, even if no new data arrives.
    """
    while True:
        clock = now()
        query = start_query(clock)
        while now().today == clock.today:
            if query.awaitTermination(POLL_SECONDS):
                warehouse.compact()
                return
        query.stop()


def get_last_batch_id(table: Table) -> int:
    """Return the last batch ID committed to the table with `build_batch_metadata`, or -1 if there is none."""
    return table.notes().get("batch_id", -1)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether a table written with `build_batch_metadata` already contains this batch."""
    return get_last_batch_id(table) >= batch_id


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the metadata that marks a batch as applied. It is committed atomically with the batch's rows."""
    return {"batch_id": batch_id}
