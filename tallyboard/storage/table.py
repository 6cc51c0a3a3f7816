"""A versioned Parquet table with atomic overwrite, append and upsert operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyboard.functions.text import quoted
from tallyboard.operators.keys import take_first_per_key, union_by_name
from tallyboard.operators.sifting import semi_join_keys, anti_join_keys
from tallyboard.storage.files import (
    Folder,
    WriteResult,
    create_literal_df,
    write_parquet,
)

# Once this many upsert batches are pending, they are merged into one. If their row count has reached
# COMPACTION_THRESHOLD as a fraction of the base rows, the whole table is compacted instead.
MAX_PENDING_UPSERTS = 24
COMPACTION_THRESHOLD = 0.2

# A long-running job, such as a stream, retains only this many of the version files that it wrote.
MAX_VERSION_FILES = 50

# How long a run retains the data that it has replaced, so that in-flight readers can finish.
READER_GRACE_PERIOD = timedelta(hours=1)

# Optional change type column on upserted rows. A row marked REMOVED is a tombstone that deletes its key.
CHANGE, REMOVED = "_change", "removed"

PARTITION_COLUMN = "_partition"

# Used unless the session configures a codec. Snappy, Spark's default, compresses the hexadecimal ids poorly.
CODEC = "zstd"

VersionMetadata = Mapping[str, Any]

# A predicate on a table's partition value.
PartitionFilter = Callable[[Column], Column]


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions rows into one subdirectory per value of a SQL expression, enabling partition pruning."""

    partition_by: str
    sort_by: str | None = None
    """If set, each partition is also rebalanced into a small number of files sorted by this column."""

    def arrange(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(PARTITION_COLUMN, F.expr(self.partition_by))
        return (
            df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, self.sort_by
            )
            if self.sort_by
            else df
        )


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents a table that does not exist."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    folder_rows: int = 0
    upserts: list[str] = field(default_factory=list)
    upsert_rows: int = 0
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    layout: dict | None = None
    published_at: str | None = None
    replaced: dict[str, str] = field(default_factory=dict)
    """Directories from earlier versions that may still exist, mapped to when each was replaced."""
    unique_by: list[str] = field(default_factory=list)
    """The columns of the unique key, if the writer declared one."""

    @property
    def in_use(self) -> list[str]:
        return self.folders + self.upserts

    def but(self, **changes: Any) -> TableVersion:
        return replace(self, **changes)


def _format_version_filename(number: int) -> str:
    return f"version-{number:010d}.json"


def _parse_replaced_timestamps(version: TableVersion) -> dict[str, datetime]:
    return {
        name: datetime.fromisoformat(replaced_at)
        for name, replaced_at in version.replaced.items()
    }


def _add_version_columns(df: DataFrame, current: TableVersion) -> DataFrame:
    change_exprs = [] if CHANGE in df.columns else [f"string(NULL) AS {CHANGE}"]
    return df.selectExpr("*", *change_exprs, f"{current.number + 1}L AS _version")


def _latest(versioned_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return take_first_per_key(versioned_df, key, [F.desc_nulls_last("_version")]).drop(
        "_version"
    )


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.where(f"{CHANGE} IS DISTINCT FROM '{REMOVED}'").drop(
        CHANGE, "_version"
    )


class Table:
    """A table stored as Parquet directories, with numbered JSON version files listing those in use.

    Each commit writes a new data directory and then adds the next version file. Readers use the
    highest version, so commits are atomic and failed writes are never visible.
    A table supports only one writer at a time.

    Each commit may record metadata in `notes`, such as a high-water mark, which is published atomically
    with its rows. A value given as an aggregate Column is computed during the write;
    if it evaluates to null, as it does for empty input, the previous value is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_change: Callable[[], object] | None = None,
        reader_grace: timedelta = READER_GRACE_PERIOD,
    ) -> None:
        self.spark = spark
        self.path = path
        self.was_changed = False
        self._on_change = on_change
        self._reader_grace = reader_grace
        self._folder = Folder(spark, path)

    def version(self) -> TableVersion:
        """Return the current version."""
        latest_file = self._folder.last_name("version-*.json")
        return (
            TableVersion(**self._folder.read_json(latest_file))
            if latest_file
            else TableVersion()
        )

    def versions(self) -> list[TableVersion]:
        """Return the retained version history, oldest first."""
        return [
            TableVersion(**self._folder.read_json(name))
            for name in self._folder.names("version-*.json")
        ]

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version().number > 0

    def notes(self) -> dict:
        """Return the current version's metadata."""
        return self.version().notes

    def row_count(self) -> int | None:
        """Return the row count, or None if the table does not exist. Scans the data only if upserts are pending."""
        current = self.version()
        if not current.number:
            return None
        return self.read().count() if current.upserts else current.folder_rows

    def read(self, partitions: PartitionFilter | None = None) -> DataFrame:
        """Read a snapshot of the current version. Once replaced, it stays readable for the reader grace period.

        `partitions` enables partition pruning but does not replace a row filter: non-matching rows may
        still be returned from pending upserts or if the table is unpartitioned.
        """
        current = self.version()
        base_df, upserts_df, key = self._parts(current, partitions)
        if upserts_df is None:
            return base_df
        unchanged_df = anti_join_keys(
            base_df, upserts_df.select(*key), current.upsert_rows
        )
        return unchanged_df.unionByName(
            _drop_tombstones(
                _latest(upserts_df, key) if len(current.upserts) > 1 else upserts_df
            )
        )

    def read_matching(
        self, keys_df: DataFrame, partitions: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the current rows that match `keys_df`, whose columns must all be part of the table's key.

        Rows are filtered before upserts are applied, so a small key set never shuffles the whole table.
        """
        base_df, upserts_df, key = self._parts(self.version(), partitions)
        versioned_df = (
            base_df if upserts_df is None else union_by_name([base_df, upserts_df])
        )
        matched_df = semi_join_keys(versioned_df, keys_df.distinct())
        return (
            matched_df
            if upserts_df is None
            else _drop_tombstones(_latest(matched_df, key))
        )

    def remains(self, version: TableVersion) -> DataFrame:
        """Read the base rows of `version` that are still in storage, ignoring upserts."""
        existing_folders = self._folder.names("data-*")
        return self._parts(
            version.but(
                folders=[name for name in version.folders if name in existing_folders],
                upserts=[],
            )
        )[0]

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table if it does not already exist."""
        current = self.version()
        if not current.number:
            row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._publish(current, TableVersion(schema=row_type.jsonValue()))
        return self

    def annotate(self, notes: VersionMetadata) -> None:
        """Update the table's metadata without changing its data."""
        current = self.version()
        self._publish(current, current.but(notes={**current.notes, **notes}))

    def clear(self) -> None:
        """Truncate the table, keeping its schema and metadata."""
        current = self.version()
        self._publish(
            current, current.but(folders=[], folder_rows=0, upserts=[], upsert_rows=0)
        )

    def replace(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        accept: Callable[[int], bool] = lambda count: True,
        layout: PartitionSpec | None = None,
        at: datetime | None = None,
        unique_by: Sequence[str] = (),
    ) -> int:
        """Overwrite the table's data, schema and partitioning, and return the number of rows written.

        `accept` is called with the row count before the commit, and can abort it by returning
        False or raising. `at` overrides the publish timestamp, which defaults to now.
        `unique_by` declares a unique key, so readers can skip deduplication until a write may have violated it.
        """
        current = self.version()
        folder_name, result, notes = self._write(current, df, notes, layout)
        if accept(result.count):
            folders = [folder_name] if result.count else []
            updated = TableVersion(
                current.number,
                df.schema.jsonValue(),
                folders,
                result.count,
                notes=notes,
            )
            self._publish(
                current,
                updated.but(
                    layout=layout and asdict(layout), unique_by=list(unique_by)
                ),
                at,
            )
        return result.count

    def append(self, df: DataFrame, notes: VersionMetadata | None = None) -> int:
        """Append `df` without deduplicating or rewriting existing files, and return the number of rows added."""
        current = self.version()
        if current.upserts:
            raise ValueError(
                f"compact {self.path} before appending: it has pending upserts"
            )
        df = self._conform(df, current)
        folder_name, result, notes = self._write(
            current, df, notes, current.layout and PartitionSpec(**current.layout)
        )
        updated = current.but(
            schema=current.schema or df.schema.jsonValue(),
            folders=(
                [*current.folders, folder_name] if result.count else current.folders
            ),
            folder_rows=current.folder_rows + result.count,
            notes=notes,
            unique_by=[] if result.count else current.unique_by,
        )
        self._publish(current, updated)
        return result.count

    def upsert(
        self, df: DataFrame, key: Sequence[str], notes: VersionMetadata | None = None
    ) -> int:
        """Insert, replace or delete whole rows by `key` and return the batch's row count. `df` must be unique by `key`.

        Only `df` is written, so the cost scales with the batch rather than the table. Upserts are
        merged on read until the table is compacted. Key matching is null-safe.
        """
        current = self.version()
        if not current.in_use and CHANGE not in df.columns:
            return self.append(df, notes)
        if not current.number:
            current = self.create(df.drop(CHANGE).schema).version()
        if current.upserts and current.key != list(key):
            raise ValueError(
                f"{self.path} is keyed by {current.key}, not by {list(key)}"
            )
        folder_name, result, notes = self._write(
            current, _add_version_columns(self._conform(df, current), current), notes
        )
        upsert_folders = [*current.upserts, folder_name]
        updated = current.but(
            upserts=upsert_folders,
            upsert_rows=current.upsert_rows + result.count,
            key=list(key),
        )
        updated = (
            updated if current.unique_by == list(key) else updated.but(unique_by=[])
        )
        self._publish(current, (updated if result.count else current).but(notes=notes))
        if result.count and len(upsert_folders) >= MAX_PENDING_UPSERTS:
            self._fold_upserts()
        return result.count

    def compact(self) -> None:
        """Rewrite the table with any pending upserts applied, so that reads are plain scans again."""
        current = self.version()
        if current.upserts:
            self.replace(
                self.read(),
                layout=current.layout and PartitionSpec(**current.layout),
                unique_by=current.unique_by,
            )

    def discard_replaced(self) -> None:
        """Delete unreferenced data written by this instance, ignoring the reader grace period.

        Each commit runs the same cleanup, but retains data replaced within the grace period. Data from
        earlier runs is never deleted; see `superseded`.
        """
        self._tidy(self.version())

    def expire(self, cutoff: datetime) -> None:
        """Delete data written by this instance that was replaced at or before `cutoff`."""
        self._folder.remove_if_own(
            name
            for name, replaced_at in _parse_replaced_timestamps(self.version()).items()
            if replaced_at <= cutoff
        )

    def superseded(self) -> dict[str, datetime | None]:
        """Map each unreferenced data directory to when it was replaced, or to None if it was never published."""
        current = self.version()
        replaced_timestamps = _parse_replaced_timestamps(current)
        existing_folders = self._folder.names("data-*")
        return {
            self._folder / name: replaced_timestamps.get(name)
            for name in existing_folders
            if name not in current.in_use
        }

    def _parts(
        self, version: TableVersion, partitions: PartitionFilter | None = None
    ) -> tuple[DataFrame, DataFrame | None, list[str]]:
        """Return a version's base rows, its pending upserts (or None) and the upsert key."""
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")

        def scan(folders: Sequence[str], *extra_fields: StructField) -> DataFrame:
            schema = StructType([*StructType.fromJson(version.schema), *extra_fields])
            if not folders:
                return create_literal_df(self.spark, [], schema).limit(0)
            return self.spark.read.schema(schema).parquet(
                *(self._folder / name for name in folders)
            )

        if version.layout and version.folders:
            (partition_field,) = (
                scan([])
                .select(F.expr(version.layout["partition_by"]).alias(PARTITION_COLUMN))
                .schema
            )
            base_df = union_by_name(
                scan([name], partition_field) for name in version.folders
            )
            base_df = (
                base_df.where(partitions(F.col(PARTITION_COLUMN)))
                if partitions
                else base_df
            ).drop(PARTITION_COLUMN)
        else:
            base_df = scan(version.folders)
        upsert_fields = StructField(CHANGE, StringType()), StructField(
            "_version", LongType()
        )
        return (
            base_df,
            scan(version.upserts, *upsert_fields) if version.upserts else None,
            version.key,
        )

    def _conform(self, df: DataFrame, current: TableVersion) -> DataFrame:
        """Return `df` in the table's column order. Raise ValueError if column names or types differ."""
        if not current.number:
            return df
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(current.schema)
        }
        expected_types |= {CHANGE: "string"} if CHANGE in df.columns else {}
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} holds {expected_types}, but the rows are {dict(df.dtypes)}"
            )
        return (
            df
            if df.columns == list(expected_types)
            else df.selectExpr(*map(quoted, expected_types))
        )

    def _write(
        self,
        current: TableVersion,
        df: DataFrame,
        notes: VersionMetadata | None,
        layout: PartitionSpec | None = None,
    ) -> tuple[str, WriteResult, dict]:
        notes = notes or {}
        folder_name = self._folder.new_subfolder("data")
        metrics = {
            name: value for name, value in notes.items() if isinstance(value, Column)
        }
        output_df = layout.arrange(df) if layout else df
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", CODEC)
        result = write_parquet(
            output_df,
            self._folder / folder_name,
            metrics,
            by=PARTITION_COLUMN if layout else None,
            codec=codec,
        )
        non_null_notes = {
            name: value
            for name, value in {**notes, **result.measures}.items()
            if value is not None
        }
        return folder_name, result, {**current.notes, **non_null_notes}

    def _fold_upserts(self) -> None:
        current = self.version()
        if current.upsert_rows >= COMPACTION_THRESHOLD * current.folder_rows:
            self.compact()
            return
        _, upserts_df, key = self._parts(current)
        folder_name, result, _ = self._write(
            current, _add_version_columns(_latest(upserts_df, key), current), None
        )
        self._publish(
            current, current.but(upserts=[folder_name], upsert_rows=result.count)
        )

    def _publish(
        self, current: TableVersion, updated: TableVersion, at: datetime | None = None
    ) -> None:
        if updated == current:
            return
        now = at or datetime.now(UTC)
        existing_folders = self._folder.names("data-*") if current.replaced else []
        replaced = {
            name: replaced_at
            for name, replaced_at in current.replaced.items()
            if name in existing_folders
        }
        replaced |= {
            name: now.isoformat()
            for name in current.in_use
            if name not in updated.in_use
        }
        new_version = updated.but(
            number=current.number + 1, published_at=now.isoformat(), replaced=replaced
        )
        self._folder.create_json(
            _format_version_filename(new_version.number), asdict(new_version)
        )
        self.was_changed = True
        if self._on_change:
            self._on_change()
        self._tidy(
            new_version,
            spared=[
                name
                for name, replaced_at in _parse_replaced_timestamps(new_version).items()
                if now - replaced_at < self._reader_grace
            ],
        )

    def _tidy(self, current: TableVersion, spared: Sequence[str] = ()) -> None:
        recent_version_files = (
            _format_version_filename(current.number - offset)
            for offset in range(MAX_VERSION_FILES)
        )
        self._folder.remove_own(keep=[*current.in_use, *spared, *recent_version_files])
