"""Storage for token ids as Parquet list columns, laid out for selective reads.

`tokens/` has one row per document, sorted by document id across files. Row groups and pages are small,
so filters on the id or offset can skip data using Parquet page indexes. Document ids, offsets and
lengths are separate columns and can be read without loading tokens. `parts/` records each partition's
start offset in the global token stream. It is written last and serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arrays import to_list_array, lengths_to_offsets
from tallyboard.llm.rows import (
    column,
    with_duplicate_index,
    text_or_empty,
    with_cumulative_offset,
)
from tallyboard.llm.tasks import Columns, map_batches, iter_chunk_ranges
from tallyboard.llm.text_encoder import TextEncoder
from tallyboard.operators.keys import broadcast_if_small
from tallyboard.storage.scratch import ScratchSpace

TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
PARTS_SCHEMA = "part int, size long, start long"


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet encoding, sizing and compression settings for a token store."""

    encoding: str = "dictionary"
    """Either "dictionary", which bit-packs indices into the distinct token ids, or "delta", which stores differences."""
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 512
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. V2 pages delta-encode every integer column that has no dictionary."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids`. Filters on `doc_id` are pushed down."""
        return self._placed(self._tokens())

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the rows of `documents` that overlap the token range [start, stop), sliced to that range."""
        overlapping_parts = self._parts().where(
            f"start < {stop} AND start + size > {start}"
        )
        first, last = overlapping_parts.agg(
            F.min(F.struct("part", "start")), F.max(F.struct("part", "start"))
        ).first()
        if first is None or stop <= start:
            return self.documents().limit(0)
        range_filter = f"part >= {first.part} AND (part < {last.part} OR part = {last.part} AND offset < {stop - last.start})"
        span_docs = self._placed(self._tokens().where(range_filter)).where(
            f"start + n_tokens > {start}"
        )
        # Find the span's first document without reading token ids, so that earlier pages can be skipped too.
        first_offset = span_docs.agg(F.min("start")).first()[0] - first.start
        span_docs = self._placed(
            self._tokens().where(
                f"{range_filter} AND (part > {first.part} OR offset >= {first_offset})"
            )
        )
        start_expr = f"greatest(start, {start})"
        end_expr = f"least(start + n_tokens, {stop})"
        slice_expr = (
            f"slice(ids, int({start_expr} - start + 1), int({end_expr} - {start_expr}))"
        )
        return span_docs.selectExpr(
            "doc_id",
            f"{start_expr} AS start",
            f"{end_expr} - {start_expr} AS n_tokens",
            f"{slice_expr} AS ids",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.path}/parts")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(broadcast_if_small(self._parts()), "part")
        return joined.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_id: int,
    layout: TokenStoreLayout = TokenStoreLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize each text, append `eos_id`, and write a new store at `path`, sorted by document id.

    A null or empty text produces only the EOS token, and long texts are never split across rows. Null
    ids sort first. Rows with duplicate ids are all written, in input order. Other columns are ignored,
    and empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for start, stop in iter_chunk_ranges(batch["text"]):
                token_ids, lengths = broadcast_encoder.value.encode(
                    batch["text"][start:stop]
                )
                token_ids = np.insert(token_ids, np.cumsum(lengths), eos_id)
                lengths = lengths + 1
                offsets = tokens_written + lengths_to_offsets(lengths)
                partition_ids = np.full(stop - start, partition_id)
                yield [
                    batch["doc_id"][start:stop],
                    partition_ids,
                    offsets[:-1],
                    lengths,
                    to_list_array(token_ids, lengths),
                ]
                tokens_written = offsets[-1]

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    with ScratchSpace(spark) as scratch:
        partitioned = with_duplicate_index(texts, "doc_id", scratch).repartitionByRange(
            "doc_id", "copy"
        )
        tokens = map_batches(
            partitioned.sortWithinPartitions("doc_id", "copy"),
            encode_partition,
            TOKENS_SCHEMA,
        )
        tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    stored_tokens = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")
    partition_sizes = stored_tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    with_cumulative_offset(partition_sizes, "part", "size").write.parquet(
        f"{path}/parts"
    )
    return TokenStore(spark, path)
