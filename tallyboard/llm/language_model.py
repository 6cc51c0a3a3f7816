"""Document scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is a candidate if it precedes a minimum share of the training tokens, and is retained if its
next-token distribution diverges enough from that of its suffix. Each token is predicted from the longest
retained context before it. The minimum share bounds the size of the tree, which is broadcast. Next-token
counts grow with the corpus and stay sharded: each block of texts queries the shards for its distinct
(state, token) pairs, so no text is shuffled and a frequent pair costs only one lookup per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack,
    find_run_offsets,
    unpack,
)
from tallyboard.llm.context_tree import (
    ContextTree,
    NextTokenCounts,
    TokenBlock,
    compute_unigram_probability,
    find_frequent_contexts,
    narrowed,
    pack_pairs,
)
from tallyboard.llm.rows import column, text_or_empty
from tallyboard.llm.tasks import Columns, map_batches, map_groups, iter_chunk_ranges
from tallyboard.operators.keys import union_by_name
from tallyboard.session import get_shuffle_partitions
from tallyboard.storage.scratch import ScratchSpace

BLOCK_BYTES = 8 * 1024 * 1024
TOKENS_PER_SHARD = 2_000_000
SHARDS_PER_PARTITION = 2

# Buffered partial counts are merged whenever the newly received bytes exceed this size.
MERGE_BYTES = 8 * 1024 * 1024

# Sentinel shard id for the message that holds a block's document metadata.
_OWN = -1


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the context tree and one row of serialized next-token counts per `shard`."""

    tree: ContextTree
    followers: DataFrame
    smoothing: float


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 1e-5,
    min_divergence: float = 7.0,
    smoothing: float = 4.0,
    text_col: str = "text",
) -> SuffixTreeModel:
    """Fit the model on the full text of every document in two scans, writing the counts to shared storage.

    A context of up to `max_depth` tokens is retained if it precedes at least `min_share` of all tokens
    and its count times the Kullback-Leibler divergence from its suffix is at least `min_divergence` nats.
    The divergence is a leave-one-out estimate, which discounts sampling noise among rare words.
    Suffixes of retained contexts are also retained.

    Null text is treated as empty, and duplicate rows are counted each time they occur. A model fitted
    on empty input assigns probability 1 to every token.
    """
    if max_depth < 0 or not 0 < min_share <= 1 or smoothing <= 0:
        raise ValueError(
            "the depth must not be negative, and the share and the smoothing must be positive"
        )
    texts = docs.select(text_or_empty(text_col).alias("text"))
    tree = _build_candidate_tree(texts, max_depth, min_share)
    next_token_counts = ScratchSpace(docs.sparkSession).keep(
        _count_next_tokens(texts, tree)
    )

    def compute_count_terms(shard: NextTokenCounts) -> list[np.ndarray]:
        contexts, symbols = shard.columns()
        # Frequent tokens span many shards, so the root's distinct count takes them from the tree instead.
        return [shard.counts, (contexts > 0) | (shard.tree.context_of(symbols) < 0)]

    totals, distinct_counts = _sum_by_context(
        next_token_counts, tree, compute_count_terms, 2
    ).astype(np.int64)
    distinct_counts[0] += np.count_nonzero(tree.depths == 1)
    tree = replace(tree, totals=totals, kinds=distinct_counts)

    def compute_divergence_terms(shard: NextTokenCounts) -> list[np.ndarray]:
        probs, parent_probs, _ = shard.predict(*shard.columns(), smoothing, left_out=1)
        return [shard.counts * np.log(probs / parent_probs)]

    (divergences,) = _sum_by_context(
        next_token_counts, tree, compute_divergence_terms, 1
    )
    retained = np.arange(len(tree.keys)) == 0
    retained[
        tree.suffixes[
            :, (divergences >= min_divergence) & (totals >= min_share * totals[0])
        ]
    ] = True
    return SuffixTreeModel(
        replace(tree, retained=retained), next_token_counts, smoothing
    )


def score_documents(
    docs: DataFrame,
    model: SuffixTreeModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the log10 probability of the full text including its end token, `base_score` is the unigram
    equivalent, and `n_known` is the number of tokens seen in training. Null or empty text is scored as
    just the end token. Duplicate rows and rows with a null id are scored normally. Other columns
    are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    smoothing = model.smoothing
    broadcast_tree = spark.sparkContext.broadcast(model.tree)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_index, (rows, tokens) in enumerate(_tokenize_blocks(batches)):
            pairs = _StateTokenPairs.of(tokens, broadcast_tree.value)
            shards, payloads = pairs.by_shard()
            # Pair order does not affect a document's sum, so sort the pairs for better compression.
            sorted_pairs = np.sort(
                lengths_to_row_indices(tokens.lengths) << 32 | pairs.of_token
            ).astype(np.uint32)
            ids = rows["doc_id"].fill_null(0).to_numpy()
            has_id = np.asarray(rows["doc_id"].is_valid())
            doc_metadata = pack(
                ids, has_id, tokens.lengths, np.diff(sorted_pairs, prepend=np.uint32(0))
            )
            block_id = TaskContext.get().partitionId() << 32 | block_index
            yield [
                [block_id] * (len(shards) + 1),
                [_OWN, *shards],
                [doc_metadata, *payloads],
            ]

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_counts = {}
        empty_counts = NextTokenCounts(
            broadcast_tree.value,
            *(np.empty(0, dtype) for dtype in (np.uint64, np.int64, np.int64)),
        )
        for batch in batches:
            responses = []
            for block_id, shard, data in zip(
                *(batch[name].to_pylist() for name in ("block", "shard", "data"))
            ):
                if block_id is None:
                    shard_counts = {
                        shard: NextTokenCounts.summed(broadcast_tree.value, [data])
                    }
                    continue
                symbols, run_lengths, states = unpack(data)
                probs, _, unigram_counts = shard_counts.get(
                    shard, empty_counts
                ).predict(states, np.repeat(symbols, run_lengths), smoothing)
                responses.append(
                    (
                        block_id,
                        shard,
                        pack(
                            np.log10(probs).astype(np.float32), narrowed(unigram_counts)
                        ),
                    )
                )
            if responses:
                yield list(zip(*responses))

    def aggregate_scores(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, stop in pairwise(offsets.tolist()):
            (ids, has_id, lengths, deltas), *responses = map(
                unpack, rows["data"][start:stop].to_pylist()
            )
            scores, unigram_counts = map(np.concatenate, zip(*responses))
            pair_metrics = (
                unigram_counts > 0,
                np.log10(
                    compute_unigram_probability(broadcast_tree.value, unigram_counts)
                ),
                scores,
            )
            pairs, starts = (
                np.cumsum(deltas, dtype=np.uint32),
                lengths_to_offsets(lengths)[:-1],
            )
            n_known, base_score, score = (
                np.add.reduceat(values[pairs], starts, dtype=np.float64)
                for values in pair_metrics
            )
            yield [
                pa.array(ids, mask=~has_id),
                lengths,
                n_known.astype(np.int64),
                base_score,
                score,
            ]

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    schema = "block long, shard int, data binary"
    # Materialize the messages so responses match the blocks that requested them, even if tasks are retried.
    messages = ScratchSpace(spark).keep(map_batches(texts, build_requests, schema))
    shard_inputs = union_by_name([messages.where(f"shard != {_OWN}"), model.followers])
    responses = map_batches(
        shard_inputs.repartition("shard").sortWithinPartitions("shard", "block"),
        score_requests,
        schema,
    )
    result_schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return map_groups(
        responses.union(messages.where(f"shard = {_OWN}")),
        ["block"],
        aggregate_scores,
        result_schema,
        ["shard"],
    )


@dataclass(frozen=True)
class _StateTokenPairs:
    """The distinct (state, token) pairs in a block, sorted by shard."""

    shards: np.ndarray
    states: np.ndarray
    symbols: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, tokens: TokenBlock, tree: ContextTree) -> _StateTokenPairs:
        num_contexts = len(tree.keys)
        pairs, inverse = np.unique(
            tokens.codes.astype(np.int64) * num_contexts + tree.states(tokens),
            return_inverse=True,
        )
        states = pairs % num_contexts
        symbols = tree.abbreviated(tokens.symbols)[pairs // num_contexts]
        shards = tree.shard_of(states, symbols)
        order = np.argsort(narrowed(shards), kind="stable")
        ranks = np.empty_like(pairs)
        ranks[order] = np.arange(len(order))
        return cls(shards[order], states[order], symbols[order], ranks[inverse])

    def by_shard(self, *counts: np.ndarray) -> tuple[list[int], list[bytes]]:
        """Return the ids of the non-empty shards and a serialized message for each."""
        offsets = find_run_offsets(self.shards)
        columns = (self.states, self.symbols, *counts)
        messages = [
            pack_pairs(*(values[start:stop] for values in columns))
            for start, stop in pairwise(offsets)
        ]
        return self.shards[offsets[:-1]].tolist(), messages


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenBlock]]:
    for batch in batches:
        for start, stop in iter_chunk_ranges(batch["text"], BLOCK_BYTES):
            yield batch[start:stop], TokenBlock.of(batch["text"][start:stop])


def _build_candidate_tree(
    texts: DataFrame, max_depth: int, min_share: float
) -> ContextTree:
    """Build a tree of every context with frequency at least `min_share`, with at most 2 / `min_share` per depth.

    Each block emits the contexts whose local frequency is at least `min_share` / 2. The omitted occurrences
    total less than `min_share` / 2 overall, so any context that meets `min_share` globally still has an
    aggregated frequency of at least half that.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tokens in _tokenize_blocks(batches):
            yield [[0], [0], [0], [len(tokens.codes)]]
            yield from find_frequent_contexts(tokens, max_depth, min_share / 2)

    partial_counts = map_batches(
        texts, count_contexts, "key long, parent long, depth int, count long"
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        context_counts = partial_counts.groupBy("depth", "key", "parent").agg(
            F.sum("count").alias("count")
        )
        materialized = scratch.write(context_counts, tokens=F.max("count"))
        num_tokens = materialized.measures["tokens"] or 0
        candidates = materialized.rows.where(
            f"depth > 0 AND count >= {math.floor(num_tokens * min_share / 2)}"
        ).toArrow()
    candidates = candidates.sort_by([("depth", "ascending"), ("key", "ascending")])
    keys, parents, depths = (
        np.append(0, candidates[name].to_numpy()) for name in ("key", "parent", "depth")
    )
    num_shards = max(
        SHARDS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
        math.ceil(num_tokens / TOKENS_PER_SHARD),
    )
    parents = pd.Index(keys).get_indexer(parents)
    return ContextTree(
        keys.view(np.uint64), parents, depths, np.ones(len(keys), bool), num_shards
    )


def _count_next_tokens(texts: DataFrame, tree: ContextTree) -> DataFrame:
    broadcast_tree = texts.sparkSession.sparkContext.broadcast(tree)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tokens in _tokenize_blocks(batches):
            pairs = _StateTokenPairs.of(tokens, broadcast_tree.value)
            yield pairs.by_shard(np.bincount(pairs.of_token))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["data"].to_pylist())
        )
        for shard, messages in groupby(rows, itemgetter(0)):
            buffer, pending_bytes = [], 0
            for _, data in messages:
                buffer.append(data)
                pending_bytes += len(data)
                if pending_bytes > MERGE_BYTES:
                    buffer = [
                        NextTokenCounts.summed(broadcast_tree.value, buffer).packed()
                    ]
                    pending_bytes = 0
            yield [
                [shard],
                [
                    NextTokenCounts.summed(broadcast_tree.value, buffer)
                    .rolled_up()
                    .packed()
                ],
            ]

    schema = "shard int, data binary"
    partial_counts = map_batches(texts, count_pairs, schema)
    return map_batches(
        partial_counts.repartition("shard").sortWithinPartitions("shard"),
        merge_counts,
        schema,
    )


def _sum_by_context(
    counts_df: DataFrame,
    tree: ContextTree,
    metrics_fn: Callable[[NextTokenCounts], list[np.ndarray]],
    num_metrics: int,
) -> np.ndarray:
    """Sum by context the `num_metrics` values that `metrics_fn` returns for each pair in a shard."""
    broadcast_tree = counts_df.sparkSession.sparkContext.broadcast(tree)
    sum_cols = [f"sum_{index}" for index in range(num_metrics)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        num_contexts = len(broadcast_tree.value.keys)
        sums = np.zeros((num_metrics, num_contexts))
        for batch in batches:
            for data in batch["data"]:
                shard = NextTokenCounts.summed(broadcast_tree.value, [data.as_py()])
                sums += [
                    np.bincount(shard.pairs % num_contexts, values, num_contexts)
                    for values in metrics_fn(shard)
                ]
        nonzero_contexts = np.flatnonzero(sums.any(axis=0))
        yield [nonzero_contexts, *sums[:, nonzero_contexts]]

    schema = ", ".join(["context long", *(f"{name} double" for name in sum_cols)])
    contexts, *columns = (
        map_batches(counts_df, sum_partition, schema)
        .groupBy("context")
        .sum(*sum_cols)
        .toArrow()
        .columns
    )
    sums = np.zeros((num_metrics, len(tree.keys)))
    sums[:, contexts.to_numpy()] = [values.to_numpy() for values in columns]
    return sums
