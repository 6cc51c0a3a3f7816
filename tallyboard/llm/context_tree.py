"""Executor-side logic for the suffix tree model: context traversal and per-shard next-token counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyboard.llm.arrays import splitmix64, pack, find_run_offsets, unpack
from tallyboard.llm.words import split_words

# End-of-text token. It also precedes the first word, and contexts never extend past it.
END_TOKEN = np.uint64(0x9E3779B97F4A7C15)

# Additive smoothing at the root, applied to every token and to the out-of-vocabulary class.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class TokenBlock:
    """A tokenized block of texts: ASCII-lowercased words, with an end token after each text."""

    symbols: np.ndarray
    """The 64-bit hash of each distinct token."""
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBlock:
        words = split_words(pc.ascii_lower(texts))
        codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary))
        return cls(np.append(words.hashes(), END_TOKEN), codes, words.lengths + 1)

    def before(self, positions: np.ndarray, distance: int) -> np.ndarray:
        """Return the tokens `distance` positions back. Negative indices wrap around to the end of the last text."""
        return self.symbols[self.codes[positions - distance]]


def extend_context_keys(
    contexts: np.ndarray | int, prev_tokens: np.ndarray
) -> np.ndarray:
    """Return the context keys after prepending one token. The empty context has key 0."""
    return splitmix64(contexts * 3 + prev_tokens)


def find_frequent_contexts(
    tokens: TokenBlock, max_depth: int, min_share: float
) -> Iterator[list[np.ndarray]]:
    """Yield the key, parent key, depth and count of contexts that precede at least `min_share` of the tokens."""
    positions = np.arange(len(tokens.codes))
    parents = np.zeros(len(tokens.codes), np.uint64)
    for depth in range(1, max_depth + 1):
        prev_tokens = tokens.before(positions, depth)
        contexts = extend_context_keys(parents, prev_tokens)
        codes, keys = pd.factorize(contexts)
        counts = np.bincount(codes)
        parent_keys = np.empty_like(keys)
        parent_keys[codes] = parents
        is_frequent = counts >= min_share * len(tokens.codes)
        columns = (
            keys.view(np.int64),
            parent_keys.view(np.int64),
            np.full(len(keys), depth),
            counts,
        )
        yield [values[is_frequent] for values in columns]
        can_extend = is_frequent[codes] & (prev_tokens != END_TOKEN)
        positions = positions[can_extend]
        parents = contexts[can_extend]


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed in depth order, with the root at 0. A context's parent drops its earliest token."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    retained: np.ndarray
    """Boolean mask of the contexts that are model states."""
    shards: int
    totals: np.ndarray | None = None
    """Number of training tokens that follow each context."""
    kinds: np.ndarray | None = None
    """Number of distinct tokens that follow each context."""

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def suffixes(self) -> np.ndarray:
        """Row d holds each context's suffix of d tokens, or the context itself if it is shorter."""
        rows = [np.arange(len(self.keys))]
        for depth in reversed(range(max(self.depths.max(), 1))):
            rows.append(
                np.where(
                    self.depths[rows[-1]] > depth, self.parents[rows[-1]], rows[-1]
                )
            )
        return np.stack(rows[::-1])

    def abbreviated(self, symbols: np.ndarray) -> np.ndarray:
        """Encode tokens for the shards, replacing frequent ones with their context index, which packs much smaller."""
        token_contexts = self._index.get_indexer(extend_context_keys(0, symbols))
        return np.where(token_contexts >= 0, token_contexts.astype(np.uint64), symbols)

    def context_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the single-token context of each encoded token, or -1 if the token is too rare to have one."""
        return np.where(symbols < len(self.keys), symbols.view(np.int64), -1)

    def states(self, tokens: TokenBlock) -> np.ndarray:
        """Return, for each token, the longest retained context that is a suffix of the preceding tokens."""
        states = np.zeros(len(tokens.codes), np.int64)
        positions = np.arange(len(states))
        contexts = np.zeros(len(states), np.uint64)
        for depth in range(1, self.depths.max() + 1):
            contexts = extend_context_keys(contexts, tokens.before(positions, depth))
            context_indices = self._index.get_indexer(contexts)
            is_match = (context_indices >= 0) & self.retained[context_indices]
            positions = positions[is_match]
            contexts = contexts[is_match]
            states[positions] = context_indices[is_match]
        return states

    def shard_of(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the shard that holds a token's counts for a state and for each of the state's suffixes.

        A rare token maps to a single shard. A frequent token is salted with the preceding token; its root
        count remains available as the total of its single-token context.
        """
        salt = np.where(
            self.context_of(symbols) >= 0, self.keys[self.suffixes[1][states]], 0
        )
        return (splitmix64(symbols + salt) % self.shards).astype(np.int64)


@dataclass(frozen=True)
class NextTokenCounts:
    """Occurrence counts for the (context, next token) pairs in one shard."""

    tree: ContextTree
    symbols: np.ndarray
    """The shard's distinct tokens, sorted."""
    pairs: np.ndarray
    """Sorted pair keys: the token's index in `symbols` times the tree size, plus the context index."""
    counts: np.ndarray

    @classmethod
    def summed(cls, tree: ContextTree, payloads: Iterable[bytes]) -> NextTokenCounts:
        """Deserialize and sum partial counts produced by `pack_pairs`."""
        symbols, run_lengths, contexts, counts = map(
            np.concatenate, zip(*map(unpack, payloads))
        )
        unique_symbols, inverse = np.unique(symbols, return_inverse=True)
        return cls._of(
            tree,
            unique_symbols,
            np.repeat(inverse, run_lengths) * len(tree.keys) + contexts,
            counts,
        )

    @classmethod
    def _of(
        cls,
        tree: ContextTree,
        symbols: np.ndarray,
        pairs: np.ndarray,
        counts: np.ndarray,
    ) -> NextTokenCounts:
        order = np.argsort(pairs)
        starts = find_run_offsets(pairs[order])[:-1]
        return cls(
            tree,
            symbols,
            pairs[order[starts]],
            np.add.reduceat(counts[order], starts, dtype=np.int64),
        )

    @cached_property
    def _lookup(self) -> tuple[pd.Index, pd.Index, np.ndarray]:
        """Hash indexes of the tokens and pairs, and the counts with a trailing 0 so a miss (-1) reads as 0."""
        return pd.Index(self.symbols), pd.Index(self.pairs), np.append(self.counts, 0)

    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and token of each pair."""
        symbol_indices, contexts = np.divmod(self.pairs, len(self.tree.keys))
        return contexts, self.symbols[symbol_indices]

    def packed(self) -> bytes:
        return pack_pairs(*self.columns(), self.counts)

    def rolled_up(self) -> NextTokenCounts:
        """Return the counts with each pair rolled up into every suffix of its context."""
        pairs, counts = [self.pairs], [self.counts]
        while len(pairs[-1]):
            contexts = pairs[-1] % len(self.tree.keys)
            pairs.append(
                (pairs[-1] - contexts + self.tree.parents[contexts])[contexts > 0]
            )
            counts.append(counts[-1][contexts > 0])
        return self._of(
            self.tree, self.symbols, np.concatenate(pairs), np.concatenate(counts)
        )

    def predict(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        smoothing: float,
        left_out: int = 0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's probability given its context, its probability given the parent, and its unigram count.

        Uses Witten-Bell smoothing: a context's counts are interpolated with its parent's distribution,
        weighted by `smoothing` times the number of distinct next tokens. With `left_out` = 1, the
        occurrence being predicted is first subtracted from the counts (leave-one-out).
        """
        tree = self.tree
        symbol_index, pair_index, counts = self._lookup
        base_keys = symbol_index.get_indexer(symbols) * len(tree.keys)
        token_contexts = tree.context_of(symbols)
        unigram_counts = np.where(
            token_contexts >= 0,
            tree.totals[token_contexts],
            counts[pair_index.get_indexer(base_keys)],
        )
        probs = compute_unigram_probability(tree, unigram_counts - left_out)
        parent_probs = probs.copy()
        for depth in range(1, len(tree.suffixes)):
            active = np.flatnonzero(tree.depths[contexts] >= depth)
            suffix = tree.suffixes[depth][contexts[active]]
            count = (
                counts[pair_index.get_indexer(base_keys[active] + suffix)] - left_out
            )
            prior = smoothing * np.maximum(
                tree.kinds[suffix] - left_out * (count == 0), 1
            )
            parent_probs[active] = probs[active]
            probs[active] = (count + prior * probs[active]) / (
                tree.totals[suffix] - left_out + prior
            )
        return probs, parent_probs, unigram_counts


def compute_unigram_probability(tree: ContextTree, counts: np.ndarray) -> np.ndarray:
    """Return the smoothed unigram probability of tokens with the given training counts."""
    return (counts + PSEUDO_COUNT) / (
        tree.totals[0] + PSEUDO_COUNT * (tree.kinds[0] + 1)
    )


def pack_pairs(contexts: np.ndarray, symbols: np.ndarray, *counts: np.ndarray) -> bytes:
    """Serialize pairs that are already grouped by token, run-length encoding the tokens."""
    offsets = find_run_offsets(symbols)
    return pack(
        symbols[offsets[:-1]], *map(narrowed, (np.diff(offsets), contexts, *counts))
    )


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that holds them."""
    return numbers.astype(np.min_scalar_type(-1 - int(numbers.max(initial=0))))
