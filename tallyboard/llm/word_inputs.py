"""Word-level and character-level input features for the toxicity network.

Each word has four feature views: the whole word, its prefixes, its suffixes and its byte n-grams. Each
view outputs the mean of its features' learned embeddings and their maximum evidence score. A feature's
evidence score increases with its smoothed odds of appearing in a toxic document, which lets the network
detect a rare slur after a few hundred examples instead of millions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyboard.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    find_run_offsets,
    concat_ranges,
)
from tallyboard.llm.tasks import iter_chunk_ranges
from tallyboard.llm.words import get_utf8_bytes

NUM_VIEWS = 4
EMBEDDING_DIM = 2
NUM_FEATURES = NUM_VIEWS * (1 + EMBEDDING_DIM)

# Shorter affixes and n-grams match too many benign words that may be missing from the training sample.
MIN_AFFIX_BYTES = 4
NGRAM_BYTES = 5

VIEW_CHUNK_BYTES = 128 * 1024

# Features below MIN_DOC_FREQUENCY score zero. Odds are smoothed with PRIOR_DOCUMENTS neutral pseudo-counts.
MIN_DOC_FREQUENCY = 2
PRIOR_DOCUMENTS = 10


def extract_feature_views(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each view, the flattened feature hashes and the feature count per word (at least one).

    Case and surrounding punctuation are ignored. A word too short for an affix or n-gram is used whole.
    """
    chunk_views = [
        _extract_chunk_views(words[start:stop])
        for start, stop in iter_chunk_ranges(words, VIEW_CHUNK_BYTES)
    ] or [_extract_chunk_views(words)]
    return [tuple(map(np.concatenate, zip(*view))) for view in zip(*chunk_views)]


def _extract_chunk_views(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    data, offsets = get_utf8_bytes(
        pc.if_else(pc.equal(normalized, ""), " ", normalized)
    )
    data, lengths = data.astype(np.uint64), np.diff(offsets)
    bytes_before = concat_ranges(0, lengths).view(np.uint64)
    bytes_after = np.repeat(lengths - 1, lengths).astype(np.uint64) - bytes_before

    forward_sums, backward_sums = (
        np.append(np.uint64(0), np.cumsum(splitmix64(data + ((pos + 1) << 8))))
        for pos in (bytes_before, bytes_after)
    )
    prefix_hashes = forward_sums[1:] - np.repeat(forward_sums[offsets[:-1]], lengths)
    suffix_hashes = np.repeat(backward_sums[offsets[1:]], lengths) - backward_sums[:-1]
    ngram_hashes = splitmix64(
        sum(
            (np.roll(data, -shift) * (bytes_after >= shift)) << (8 * shift)
            for shift in range(NGRAM_BYTES)
        )
    )
    affix_counts = np.maximum(lengths - MIN_AFFIX_BYTES, 0) + 1
    return [
        (prefix_hashes[bytes_after == 0], np.ones_like(lengths)),
        (
            prefix_hashes[(bytes_before + 1 >= MIN_AFFIX_BYTES) | (bytes_after == 0)],
            affix_counts,
        ),
        (
            suffix_hashes[(bytes_after + 1 >= MIN_AFFIX_BYTES) | (bytes_before == 0)],
            affix_counts,
        ),
        (
            ngram_hashes[(bytes_after + 1 >= NGRAM_BYTES) | (bytes_before == 0)],
            np.maximum(lengths - NGRAM_BYTES, 0) + 1,
        ),
    ]


@dataclass(frozen=True)
class FeatureTable:
    """Learned evidence scores and embeddings for one view. The last row is for out-of-vocabulary features."""

    keys: pd.Index
    evidence: np.ndarray
    vectors: np.ndarray

    def describe(
        self, feature_indices: np.ndarray, counts: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Return each word's maximum evidence score and mean embedding. `counts` is its number of features."""
        starts = lengths_to_offsets(counts)[:-1]
        mean_embeddings = (
            np.add.reduceat(self.vectors.take(feature_indices, axis=0), starts)
            / counts[:, None]
        )
        return np.column_stack(
            [np.maximum.reduceat(evidence[feature_indices], starts), mean_embeddings]
        ).astype(np.float32)


def describe(tables: list[FeatureTable], words: pa.Array) -> np.ndarray:
    """Compute the network's input features for each word."""
    return np.hstack(
        [
            table.describe(table.keys.get_indexer(features), counts, table.evidence)
            for table, (features, counts) in zip(tables, extract_feature_views(words))
        ]
    )


class TrainingView:
    """One feature view of the training vocabulary.

    Training documents use out-of-fold evidence scores to prevent target leakage. Otherwise a document's
    rare words would reveal its label, and the network would overfit to them.
    """

    def __init__(
        self, features: np.ndarray, counts: np.ndarray, doc_freqs: np.ndarray
    ) -> None:
        """`doc_freqs` has shape (folds, 2, words) and counts the clean and toxic documents containing each word."""
        keys = pd.Index(
            _find_frequent_features(
                features,
                np.repeat(
                    np.minimum(doc_freqs.sum(axis=(0, 1)), MIN_DOC_FREQUENCY), counts
                ),
            )
        )
        oov_index = len(keys)
        self._rows = keys.get_indexer(features).astype(np.int32) % (oov_index + 1)
        self._counts = counts
        self._starts = lengths_to_offsets(counts)[:-1]

        feature_freqs = np.zeros((*doc_freqs.shape[:2], oov_index + 1), np.float32)
        for fold, label in np.ndindex(doc_freqs.shape[:2]):
            word_ids = np.flatnonzero(doc_freqs[fold, label])
            feature_indices, feature_counts = self._features_of(word_ids)
            feature_freqs[fold, label, :-1] = np.bincount(
                feature_indices,
                np.repeat(doc_freqs[fold, label, word_ids], feature_counts),
                oov_index + 1,
            )[:-1]
        total_freqs = feature_freqs.sum(axis=0)
        toxic_fraction = float((total_freqs[1].sum() + 1) / (total_freqs.sum() + 2))
        self._evidence_without = [
            _compute_evidence_scores(
                *(total_freqs - fold_freqs), toxic_fraction
            ).astype(np.float16)
            for fold_freqs in feature_freqs
        ]
        embeddings = np.zeros((oov_index + 1, EMBEDDING_DIM), np.float32)
        self.table = FeatureTable(
            keys, _compute_evidence_scores(*total_freqs, toxic_fraction), embeddings
        )

    def describe(self, word_ids: np.ndarray, fold: int) -> np.ndarray:
        """Compute this view's input features for the given words, using evidence scores that exclude `fold`."""
        return self.table.describe(
            *self._features_of(word_ids), self._evidence_without[fold]
        )

    def learn(
        self, word_ids: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Apply an SGD step to the words' feature embeddings, given gradients for the output of `describe`."""
        feature_indices, counts = self._features_of(word_ids)
        for dim in range(EMBEDDING_DIM):
            updates = (learning_rate * gradients[:, 1 + dim] / counts).astype(
                np.float32
            )
            np.subtract.at(
                self.table.vectors[:, dim], feature_indices, np.repeat(updates, counts)
            )

    def _features_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._rows[concat_ranges(self._starts[word_ids], self._counts[word_ids])],
            self._counts[word_ids],
        )


def _find_frequent_features(features: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Return the distinct features whose document frequencies sum to at least MIN_DOC_FREQUENCY."""
    occurrences = np.repeat(features, doc_freqs)
    occurrences.sort()
    offsets = find_run_offsets(occurrences)
    return occurrences[offsets[:-1][np.diff(offsets) >= MIN_DOC_FREQUENCY]]


def _compute_evidence_scores(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    odds_ratio = (1 + toxic_counts / (PRIOR_DOCUMENTS * toxic_fraction)) / (
        1 + clean_counts / (PRIOR_DOCUMENTS * (1 - toxic_fraction))
    )
    # Squaring separates strong signals from noise, since every text has some word with slightly raised odds by chance.
    return np.where(
        clean_counts + toxic_counts >= MIN_DOC_FREQUENCY,
        np.square(np.log(odds_ratio).clip(min=0) / 2),
        0,
    )
