"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyboard.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tallyboard.llm.words import split_words

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` ASCII-lowercased words as sorted 64-bit hashes.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts still get a full-width shingle.
    starts = lengths_to_offsets(words.lengths + shingle_size)
    word_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(starts[:-1], words.lengths)] = words.hashes()[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    ):
        window_hashes += word_hashes[position : position + starts[-1]] * multiplier

    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
    )
    shingles, offsets = window_hashes[
        concat_ranges(starts[:-1], counts)
    ], lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct, offsets = shingles[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )
    return [distinct[start:stop] for start, stop in pairwise(offsets.tolist())]


def compute_similarity_sketches(
    sets: Sequence[np.ndarray], size: int, seed: int
) -> np.ndarray:
    """Return `size` coordinates per set. Two sets match on each with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the earliest
    round that hits it, so a set is complete once all its bins are filled, which takes one round for a
    long text. Round `size` + b assigns every element to bin b, so even the smallest set fills all its bins.
    """
    bins = np.full((len(sets), size), _EMPTY_BIN)
    lengths = np.array([len(elements) for elements in sets])
    elements, row_starts = np.concatenate(sets), lengths_to_row_indices(lengths) * size
    pending_sets = np.flatnonzero(lengths)
    salts = np.random.default_rng(seed).integers(
        _EMPTY_BIN, size=2 * size, dtype=np.uint64
    )
    for round_index, salt in enumerate(salts):
        if not len(pending_sets):
            break
        hashes = splitmix64(elements ^ salt)
        bin_indices = (
            ((hashes >> 32) * size >> 32).view(np.int64)
            if round_index < size
            else round_index - size
        )
        np.minimum.at(
            bins.reshape(-1),
            row_starts + bin_indices,
            (hashes & 0xFFFFFFFF) | (round_index << 32),
        )
        has_empty_bins = bins[pending_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            pending_mask = np.repeat(has_empty_bins, lengths[pending_sets])
            elements, row_starts, pending_sets = (
                elements[pending_mask],
                row_starts[pending_mask],
                pending_sets[has_empty_bins],
            )
    return bins


def min_matching_coordinates(
    size: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the match count that sets this similar reach with probability >= 1 - `false_negative_rate` (Chernoff bound)."""
    if similarity >= 1:
        return size
    for num_matches in range(math.floor(size * similarity), 0, -1):
        fraction = num_matches / size
        kl_divergence = fraction * math.log(fraction / similarity) + (
            1 - fraction
        ) * math.log((1 - fraction) / (1 - similarity))
        if math.exp(-size * kl_divergence) <= false_negative_rate:
            return num_matches + 1
    return 0
