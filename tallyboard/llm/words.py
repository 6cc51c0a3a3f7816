"""Whitespace tokenization with dictionary encoding, so each distinct word in a batch is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyboard.llm.arrays import lengths_to_offsets

CACHE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    """The number of words in each text."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def expand(self, values_by_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in `values_by_word` and return the flattened values and the count per text."""
        expanded = values_by_word.take(self.codes)
        return expanded.flatten().to_numpy(), np.diff(
            expanded.offsets.to_numpy()[lengths_to_offsets(self.lengths)]
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        np.diff(offsets - np.searchsorted(empty_indices, offsets)),
    )


def get_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array over `data`, split at the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCache:
    """Cache of per-word values across batches. When over capacity, it evicts all but the latest batch."""

    def __init__(self, capacity_bytes: int = CACHE_BYTES) -> None:
        self._capacity_bytes = capacity_bytes
        self._held: tuple[pa.Array, pa.Array] | None = None

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the value for each word, calling `compute` on cache misses. `words` must be distinct."""
        if self._held is None:
            self._held = words, compute(words)
            return self._held[1]
        cached_words, values = self._held
        query_indices = pc.index_in(cached_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            query_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
        uncached_words = words.take(miss_indices)
        cached_words = pa.concat_arrays([cached_words, uncached_words])
        values = pa.concat_arrays([values, compute(uncached_words)])
        result = values.take(cache_indices)
        self._held = (
            (cached_words, values)
            if cached_words.nbytes + values.nbytes <= self._capacity_bytes
            else (words, result)
        )
        return result
