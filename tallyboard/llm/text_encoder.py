"""Batch text encoding with the Hugging Face `tokenizers` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyboard.llm.arrays import to_list_array
from tallyboard.llm.tasks import iter_chunk_ranges
from tallyboard.llm.words import WordCache, split_words

# Limit the input per call because the tokenizer's output uses about 100x as much memory as the text.
MAX_BYTES_PER_CALL = 64 * 1024

_PROBE_TEXT = " It's  two\twords,\n1 2 . ́e "


class TextEncoder:
    """Serializable wrapper that reads a tokenizer file on the driver and ships it to the executors.

    Set `by_word` only for tokenizers that discard whitespace and never use context across it. Each
    distinct word is then encoded once per worker, which produces the same token ids many times faster.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = WordCache() if by_word else None
        if (
            by_word
            and self._encode(pa.array([_PROBE_TEXT])).flatten()
            != self._encode(pa.array(_PROBE_TEXT.split())).flatten()
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_cache": self._cache}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. No special tokens are added."""
        if self._cache is None:
            token_ids = self._encode(texts)
            return token_ids.flatten().to_numpy(), token_ids.value_lengths().to_numpy()
        words = split_words(texts)
        return words.expand(self._cache.get(words.vocabulary, self._encode))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        token_ids = [
            encoding.ids
            for start, stop in iter_chunk_ranges(texts, MAX_BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start:stop], add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(token_ids), np.int32),
            np.fromiter(map(len, token_ids), np.int64),
        )
