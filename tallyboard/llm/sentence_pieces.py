"""Encode and decode a corpus with a SentencePiece BPE model, matching the library's output exactly.

The library is only used to load the model file. The vocabulary is broadcast to the executors, which split texts
at boundaries that no piece can span and encode each distinct word with the prefix table once per worker.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from tallyboard.llm.arrays import to_list_array, lengths_to_offsets
from tallyboard.llm.prefix_table import PrefixTableEncoder
from tallyboard.llm.rows import column, text_or_empty
from tallyboard.llm.tasks import map_column
from tallyboard.llm.words import (
    WordCache,
    TokenizedTexts,
    to_binary_array,
    get_utf8_bytes,
)

SPACE_MARK = "▁"

# Decoding sentinels that never occur in valid UTF-8: 0xFF marks a control id, and 0xFE represents either raw byte.
_CONTROL, _NEVER_VALID = b"\xff", b"\xfe"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Detects unsupported models: one that normalizes, trims, adds no leading space or is not BPE encodes this differently.
_PROBE_TEXT = "  Unbelievably  ﬁne\ttokenizations,\n① Ａé \U0002a6a5 1234 xqzthringer "


class SentencePieceModel:
    """A BPE model with byte fallback and no normalization except a leading space. Other models raise ValueError."""

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        pieces = {}
        scores = {}
        byte_ids = {}
        surfaces = []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_control(token_id):
                surfaces.append(_CONTROL)
            elif processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            elif processor.is_byte(token_id):
                byte = int(piece[1:-1], 16)
                byte_ids[byte] = token_id
                surfaces.append(bytes([byte]).replace(_CONTROL, _NEVER_VALID))
            else:
                pieces[token_id], scores[piece] = piece, processor.get_score(token_id)
                surfaces.append(piece.encode())
        if len(byte_ids) != 256 or any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                f"{path} has no byte fallback, or has pieces that reach across words"
            )

        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._unknown_id = processor.unk_id()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array([surface == _CONTROL for surface in surfaces])
        self._opens_word = np.array(
            [
                pieces.get(token_id, "").startswith(" ")
                for token_id in range(len(processor))
            ]
        )
        self._encoder = PrefixTableEncoder(
            pieces, scores, [byte_ids[byte] for byte in range(256)]
        )
        self._cache = WordCache()
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} normalizes its text, or is not a BPE model")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without BOS and EOS, and the token count of each text."""
        data, offsets = get_utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)

        # A word is a run of spaces plus the non-space bytes that follow it.
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] > is_space[:-1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = to_binary_array(data, starts).dictionary_encode()
        words = TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(np.searchsorted(starts, offsets)),
        )
        return words.expand(self._cache.get(words.vocabulary, self._encode_words))

    def encode_marked(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `encode`, but wrap each text's token ids in BOS and EOS."""
        ids, lengths = self.encode(texts)
        special_ids = np.tile([self.begin_id, self.end_id], len(lengths))
        return (
            np.insert(
                ids, np.repeat(lengths_to_offsets(lengths), 2)[1:-1], special_ids
            ),
            lengths + 2,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of `ids` delimited by `offsets`. Out-of-vocabulary ids decode as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, byte_offsets = get_utf8_bytes(self._surfaces.take(ids))
        texts = []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            while start < stop and self._is_control[ids[start]]:
                start += 1
            has_prefix_space = start < stop and self._opens_word[ids[start]]
            texts.append(
                _decode_lenient(
                    data[byte_offsets[start] + has_prefix_space : byte_offsets[stop]]
                    .tobytes()
                    .rstrip(_CONTROL)
                )
            )
        return texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [
            self._encoder.encode(word.decode(errors="replace"))
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )


def _decode_lenient(data: bytes) -> str:
    """Decode UTF-8, dropping control sentinels and replacing each remaining invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        segments = (
            segment.decode(errors="surrogateescape") for segment in data.split(_CONTROL)
        )
        return _ESCAPED_BYTE.sub("�", "".join(segments))


def _pack_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(ids.astype("<u4"), 4 * lengths_to_offsets(lengths))


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    add_special_tokens: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add the token ids as `ids_col`, replacing any column of that name.

    With `add_special_tokens`, the ids are wrapped in BOS and EOS. They are returned as an integer array or, if
    `packed`, as one binary value of little-endian uint32s. Null text is encoded as the empty string.
    Rows are processed independently, so duplicate rows and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids, lengths = (
            broadcast_model.value.encode_marked(texts)
            if add_special_tokens
            else broadcast_model.value.encode(texts)
        )
        return _pack_ids(ids, lengths) if packed else to_list_array(ids, lengths)

    return docs.withColumn(
        ids_col,
        map_column(
            text_or_empty(text_col), encode, "binary" if packed else "array<int>"
        ),
    )


def decode_pieces(
    df: DataFrame,
    model: SentencePieceModel,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids, in either output format of `encode_pieces`, and add the text as `text_col`.

    Control ids produce no text, and invalid UTF-8 bytes become U+FFFD. An empty or null sequence
    decodes to the empty string. A null or out-of-vocabulary id decodes as the unknown piece.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    packed = df.select(column(ids_col)).schema[0].dataType == BinaryType()

    def decode(values: pa.Array) -> pa.Array:
        if packed:
            data, offsets = get_utf8_bytes(values.fill_null(b""))
            ids, offsets = data.view("<u4"), offsets // 4
        else:
            ids = values.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return pa.array(broadcast_model.value.decode(ids, offsets), pa.string())

    return df.withColumn(text_col, map_column(column(ids_col), decode, "string"))


def round_trip_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Add each text's packed token ids, including BOS and EOS, and the text decoded from them.

    Equivalent to `encode_pieces` followed by `decode_pieces`, including for edge cases. When both output
    columns of that chain are read, Spark encodes every text twice; this function encodes it once.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, lengths = broadcast_model.value.encode_marked(texts)
        decoded = pa.array(
            broadcast_model.value.decode(ids, lengths_to_offsets(lengths)), pa.string()
        )
        return pa.StructArray.from_arrays(
            [_pack_ids(ids, lengths), decoded], ["ids", "decoded"]
        )

    result = map_column(
        text_or_empty(text_col),
        encode_and_decode,
        "struct<ids: binary, decoded: string>",
    )
    return docs.withColumns({ids_col: result["ids"], decoded_col: result["decoded"]})
