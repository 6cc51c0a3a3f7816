"""Tests that compare the prefix-table encoder and the decoder with the sentencepiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyboard.llm.arrays import to_list_array, lengths_to_offsets
from tallyboard.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tallyboard.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, table
from tests.support import get_final_plan, collect_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def encode_texts(model, texts):
    return to_list_array(*model.encode(pa.array(texts, pa.string()))).to_pylist()


def test_encode_matches_library_on_vocabulary_and_random_concatenations(model, library):
    rng = random.Random(5)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    concatenations = [
        "".join(rng.choices(pieces[: rng.choice([600, 32_000])], k=4))
        for _ in range(8000)
    ]
    assert encode_texts(model, pieces + concatenations) == library.encode(
        pieces + concatenations
    )


def test_encode_matches_library_on_repeats_with_tied_merges(model, library):
    units = (*" ▁a-=*\r", "ab")
    texts = [
        f"{affix}{unit * count}{affix}"
        for unit in units
        for count in range(70)
        for affix in ("", "the")
    ]
    assert encode_texts(model, texts) == library.encode(texts)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text()))
def test_encode_matches_library_on_arbitrary_text(model, library, texts):
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


def test_decode_matches_library_on_control_unknown_and_invalid_byte_tokens(
    model, library
):
    rng = random.Random(6)
    edge_case_ids = [0, 1, 2, *library.encode("  a \U0002a6a5")]
    edge_case_ids += [
        library.piece_to_id(f"<0x{byte:02X}>") for byte in b" \xe2\x96\x81\xff"
    ]
    ids = [
        rng.choices(rng.choice([edge_case_ids, range(400)]), k=rng.randrange(8))
        for _ in range(5000)
    ]
    decoded = model.decode(
        np.array(sum(ids, [])), lengths_to_offsets(list(map(len, ids)))
    )
    assert decoded == [library.decode(row) for row in ids]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, model, library, packed):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), model, packed=packed), model
    )
    results = collect_rows(decoded_df, "doc_id", "ids", "decoded", "key")
    for (_, text), (_, ids, decoded, passthrough_value) in zip(
        rows, results, strict=True
    ):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids == (
            struct.pack(f"<{len(expected)}I", *expected) if packed else expected
        )
        assert (decoded, passthrough_value) == (text or "", "theirs")


def test_round_trip_matches_encode_then_decode_with_single_udf_call(spark, model):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    )
    round_trip_df = round_trip_pieces(docs, model)
    assert (
        round_trip_df.collect()
        == decode_pieces(encode_pieces(docs, model, packed=True), model).collect()
    )
    assert get_final_plan(round_trip_df).count("run(") == 1
    assert round_trip_pieces(documents(spark, []), model).collect() == []


def test_decode_handles_null_ids_out_of_range_ids_and_empty_input(
    spark, model, library
):
    ids_df = table(
        spark, "n int, ids array<int>", enumerate([None, [], [None], [-5], [10**6]])
    )
    decoded = [
        text for _, text in collect_rows(decode_pieces(ids_df, model), "n", "decoded")
    ]
    assert decoded == ["", "", *[library.decode([0])] * 3]
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
