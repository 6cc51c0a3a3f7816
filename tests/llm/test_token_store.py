import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyboard.llm.arrays import to_list_array
from tallyboard.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from tallyboard.llm.text_encoder import TextEncoder
from tallyboard.llm.token_store import TokenStoreLayout, write_tokens
from tallyboard.session import settings_applied
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_final_plan, collect_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_TOKEN_ID = 2

ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    *((n, random_text(random.Random(n), 40)) for n in range(10, 400)),
    *[(900, "twice")] * 2,
]


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER_FILE), by_word=True)


@pytest.fixture(scope="module")
def expected():
    ids = [
        [*row, END_TOKEN_ID]
        for row in reference_token_ids(WORD_TOKENIZER_FILE, [text for _, text in ROWS])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (offset, doc_id, len(row), row)
        for (doc_id, _), offset, row in zip(ROWS, offsets, ids)
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, encoder, tmp_path_factory):
    layout = TokenStoreLayout(
        request.param, row_group_bytes=4096, page_bytes=1024, page_rows=4
    )
    path = str(tmp_path_factory.mktemp("store") / request.param)
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return write_tokens(
            documents(spark, random.Random(7).sample(ROWS, len(ROWS))),
            path,
            encoder,
            END_TOKEN_ID,
            layout,
        )


def test_by_word_encoding_matches_reference_tokenizer(encoder):
    rng = random.Random(8)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0 '.7ΣİA",
        "́",
        "e",
        "'s",
        "it",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "한",
        "ᄒ",
        "ᅡ",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=12)) for _ in range(2000)),
    ]
    assert to_list_array(
        *encoder.encode(pa.array(texts))
    ).to_pylist() == reference_token_ids(WORD_TOKENIZER_FILE, texts)


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(resolve_tokenizer_path(BYTE_TOKENIZER), by_word=True)
    encoded = TextEncoder(resolve_tokenizer_path(BYTE_TOKENIZER)).encode(
        pa.array(EDGE_CASE_TEXTS[1:])
    )
    assert to_list_array(*encoded).to_pylist() == reference_token_ids(
        BYTE_TOKENIZER, EDGE_CASE_TEXTS[1:]
    )


def test_documents_are_stored_in_id_order_with_start_offsets(store, expected):
    assert (
        collect_rows(store.documents(), "start", "doc_id", "n_tokens", "ids")
        == expected
    )
    assert pq.read_table(f"{store.path}/tokens")["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in ROWS
    ]


def test_parquet_files_use_configured_encoding_row_groups_and_page_indexes(store):
    footers = [
        pq.read_metadata(path)
        for path in pq.ParquetDataset(f"{store.path}/tokens").files
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    doc_id_chunk, *_, ids_chunk = map(footers[-1].row_group(0).column, range(5))
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index
    assert (
        "DELTA_BINARY_PACKED" if store.path.endswith("delta") else "RLE_DICTIONARY"
    ) in ids_chunk.encodings


def test_span_reads_predicate_pushdown_and_column_pruning(spark, store, expected):
    token_stream = [token for *_, ids in expected for token in ids]
    for start, stop in (
        (len(token_stream) - 9000, len(token_stream) + 5),
        (5, 6),
        (len(token_stream), len(token_stream) + 1),
    ):
        span_rows = collect_rows(store.span(start, stop), "start", "ids")
        assert [token for _, ids in span_rows for token in ids] == token_stream[
            start:stop
        ]
    with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(store.documents().where("doc_id = 77").select("start"))
    assert "EqualTo(doc_id,77)" in plan and "ids:array" not in plan


def test_empty_input_writes_empty_store(spark, encoder, tmp_path):
    assert (
        write_tokens(
            documents(spark, []), str(tmp_path / "store"), encoder, END_TOKEN_ID
        )
        .documents()
        .count()
        == 0
    )
