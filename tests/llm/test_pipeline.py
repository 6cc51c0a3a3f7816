"""Tests for the saved queries and the end-to-end pipeline on the sample corpus."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallyboard.llm import queries
from tallyboard.llm.pseudonyms import Pseudonymizer
from tallyboard.storage.scratch import ScratchSpace
from tests.llm.samples import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import collect_by_key, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def trained(spark, corpus_dir):
    return queries.toxicity_model(spark, corpus_dir)


@pytest.fixture
def trained_once(trained, monkeypatch):
    monkeypatch.setattr(queries, "toxicity_model", lambda spark, source_dir: trained)


def read_column_by_doc_id(source_dir, table_name, column):
    return dict(
        zip(
            *pq.read_table(
                f"{source_dir}/{table_name}.parquet", columns=["doc_id", column]
            )
            .to_pydict()
            .values()
        )
    )


def test_digests_match_reference_tokenizers(spark, small_dir, pieces):
    texts = read_column_by_doc_id(small_dir, "documents", "text")
    for doc_id, token_count, ids_digest, text_digest in collect_rows(
        queries.piece_digests(spark, small_dir)
    ):
        ids = pieces.encode(texts[doc_id], add_bos=True, add_eos=True)
        assert (token_count, ids_digest) == (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
        )
        assert text_digest == hashlib.sha256(pieces.decode(ids).encode()).hexdigest()
    word_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    checksums = {
        doc_id: zlib.crc32(np.array([*word_tokenizer.encode(text).ids, 2], "<u4"))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(queries.stored_tokens(spark, small_dir), "doc_id", "ids_crc32")
        == checksums
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    labels = read_column_by_doc_id(f"{data_root}/sf0.1", "labels", "toxic")
    predictions = collect_by_key(
        queries.toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out"),
        "doc_id",
        "predicted",
    )
    positive_rates = [
        np.mean(
            [
                predictions[doc_id]
                for doc_id in predictions
                if labels.get(doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_pipeline_tokenizes_filtered_deduplicated_pseudonymized_texts(
    spark, corpus_dir, pieces, trained_once
):
    texts = read_column_by_doc_id(corpus_dir, "documents", "text")
    labels = read_column_by_doc_id(corpus_dir, "labels", "toxic")
    token_ids_by_doc = collect_by_key(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids"
    )
    pseudonymizer = Pseudonymizer(queries.get_pseudonym_key(spark))
    decoded = {doc_id: pieces.decode(ids) for doc_id, ids in token_ids_by_doc.items()}
    assert decoded == {
        doc_id: pseudonymizer.rewrite(texts[doc_id])[0] for doc_id in token_ids_by_doc
    }
    assert any(decoded[doc_id] != texts[doc_id] for doc_id in token_ids_by_doc)
    assert len(set(decoded.values())) == len(token_ids_by_doc) > 0.7 * len(texts)
    assert sum(labels.get(doc_id, 0) for doc_id in token_ids_by_doc) < 0.2 * sum(
        labels.values()
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, corpus_dir, trained_once, copies
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS[:5], "the " * 50_000])
    ] * copies
    docs = with_clashing_columns(table(spark, SCHEMA, rows))
    with ScratchSpace(spark) as scratch:
        result_df = docs
        for _, stage in corpus_pipeline.STAGES:
            assert result_df.dtypes == docs.dtypes
            result_df = scratch.keep(stage(spark, result_df, corpus_dir))
        assert collect_rows(result_df, "doc_id", "record") == sorted(
            {(row[0], "theirs") for row in rows}
        )
