"""Run the corpus operators with production settings on a directory with one `<table>.parquet` per table.

Queries that produce text, token ids or files return digests, which are cheap to compare between runs.
"""

from __future__ import annotations

import logging
import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arrays import lengths_to_offsets
from tallyboard.llm.embedding_dedup import find_near_duplicate_vectors
from tallyboard.llm.language_model import fit_suffix_tree, score_documents
from tallyboard.llm.mixing import build_pfair_schedule, compute_temperature_weights
from tallyboard.llm.neighbours import build_index, find_nearest_neighbours
from tallyboard.llm.pseudonyms import pseudonymize
from tallyboard.llm.rows import text_or_empty
from tallyboard.llm.sentence_pieces import SentencePieceModel, round_trip_pieces
from tallyboard.llm.sharding import write_shuffled_shards
from tallyboard.llm.tasks import map_column
from tallyboard.llm.text_dedup import find_near_duplicates
from tallyboard.llm.text_encoder import TextEncoder
from tallyboard.llm.token_store import write_tokens
from tallyboard.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyboard.operators.keys import INPUT_PARTITION_ID_SQL, broadcast_or_salted_join
from tallyboard.storage.scratch import ScratchSpace

NUM_SHARDS = 16
QUERY_SAMPLE_INTERVAL = 20
TOXICITY_THRESHOLD = 0.3

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_ID = 2

# Session config for the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.tallyboard.pseudonyms.secret"

# Fallback when no key is configured. It is public, so anyone can reverse the pseudonyms it produces.
DEMO_PSEUDONYM_KEY = "public key for trial runs only"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key configured in PSEUDONYM_KEY_CONF. If it is unset, log a warning and use the demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or DEMO_PSEUDONYM_KEY).encode()


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} = {fold}")


def suffix_tree_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree model trained on 90% of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, 10)
    model = fit_suffix_tree(docs.where(~held_out))
    train_tokens = F.lit(int(model.tree.totals[0])).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each embedding to a group of near duplicates with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), within="label"
    )


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a shuffled copy of the corpus and read back each document's shard, slot, size and checksum."""
    sharded_df = write_shuffled_shards(
        read_table(spark, source_dir, "documents"),
        ScratchSpace(spark).new_path(),
        NUM_SHARDS,
    )
    text = text_or_empty("text").cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's position in an even interleaving of the sources, with large ones downweighted."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source")
    return build_pfair_schedule(docs, compute_temperature_weights(docs))


def text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def piece_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    model = SentencePieceModel(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return round_trip_pieces(docs, model).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a Parquet token store and read back each document's offset, token count and checksum."""

    def compute_checksums(ids: pa.ListArray) -> pa.Array:
        values = ids.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    encoder = TextEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    store = write_tokens(
        read_table(spark, source_dir, "documents"),
        ScratchSpace(spark).new_path(),
        encoder,
        EOS_ID,
    )
    checksum = map_column(F.col("ids"), compute_checksums, "long").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, searching all embeddings."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings),
        embeddings.where(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"),
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out 25% of them."""
    labels = read_table(spark, source_dir, "labels").where(~_in_fold(2, 4))
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return fit_toxicity(
        broadcast_or_salted_join(
            docs, doc_labels, "doc_id", spread_by=[INPUT_PARTITION_ID_SQL], how="inner"
        )
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    scored_df = score_toxicity(
        read_table(spark, source_dir, "documents"), toxicity_model(spark, source_dir)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their positions."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_pseudonyms", F.size("pii").cast("long")
    )
