"""Corpus preprocessing pipeline: toxicity filtering, deduplication, pseudonymization, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages
except the last preserve the input columns. Handling of null and empty texts, duplicate rows, extra columns
and empty tables is documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import queries
from tallyboard.llm.mixing import mix_documents, compute_temperature_weights
from tallyboard.llm.pseudonyms import pseudonymize
from tallyboard.llm.sentence_pieces import SentencePieceModel, encode_pieces
from tallyboard.llm.text_dedup import drop_near_duplicates
from tallyboard.llm.toxicity import drop_toxic
from tallyboard.storage.scratch import ScratchSpace


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a neural classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute `n_chars`."""
    pseudonymized = pseudonymize(docs, queries.get_pseudonym_key(spark), spans_col=None)
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling those that exceed their share."""
    return mix_documents(docs, compute_temperature_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece token `ids`, including BOS and EOS, and their count in `n_tokens`."""
    encoded = encode_pieces(
        docs,
        SentencePieceModel(
            queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
        ),
    )
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_copy),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in `sf_dir`.

    Each stage's output is checkpointed to shared storage, so losing an executor only recomputes
    part of one stage. A checkpoint is deleted once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    input_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        output_scratch = ScratchSpace(spark)
        with input_scratch:
            docs = output_scratch.keep(stage(spark, docs, sf_dir))
        input_scratch = output_scratch
    return docs
