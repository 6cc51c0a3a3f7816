"""Classify support requests by type from their message text, using naive Bayes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.models.codes import REQUEST_TYPES

# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASH_BUCKETS = 1 << 16


def _add_text_features(requests: DataFrame) -> DataFrame:
    """Add `features`, a binary vector of the hashed lowercase unigrams and bigrams in the message."""
    text_df = requests.withColumn("text", F.expr("coalesce(message, '')"))
    tokens_df = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
    ).transform(text_df)
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokens_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )


def fit_triage_model(requests: DataFrame, model_path: str) -> None:
    """Train on the requests that have a known type and save the model to a new directory.

    One empty request per type is added as a prior, so that the model always includes every class.
    """
    label_sql = (
        f"double(array_position(array{REQUEST_TYPES}, request_type) - 1) AS label"
    )
    prior_df = requests.sparkSession.range(0, len(REQUEST_TYPES), numPartitions=1)
    training_df = (
        requests.where(f"request_type IN {REQUEST_TYPES}")
        .selectExpr(label_sql, "message")
        .unionByName(prior_df.selectExpr("double(id) AS label", "'' AS message"))
    )
    NaiveBayes().fit(_add_text_features(training_df)).save(model_path)


def predict_request_types(requests: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `predicted_type`, based only on the message text."""
    scored_df = NaiveBayesModel.load(model_path).transform(_add_text_features(requests))
    return scored_df.selectExpr(
        *requests.columns, f"array{REQUEST_TYPES}[int(prediction)] AS predicted_type"
    )
