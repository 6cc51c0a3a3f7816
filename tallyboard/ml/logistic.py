"""Train, save and apply a logistic regression model over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARISATION = 0.01
MAX_ITERATIONS = 100


def _build_feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble a vector of log-transformed features, which are long-tailed counts. Nulls are treated as 0."""
    return array_to_vector(
        F.expr(
            f"array({', '.join(f'log1p(coalesce({name}, 0))' for name in feature_cols)})"
        )
    )


def fit(
    examples_df: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a model that predicts the boolean `label_col` and save it to a new directory.

    One all-zero example per class is added as a prior, so that an empty or single-class training
    set still yields finite probabilities.
    """
    prior_df = examples_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"id = 1 AS {label_col}"
    )
    training_df = examples_df.select(label_col, *feature_cols).unionByName(
        prior_df, allowMissingColumns=True
    )
    vectorized_df = training_df.select(
        _build_feature_vector(feature_cols).alias("features"),
        F.expr(f"double({label_col}) AS label"),
    )
    LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        vectorized_df
    ).save(model_path)


def score(
    df: DataFrame, feature_cols: Sequence[str], model_path: str, output_col: str
) -> DataFrame:
    """Add the saved model's positive-class probability for each row as `output_col`."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        df.withColumn("features", _build_feature_vector(feature_cols))
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
