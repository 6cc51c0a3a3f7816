"""Document toxicity scoring with a recurrent network over word and character features.

Each text is split into overlapping windows, the network scores every window, and the document score is
a learned weighted sum of the top-k window logits. This keeps long texts from diluting a toxic passage
and lets the labels determine how much an isolated word counts. The network is trained on a bounded
sample of labelled documents, then broadcast to score the corpus in a single scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import recurrent
from tallyboard.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_offsets,
    concat_ranges,
)
from tallyboard.llm.rows import column, text_or_empty
from tallyboard.llm.tasks import map_column
from tallyboard.llm.word_inputs import (
    NUM_FEATURES,
    NUM_VIEWS,
    FeatureTable,
    TrainingView,
    describe,
    extract_feature_views,
)
from tallyboard.llm.words import WordCache, TokenizedTexts, split_words
from tallyboard.operators.keys import deduplicate_by_key
from tallyboard.storage.scratch import ScratchSpace

NUM_FOLDS = 8
WINDOW_BATCH_SIZE = 1024
CACHE_BYTES = 24 * 1024 * 1024

# Fraction of toxic documents per training batch. Clean documents are more diverse, and hard negatives are rare.
TOXIC_BATCH_FRACTION = 0.3

# Initial pooling weights for a text's top-k windows, in descending order of toxicity.
INITIAL_BLEND_WEIGHTS = (0.6, 0.2, 0.2)


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    window: int = 48
    stride: int = 40
    hidden: int = 8
    sample_documents: int = 3000
    """Maximum number of training documents per label, sampled by a hash of the text."""
    sample_bytes: int = 10 * 1024 * 1024
    """Maximum bytes of training text per label. Texts are never truncated to fit."""
    steps: int = 200
    batch_documents: int = 32
    learning_rate: float = 0.03
    vector_rate: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and at most the window, or words would go unread"
            )


@dataclass(frozen=True)
class SlidingWindows:
    """Overlapping windows that cover every word in a batch of texts."""

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    width: int

    @classmethod
    def over(cls, lengths: np.ndarray, width: int, stride: int) -> SlidingWindows:
        """Build windows from word counts, aligning each text's last window with its end. Empty texts get none."""
        max_starts = np.maximum(lengths - width, 0)
        window_counts = np.where(lengths > 0, -(-max_starts // stride) + 1, 0)
        text_indices = lengths_to_row_indices(window_counts)
        starts = lengths_to_offsets(lengths)[text_indices] + np.minimum(
            concat_ranges(0, window_counts) * stride, max_starts[text_indices]
        )
        return cls(
            text_indices, starts, np.minimum(lengths, width)[text_indices], width
        )

    def words(
        self, window_indices: np.ndarray | slice, codes: np.ndarray
    ) -> np.ndarray:
        """Return the word codes of the selected windows with shape (steps, windows), padded with -1."""
        steps = np.arange(self.width)[:, None]
        return np.where(
            steps < self.sizes[window_indices],
            codes.take(self.starts[window_indices] + steps, mode="clip"),
            -1,
        )

    def logits(
        self, weights: recurrent.Weights, word_features: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Compute the logit of every window, given the input features of each vocabulary word."""
        logits = np.empty(len(self.texts), np.float32)
        padded_features = _append_padding_row(word_features)
        for start in range(0, len(logits), WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + WINDOW_BATCH_SIZE)
            window_codes = self.words(batch_slice, codes)
            logits[batch_slice] = recurrent.forward(
                weights,
                padded_features.take(window_codes, axis=0).mT,
                window_codes >= 0,
            )
        return logits

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Return the indices of each non-empty text's top-k windows, in descending order of logit.

        A text with fewer than k windows repeats its lowest-ranked one.
        """
        offsets = find_run_offsets(self.texts)
        positions = np.minimum(
            offsets[:-1, None] + np.arange(len(INITIAL_BLEND_WEIGHTS)),
            offsets[1:, None] - 1,
        )
        return np.lexsort((-logits, self.texts))[positions]


def _append_padding_row(word_features: np.ndarray) -> np.ndarray:
    return np.vstack([word_features, np.zeros(NUM_FEATURES, np.float32)])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by the size of the training sample."""

    training: TrainingConfig
    weights: recurrent.Weights
    tables: list[FeatureTable]
    prior: float
    """Fraction of all labelled documents that are toxic."""
    cache: WordCache = field(default_factory=lambda: WordCache(CACHE_BYTES), repr=False)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = split_words(pc.ascii_lower(texts))
        if not self.tables:
            return np.where(words.lengths > 0, self.prior, 0.0)

        def compute_features(uncached_words: pa.Array) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(
                describe(self.tables, uncached_words).ravel(), NUM_FEATURES
            )

        word_features = (
            self.cache.get(words.vocabulary, compute_features)
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        windows = SlidingWindows.over(
            words.lengths, self.training.window, self.training.stride
        )
        window_logits = windows.logits(self.weights, word_features, words.codes)
        doc_logits = np.full(len(texts), -np.inf)
        doc_logits[words.lengths > 0] = (
            window_logits[windows.worst(window_logits)] @ self.weights["blend"]
        )
        return recurrent.sigmoid(
            doc_logits + _log_odds(self.prior) - _log_odds(TOXIC_BATCH_FRACTION)
        )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_toxicity(
    labelled_docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on texts labelled 0 or 1. No other columns are read.

    Rows with any other label, or with a text that is null or has no words, are dropped, and duplicates
    count once. If only one class is present, the model always predicts that class. With no valid rows,
    it predicts 0.
    """
    words, labels, prior = _sample_training_data(
        labelled_docs, config, text_col, label_col
    )
    if len(set(labels)) < 2:
        return ToxicityModel(config, {}, [], prior)
    pa.default_memory_pool().release_unused()
    return ToxicityModel(config, *_train(words, labels, config), prior)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "toxicity",
) -> DataFrame:
    """Add or replace `score_col` with a toxicity score in [0, 1], computed from the full text alone.

    Texts that are null or have no words score 0. Rows are scored independently, so duplicate rows and
    other columns are preserved.
    """
    return docs.withColumn(score_col, _scores(docs, model, text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that `score_toxicity` would score below `threshold`, without adding a score column."""
    return docs.where(_scores(docs, model, text_col) < threshold)


def _scores(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_column(
        text_or_empty(text_col),
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )


def _sample_training_data(
    labelled_docs: DataFrame, config: TrainingConfig, text_col: str, label_col: str
) -> tuple[TokenizedTexts, np.ndarray, float]:
    """Return the tokenized training sample, its labels, and the toxic fraction of all distinct examples.

    The sample is selected from hashes and sizes before any text is shuffled or collected.
    """
    examples = (
        labelled_docs.select(
            text_or_empty(text_col).alias("text"),
            column(label_col).try_cast("int").alias("label"),
        )
        .where(r"label IN (0, 1) AND text RLIKE r'\S'")
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "text"))
    )
    with ScratchSpace(labelled_docs.sparkSession) as scratch:
        metadata = examples.select(
            "label", "draw", F.expr("bigint(octet_length(text)) AS size")
        ).distinct()
        write_result = scratch.write(metadata, toxic=F.count_if(F.col("label") == 1))
        toxic_count = write_result.measures["toxic"]
        # Hashes are uniform, so this prefilter keeps about twice the target sample size regardless of input size.
        expected_rank = f"(draw / pow(2, 64) + 0.5) * if(label = 1, {toxic_count}, {write_result.count - toxic_count})"
        prefilter = f"{expected_rank} <= {2 * config.sample_documents + 100} AND size <= {config.sample_bytes}"
        candidates = write_result.rows.where(prefilter).toArrow().sort_by("draw")

    sizes_by_label = candidates.to_pandas().groupby("label")["size"]
    within_limits = (sizes_by_label.cumcount() < config.sample_documents) & (
        sizes_by_label.cumsum() <= config.sample_bytes
    )
    sample_keys = labelled_docs.sparkSession.createDataFrame(
        candidates.filter(within_limits.to_numpy(bool)).select(["label", "draw"])
    )
    sample_df = deduplicate_by_key(
        examples.join(F.broadcast(sample_keys), ["label", "draw"], "left_semi"),
        "label",
        "draw",
    )
    sample = sample_df.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    words = split_words(pc.ascii_lower(sample["text"]).combine_chunks())
    return words, sample["label"].to_numpy(), toxic_count / max(write_result.count, 1)


def _train(
    words: TokenizedTexts, labels: np.ndarray, config: TrainingConfig
) -> tuple[recurrent.Weights, list[FeatureTable]]:
    """Train the network weights and feature tables.

    Labels are document-level, so each step trains on every document's top-k windows, matching inference.
    """
    rng = np.random.default_rng(config.seed)
    folds, doc_freqs = _compute_folds_and_doc_frequencies(words, labels)
    training_views = [
        TrainingView(features, counts, doc_freqs)
        for features, counts in extract_feature_views(words.vocabulary)
    ]
    weights = recurrent.init_weights(NUM_FEATURES, config.hidden, rng)
    weights["blend"] = np.array(INITIAL_BLEND_WEIGHTS, np.float32)
    optimizer = recurrent.Adam(weights)
    doc_offsets = lengths_to_offsets(words.lengths)
    sampling_probs = (
        [1 - TOXIC_BATCH_FRACTION, TOXIC_BATCH_FRACTION] / np.bincount(labels)
    )[labels]

    for step in range(config.steps):
        fold = rng.choice(folds, p=sampling_probs / sampling_probs.sum())
        fold_docs = np.flatnonzero(folds == fold)
        batch = rng.choice(
            fold_docs,
            config.batch_documents,
            p=sampling_probs[fold_docs] / sampling_probs[fold_docs].sum(),
        )
        batch_vocab, codes = np.unique(
            words.codes[concat_ranges(doc_offsets[batch], words.lengths[batch])],
            return_inverse=True,
        )
        word_features = np.hstack(
            [view.describe(batch_vocab, fold) for view in training_views]
        )

        windows = SlidingWindows.over(
            words.lengths[batch], config.window, config.stride
        )
        top_codes = windows.words(
            windows.worst(windows.logits(weights, word_features, codes)).ravel(), codes
        )
        gradients, input_grads = _compute_gradients(
            weights,
            _append_padding_row(word_features)[top_codes].mT,
            top_codes >= 0,
            labels[batch],
        )

        lr_scale = min(1, 2 * (1 - step / config.steps))
        optimizer.step(gradients, config.learning_rate * lr_scale)
        weights["blend"].clip(min=0, out=weights["blend"])
        for view, view_grads in zip(
            training_views, np.hsplit(input_grads.mT[top_codes >= 0], NUM_VIEWS)
        ):
            view.learn(
                batch_vocab[top_codes[top_codes >= 0]],
                view_grads,
                config.vector_rate * lr_scale,
            )
    return weights, [view.table for view in training_views]


def _compute_gradients(
    weights: recurrent.Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[recurrent.Weights, np.ndarray]:
    """Return the weight and input gradients of the mean log loss, given top-k windows grouped by document."""
    activations: list = []
    logits = recurrent.forward(weights, inputs, mask, activations).reshape(
        len(labels), -1
    )
    doc_logit_grads = (
        recurrent.sigmoid(logits @ weights["blend"]) - labels.astype(np.float32)
    ) / len(labels)
    gradients, input_grads = recurrent.backward(
        weights, activations, np.outer(doc_logit_grads, weights["blend"]).ravel()
    )
    return gradients | {"blend": doc_logit_grads @ logits}, input_grads


def _compute_folds_and_doc_frequencies(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's fold and each word's document frequency by fold and label.

    Folds are assigned by the MinHash of a document's word bigrams, so near duplicates usually share a fold.
    """
    hashes, folds = words.hashes(), []
    doc_freqs = np.zeros((NUM_FOLDS, 2, len(hashes)), np.int32)
    for codes, label in zip(
        np.split(words.codes, np.cumsum(words.lengths)[:-1]), labels
    ):
        folds.append(
            int(splitmix64(hashes[codes] * 3 + np.roll(hashes[codes], 1)).min())
            % NUM_FOLDS
        )
        doc_freqs[
            folds[-1], label, codes
        ] += 1  # NumPy increments a repeated index only once.
    return np.array(folds), doc_freqs
