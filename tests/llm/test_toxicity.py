import random

import numpy as np
import pyarrow as pa
import pytest

from tallyboard.llm import recurrent
from tallyboard.llm.toxicity import (
    TrainingConfig,
    SlidingWindows,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import collect_rows

SCHEMA = "text string, toxic int"

# Synthetic slurs. The last one is held out of training but shares a prefix with the others.
SLURS = [f"grobx{suffix}" for suffix in SYLLABLES]


def generate_examples(rng, count):
    for n in range(count):
        tokens = words(rng, rng.randrange(10, 150))
        for _ in range(2 * (n % 5 == 0)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(SLURS[:-1]))
        yield " ".join(tokens), int(n % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_examples(random.Random(9), 500),
        (None, 1),
        (" ", 0),
        ("unlabelled", None),
        ("mislabelled", 7),
    ]
    training_df = with_clashing_columns(table(spark, SCHEMA, rows * 2))
    return fit_toxicity(training_df, TrainingConfig(sample_documents=150, steps=100))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    output_grads = rng.standard_normal(4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    recurrent.forward(weights, inputs, mask, trace := [])
    weight_grads, input_grads = recurrent.backward(weights, trace, output_grads)
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        perturbation = 1e-7 * rng.standard_normal(values.shape)
        baseline = recurrent.forward(weights, inputs, mask)
        values += perturbation
        finite_difference = output_grads @ (
            recurrent.forward(weights, inputs, mask) - baseline
        )
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_windows_overlap_and_cover_all_words_within_text_boundaries():
    lengths = np.array([0, 1, 8, 9, 0, 23])
    windows = SlidingWindows.over(lengths, width=8, stride=5)
    word_to_text = np.repeat(np.arange(6), lengths)
    word_indices = windows.words(slice(None), np.arange(lengths.sum()))
    assert set(word_indices.ravel()) == {-1, *range(lengths.sum())}
    assert ((word_to_text[word_indices] == windows.texts) | (word_indices < 0)).all()
    assert windows.starts[windows.texts == 5].tolist() == [18, 23, 28, 33]


def test_classifies_held_out_documents(model):
    texts, labels = zip(*generate_examples(random.Random(10), 400))
    assert model.prior == pytest.approx(0.2)
    assert ((model.score(pa.array(texts)) >= 0.3) == labels).mean() >= 0.99


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_spelling(model):
    long_text = EDGE_CASE_TEXTS[-1]
    short_text = random_text(random.Random(11), 20)
    texts = [
        long_text,
        f"{long_text} {SLURS[0].upper()}! {SLURS[1]}",
        short_text,
        f"{SLURS[-1]} {short_text} {SLURS[-1]}",
    ]
    assert (model.score(pa.array(texts)) >= 0.3).tolist() == [False, True, False, True]


def test_spark_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, " ".join(SLURS)]
    docs = documents(spark, [*enumerate(texts), (None, texts[3]), (None, texts[3])])
    scores = [
        score
        for _, score in collect_rows(score_toxicity(docs, model), "doc_id", "toxicity")
    ]
    unbatched_scores = [
        model.score(pa.array([text], pa.string()))[0]
        for text in [*texts, texts[3], texts[3]]
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-5) and scores[:3] == [
        0,
        0,
        0,
    ]
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_rows(filtered_df, "doc_id")] == [
        *range(len(EDGE_CASE_TEXTS)),
        None,
        None,
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("rows", "expected"), [([], 0), ([("only toxic", 1)], 1)])
def test_empty_or_single_class_training_data_gives_constant_score(
    spark, rows, expected
):
    assert fit_toxicity(table(spark, SCHEMA, rows)).score(
        pa.array(["any text", ""])
    ).tolist() == [expected, 0]
