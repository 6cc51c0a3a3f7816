"""Test the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyboard.llm.language_model import fit_suffix_tree, score_documents
from tests.llm.samples import EDGE_CASE_TEXTS, documents, words
from tests.support import collect_rows

DEPTH = 3
SHARE = 0.001
DIVERGENCE = 5.0
SMOOTHING = 2.0
END_TOKEN = None


def generate_document(rng):
    """Generate random words mixed with phrases whose last word takes two or three words of context to predict."""
    phrases = [
        "Red hot chili",
        "piping hot tea",
        "left on the shelf",
        "right on the money",
    ]
    return " ".join(
        rng.choice(phrases) if rng.random() < 0.4 else word
        for word in words(rng, rng.randrange(60))
    )


def iter_token_contexts(text):
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - depth : i]) for depth in range(min(i, DEPTH) + 1)
        ]


class ReferenceContextTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for token, contexts in (
            pair for text in texts for pair in iter_token_contexts(text)
        ):
            for context in contexts:
                self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        frequent_contexts = (
            context
            for context in self.totals
            if context and self.totals[context] >= SHARE * self.totals[()]
        )
        retained_contexts = [
            context
            for context in frequent_contexts
            if self.divergence(context) >= DIVERGENCE
        ]
        self.states = {()} | {
            context[start:]
            for context in retained_contexts
            for start in range(len(context))
        }

    def chance(self, token, context, held_out=0):
        count = self.after[context][token] - held_out
        total = self.totals[context]
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(self.after[()]) + 1))
        prior = SMOOTHING * max(len(self.after[context]) - (held_out and not count), 1)
        return (count + prior * self.chance(token, context[1:], held_out)) / (
            total - held_out + prior
        )

    def divergence(self, context):
        return sum(
            count
            * math.log(
                self.chance(token, context, 1) / self.chance(token, context[1:], 1)
            )
            for token, count in self.after[context].items()
        )

    def scores(self, text):
        token_states = [
            (token, [c for c in contexts if c in self.states][-1])
            for token, contexts in iter_token_contexts(text)
        ]
        return (
            len(token_states),
            sum(token in self.after[()] for token, _ in token_states),
            pytest.approx(
                sum(math.log10(self.chance(token, ())) for token, _ in token_states),
                rel=1e-11,
            ),
            pytest.approx(
                sum(
                    math.log10(self.chance(token, state))
                    for token, state in token_states
                ),
                rel=1e-6,
            ),
        )


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(1)
    return [*(generate_document(rng) for _ in range(300)), *EDGE_CASE_TEXTS, "One"]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_suffix_tree(
        documents(spark, enumerate(training_texts), 3),
        DEPTH,
        SHARE,
        DIVERGENCE,
        SMOOTHING,
    )


def test_tree_retains_informative_contexts(model, training_texts):
    reference = ReferenceContextTree(training_texts)
    assert {(b"red", b"hot"), (b"left", b"on", b"the")} <= reference.states
    assert sorted(model.tree.depths[model.tree.retained]) == sorted(
        map(len, reference.states)
    )
    assert model.tree.retained.sum() < len(model.tree.keys) <= 1 + 2 * DEPTH / SHARE
    assert (model.tree.totals[0], model.tree.kinds[0]) == (
        reference.totals[()],
        len(reference.after[()]),
    )
    for state in reference.states:
        assert sum(
            reference.chance(token, state)
            for token in [*reference.after[()], b"unknown"]
        ) == pytest.approx(1)


def test_scores_unseen_and_edge_case_texts_using_longest_context(
    spark, model, training_texts
):
    rng = random.Random(2)
    reference = ReferenceContextTree(training_texts)
    texts = [
        *(generate_document(rng) for _ in range(120)),
        *EDGE_CASE_TEXTS,
        "never seen before",
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "RED HOT chili")]
    actual = collect_rows(score_documents(documents(spark, rows), model))
    assert actual == [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    unigram_log_prob, model_log_prob = (
        sum(row[col_index] for row in actual[:120]) for col_index in (3, 4)
    )
    assert model_log_prob > 0.7 * unigram_log_prob


def test_handles_empty_scoring_and_training_inputs(spark, model):
    assert score_documents(documents(spark, []), model).count() == 0
    empty_model = fit_suffix_tree(documents(spark, []))
    assert collect_rows(
        score_documents(documents(spark, [(1, "two words")]), empty_model)
    ) == [(1, 3, 0, 0.0, 0.0)]
