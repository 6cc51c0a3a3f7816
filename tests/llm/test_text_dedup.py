import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyboard.llm import text_dedup
from tallyboard.llm.sketching import (
    min_matching_coordinates,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from tallyboard.llm.text_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_connected_components,
    words,
)
from tests.support import collect_rows


def plain_set(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


def corpus():
    """Return texts with near-threshold groups, a transitive chain, a shared passage, and pairs at and just below the threshold."""
    rng = random.Random(3)
    base_words = words(rng, 150)
    passage = random_text(rng, 60)
    chain_words = [f"w{n}" for n in range(400)]
    return [
        *(
            apply_random_edits(rng, base_words, rng.choice([1, 2, 3, 4, 5, 6]))
            for _ in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 12)),
        *(f"{passage} {random_text(rng, 12)}" for _ in range(30)),
        *(" ".join(f"a{n}" for n in range(count)) for count in (34, 44)),
        *(" ".join(f"b{n}" for n in range(count)) for count in (34, 45)),
        *(random_text(rng, 80) for _ in range(20)),
        *[
            "same short text",
            "SAME  short\ntext",
            "short text",
            "é É",
            "é é",
            "la " * 9,
            "la " * 50,
            "la la la la",
        ],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and an ending",
    ]


def test_shingle_sets_match_reference_sizes_and_overlaps():
    texts = corpus()[::5] + EDGE_CASE_TEXTS
    hashed_sets = compute_shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(plain_set, texts))
    assert list(map(len, hashed_sets)) == list(map(len, reference_sets))
    overlaps = [len(np.intersect1d(a, b)) for a, b in combinations(hashed_sets, 2)]
    assert overlaps == [len(a & b) for a, b in combinations(reference_sets, 2)]


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_fill_all_coordinates_and_estimate_jaccard_similarity(union):
    shingle_hashes = np.random.default_rng(0).integers(
        2**63, size=(200, union), dtype=np.uint64
    )
    full_sketches = compute_similarity_sketches(list(shingle_hashes), 240, seed=1)
    subset_sketches = compute_similarity_sketches(
        list(shingle_hashes[:, : union * 3 // 4]), 240, seed=1
    )
    match_counts = (full_sketches == subset_sketches).sum(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert match_counts.mean() == pytest.approx(180, abs=2)
    assert match_counts.min() >= min_matching_coordinates(240, 0.75, 1e-7) > 130


def test_groups_match_brute_force_when_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "BLOCK_DOCUMENTS", 10)
    texts = corpus()
    texts = dict(zip(random.Random(4).sample(range(-50, 1000), len(texts)), texts))
    shingle_sets = {doc_id: plain_set(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 4 * overlap >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    groups = reference_connected_components(shingle_sets, edges)

    rows = [*texts.items(), *list(texts.items())[:3], (None, "same short text")]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]
    assert collect_rows(find_near_duplicates(documents(spark, rows))) == expected


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, None),
        (4, None),
        (5, "z"),
        (5, "y"),
        (None, "a b"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "y"),
        (None, "a b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
