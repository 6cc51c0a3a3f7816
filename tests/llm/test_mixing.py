import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from tallyboard.llm.mixing import (
    MAX_PERIOD,
    mix_documents,
    build_pfair_schedule,
    compute_temperature_weights,
)
from tallyboard.operators import keys
from tallyboard.session import settings_applied
from tests.llm.samples import table, with_clashing_columns
from tests.support import collect_by_key, get_final_plan, collect_rows

SCHEMA = "doc_id long, source string"

# With deadlines only (no release times), "web" would be scheduled several blocks ahead of the low-weight sources.
WEIGHTS = {None: 1, "books": 1, "code": 2, "news": 1, "web": 9, "wiki": 1}
SOURCE_SIZES = {
    None: 40,
    "books": 25,
    "code": 90,
    "news": 60,
    "web": 700,
    "wiki": 50,
    "unweighted": 5,
}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return with_clashing_columns(table(spark, SCHEMA, enumerate(sources)))


def reference_schedule(block_size):
    """Build the expected Pfair schedule one slot at a time, stopping when the selected source is exhausted."""
    shares = {
        source: Fraction(weight, sum(WEIGHTS.values()))
        for source, weight in WEIGHTS.items()
    }
    block_counts, schedule = Counter(), []
    while True:
        released = [
            source
            for source in shares
            if math.floor(block_counts[source] / shares[source]) <= len(schedule)
        ]
        source = min(
            released,
            key=lambda source: math.ceil((block_counts[source] + 1) / shares[source]),
        )
        if block_counts[source] * block_size >= SOURCE_SIZES[source]:
            return schedule
        schedule.append(source)
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - share * len(schedule)) < 1
            for source, share in shares.items()
        )


def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(docs):
    schedule_df = build_pfair_schedule(
        docs, WEIGHTS | {"absent": 5, "unweighted": 0}, block_size=3
    )
    rows = schedule_df.collect()
    weighted_rows = [row for row in rows if row.source != "unweighted"]
    assert sorted(row.doc_id for row in rows) == list(range(sum(SOURCE_SIZES.values())))
    assert sorted({(row.slot, row.source) for row in rows if row.in_mix}) == list(
        enumerate(reference_schedule(3))
    )
    assert all(
        row.release <= row.slot == row.position // 3 < row.deadline
        for row in weighted_rows
    )
    assert len({row.position for row in weighted_rows}) == len(weighted_rows)
    assert {
        (row.slot, row.in_mix, row.rank) for row in rows if row.source == "unweighted"
    } == {(None, False, "theirs")}
    assert "Python" not in get_final_plan(schedule_df)


def test_mix_is_ordered_and_independent_of_partitioning(spark, docs):
    mixed_df = mix_documents(docs, WEIGHTS, block_size=1)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes
    assert [row.source for row in rows] == reference_schedule(1)
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            mix_documents(docs.repartition(5), WEIGHTS, block_size=1).collect() == rows
        )


def test_temperature_weights_downsample_large_sources_and_keep_small_ones(spark):
    docs = table(spark, SCHEMA, enumerate(["large"] * 81 + ["small"] * 16 + [None] * 1))
    assert collect_by_key(compute_temperature_weights(docs), "source", "weight") == {
        "large": 63,
        "small": 16,
        None: 1,
    }
    large_df = spark.range(10 * MAX_PERIOD).selectExpr("string(id % 7) AS source")
    assert (
        0.99 * MAX_PERIOD
        < sum(
            collect_by_key(
                compute_temperature_weights(large_df), "source", "weight"
            ).values()
        )
        <= MAX_PERIOD
    )


@pytest.mark.parametrize("broadcast_limit", [keys.BROADCAST_LIMIT_BYTES, 0])
def test_keeps_all_sources_when_they_outnumber_slots(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    docs = spark.range(3 * MAX_PERIOD).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, string(id)) AS source"
    )
    rows = build_pfair_schedule(
        docs, compute_temperature_weights(docs, exponent=1), block_size=1
    ).collect()
    mix = sorted((row.slot, row.source) for row in rows if row.in_mix)
    null_share = next(row.target_share for row in rows if row.source is None)
    running_null_counts = accumulate(source is None for _, source in mix)
    assert sorted(row.doc_id for row in rows) == list(range(3 * MAX_PERIOD))
    assert all(row.in_mix for row in rows if row.source is not None)
    assert all(
        abs(count - null_share * (slot + 1)) < 1
        for (slot, _), count in zip(mix, running_null_counts)
    )


def make_source_documents(spark, sizes):
    sizes_df = table(spark, "source string, size int", sizes.items())
    exploded_df = sizes_df.selectExpr("source", "explode(sequence(1, size)) AS number")
    return exploded_df.selectExpr("xxhash64(source, number) AS doc_id", "source")


def reference_target_sizes(sizes):
    scale = sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    return {
        source: min(size, round(math.sqrt(size) * scale))
        for source, size in sizes.items()
    }


def test_long_tail_sources_match_their_target_sizes(spark):
    sizes = {f"site-{rank}": 30_000 // rank**2 + 1 for rank in range(1, 200)}
    docs = make_source_documents(spark, sizes)
    rows = build_pfair_schedule(docs, compute_temperature_weights(docs)).collect()
    assert Counter(row.source for row in rows if row.in_mix) == reference_target_sizes(
        sizes
    )
    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_downsampled_rare_source_does_not_displace_fully_sampled_sources(spark):
    sizes = {f"site-{number}": 1 for number in range(3 * MAX_PERIOD)} | {
        None: 9,
        "blog": 8,
        "web": 400,
    }
    docs = make_source_documents(spark, sizes)
    mixed_df = mix_documents(docs, compute_temperature_weights(docs))
    assert Counter(row.source for row in mixed_df.collect()) == reference_target_sizes(
        sizes
    )


def test_rounded_up_weights_fit_within_max_period(spark):
    docs = spark.range(18_000).selectExpr("string(id DIV 3) AS source")
    weights = collect_by_key(
        compute_temperature_weights(docs), "source", "weight"
    ).values()
    assert min(weights) >= 1 and sum(weights) <= MAX_PERIOD


def test_exhausted_rare_source_does_not_truncate_mix(spark):
    docs = table(spark, SCHEMA, enumerate(["web"] * 12 + [None]))
    weights_df = table(
        spark, "source string, weight double", [("web", 3.0), (None, 0.25)]
    )
    assert collect_rows(
        mix_documents(docs, weights_df, block_size=1), "doc_id"
    ) == collect_rows(docs, "doc_id")
    assert collect_rows(
        mix_documents(docs.where("source IS NULL"), weights_df), "doc_id"
    ) == [(12,)]


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    docs = table(spark, SCHEMA, [(1, "a"), (1, "a"), (None, "b"), (None, "b")])
    assert collect_rows(
        build_pfair_schedule(docs, {"a": 1, "b": 1}, 1), "position", "source"
    ) == list(enumerate("abab"))


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    assert (
        build_pfair_schedule(empty_df, compute_temperature_weights(empty_df)).count()
        == 0
    )


@pytest.mark.parametrize(
    "weights", [{"web": 0.5}, {"web": -1}, {"web": MAX_PERIOD, "code": 1}]
)
def test_rejects_invalid_weights(docs, weights):
    with pytest.raises(ValueError, match="weights"):
        build_pfair_schedule(docs, weights)
