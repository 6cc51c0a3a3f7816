"""Test the generic operators against brute-force Python implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyboard.operators.compare import diff_tables
from tallyboard.operators.graph import connected_components, nearest_roots
from tallyboard.operators.keys import join_dimension
from tallyboard.operators.series import fill_gaps, build_time_spine
from tallyboard.operators.summaries import summarise_tables
from tallyboard.operators.timeline import (
    aggregate_preceding_rows,
    as_of_join,
    add_previous_row,
)
from tallyboard.storage.scratch import ScratchSpace
from tests.support import collect_by_key, make_df, collect_rows, parse_utc

EDGE_SCHEMA = "src string, dst string"
TIMESTAMPS = [
    parse_utc("1969-12-31T22:00") + timedelta(minutes=25 * step) for step in range(14)
]


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


class CountingScratch(ScratchSpace):
    writes = 0

    def write(self, df, **metrics):
        self.writes += 1
        return super().write(df, **metrics)


def test_join_dimension_matches_null_keys_only_when_enabled(spark):
    fact_df = make_df(spark, "key string", ("a",), ("b",), (None,))
    dimension_df = make_df(spark, "key string, value int", ("a", 1), (None, 2))
    assert collect_rows(join_dimension(fact_df, dimension_df, "key")) == [
        ("a", 1),
        ("b", None),
        (None, None),
    ]
    assert collect_rows(
        join_dimension(fact_df, dimension_df, "key", match_null=True)
    ) == [("a", 1), ("b", None), (None, 2)]


def test_previous_row_handles_time_bucket_boundaries_ties_and_nulls(spark):
    rng = random.Random(1)
    timestamps = [*TIMESTAMPS, *[None] * 6]
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice(timestamps),
            rng.choice(timestamps),
            f"{n * 37:x}",
        )
        for n in range(400)
    ]
    expected, last_id_by_key = {}, {}
    for key, _, _, row_id in sorted(rows, key=lambda row: nulls_last_key(*row[1:])):
        expected[row_id], last_id_by_key[key] = last_id_by_key.get(key), row_id

    input_df = make_df(
        spark, "key string, created timestamp, updated timestamp, id string", *rows
    )
    lagged_df = add_previous_row(
        input_df.repartition(3), "key", ["created", "updated"], "id", ["id"]
    )
    assert (
        collect_by_key(
            lagged_df.selectExpr("id", "previous.id AS before"), "id", "before"
        )
        == expected
    )


def test_running_sum_includes_only_preceding_rows(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("ab"), rng.choice(TIMESTAMPS), n, rng.choice([None, -3, 1, 5]))
        for n in range(150)
    ]

    def sum_preceding(row):
        amounts = [
            r[3]
            for r in rows
            if r[0] == row[0] and r[1:3] < row[1:3] and r[3] is not None
        ]
        return sum(amounts) if amounts else None

    input_df = make_df(
        spark, "key string, instant timestamp, id int, amount bigint", *rows
    )
    running_sum_df = aggregate_preceding_rows(
        input_df, "key", ["instant", "id"], {"amount": F.sum}
    )
    assert collect_by_key(running_sum_df, "id", "amount") == {
        row[2]: sum_preceding(row) for row in rows
    }


def test_as_of_join_selects_latest_version_at_or_before_each_event(spark):
    rng = random.Random(3)
    events = [(n, rng.choice("abc"), rng.choice(TIMESTAMPS)) for n in range(120)]
    versions = [
        (rng.choice("abd"), rng.choice(TIMESTAMPS[3::3]), rng.choice([1, 2, None]), n)
        for n in range(30)
    ]

    def get_version_as_of(key, timestamp):
        candidates = [
            version
            for version in versions
            if version[0] == key and version[1] <= timestamp
        ]
        return (
            max(candidates, key=lambda version: nulls_last_key(*version[1:]))[3]
            if candidates
            else None
        )

    joined_df = as_of_join(
        make_df(spark, "id int, key string, used timestamp", *events),
        make_df(spark, "key string, since timestamp, rank int, version int", *versions),
        key="key",
        event_time="used",
        version_time="since",
        values=["version"],
        tie_breaks=["rank", "version"],
    )
    assert collect_by_key(joined_df, "id", "in_force.version") == {
        n: get_version_as_of(key, timestamp) for n, key, timestamp in events
    }


def test_time_spine_has_one_row_per_day(spark):
    days = [day for (day,) in collect_rows(build_time_spine(spark))]
    assert days == [date(2020, 1, 1) + timedelta(n) for n in range(4018)]


def test_fill_gaps_adds_missing_periods_and_preserves_existing_rows(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    series_df = make_df(
        spark,
        "key string, month date, n bigint",
        (None, february, 4),
        ("old", date(2020, 1, 1), 9),
    )
    filled_df = fill_gaps(
        series_df, ["key"], "month", date(2024, 1, 15), date(2024, 2, 3), "month"
    )
    added_rows = [("old", january, 0), ("old", february, 0), (None, january, 0)]
    assert collect_rows(filled_df) == [
        ("old", date(2020, 1, 1), 9),
        *added_rows,
        (None, february, 4),
    ]


def test_summary_includes_empty_tables(spark):
    tables = {"full": spark.range(3), "empty": spark.range(0)}
    assert collect_rows(summarise_tables(tables, F.max("id"))) == [
        ("empty", 0, None),
        ("full", 3, 2),
    ]


def test_diff_distinguishes_null_from_empty_and_missing_from_extra(spark):
    schema = "id int, b string, a string"
    source_df = make_df(spark, schema, (1, None, "x"), (2, None, "x"), (3, None, None))
    target_df = make_df(spark, schema, (1, None, "x"), (2, "", None), (4, None, None))
    expected = [(2, "different", "a,b"), (3, "missing", None), (4, "extra", None)]
    assert collect_rows(diff_tables(source_df, target_df, "id")) == expected


def make_graph_edges():
    """Build edges for a sparse random graph, a long chain, a star, a ladder and two cycles, one with an exit edge."""
    rng = random.Random(4)
    edges = {(f"r{rng.randrange(60)}", f"r{rng.randrange(90)}") for _ in range(75)}
    edges |= {(f"chain{n + 1}", f"chain{n}") for n in range(500)}
    edges |= {(f"leaf{n}", "hub") for n in range(100)}
    edges |= {
        (f"{src_side}{n + 1}", f"{dst_side}{n}")
        for n in range(4)
        for src_side in "xy"
        for dst_side in "xy"
    }
    edges |= {
        (f"{cycle}{n}", f"{cycle}{(n + 1) % 3}")
        for n in range(3)
        for cycle in ("closed", "open")
    }
    edges |= {("below", "closed0"), ("open1", "hub")}
    return sorted((src, dst) for src, dst in edges if src != dst)


def test_connected_components_match_brute_force_in_few_iterations(spark):
    edges = make_graph_edges()
    expected_components = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        expected_components.update(
            dict.fromkeys(
                merged := expected_components[src] | expected_components[dst], merged
            )
        )

    with CountingScratch(spark) as scratch:
        labels = collect_by_key(
            connected_components(make_df(spark, EDGE_SCHEMA, *edges), scratch),
            "node",
            "component",
        )
    actual_components = defaultdict(set)
    for node, component in labels.items():
        actual_components[component].add(node)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_components.values()
    )
    assert all(component in nodes for component, nodes in actual_components.items())
    assert scratch.writes <= 21


def test_nearest_roots_match_breadth_first_search_in_few_iterations(spark):
    edges = make_graph_edges()
    non_root_nodes = {src for src, _ in edges}
    visited = {dst: (dst, 0) for _, dst in edges if dst not in non_root_nodes}
    while frontier := [
        (src, visited[dst])
        for src, dst in edges
        if dst in visited and src not in visited
    ]:
        for node, (root, depth) in sorted(frontier, reverse=True):
            visited[node] = (root, depth + 1)

    with CountingScratch(spark) as scratch:
        actual = collect_by_key(
            nearest_roots(make_df(spark, EDGE_SCHEMA, *edges), scratch),
            "node",
            "root",
            "depth",
        )
    assert actual == {node: visited.get(node, (None, None)) for node in non_root_nodes}
    assert scratch.writes <= 12


@pytest.mark.parametrize("operator", [connected_components, nearest_roots])
def test_empty_graph_returns_no_rows(spark, operator):
    with ScratchSpace(spark) as scratch:
        assert operator(make_df(spark, EDGE_SCHEMA), scratch).count() == 0
