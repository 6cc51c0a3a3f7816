import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallyboard.llm import rows, tasks
from tallyboard.llm.arrays import chunk_by_size, pack, unpack
from tallyboard.llm.words import WordCache, split_words
from tallyboard.storage.scratch import ScratchSpace
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import collect_by_key


def test_split_words_splits_on_ascii_whitespace_only():
    texts = ["unread", *EDGE_CASE_TEXTS, "last "]
    actual = split_words(pa.array(texts)[1:])
    expected = [(text or "").encode().split() for text in texts[1:]]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert actual.vocabulary.take(actual.codes).cast(pa.binary()).to_pylist() == sum(
        expected, []
    )


def test_pack_unpack_round_trip():
    arrays = [
        np.array([2**63, 1], np.uint64),
        np.empty(0, np.int16),
        np.array([True]),
        np.array([-1.5], np.float32),
    ]
    assert [(a.dtype, a.tolist()) for a in unpack(pack(*arrays))] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 2, 9, 0, 1]), 4)) == [(0, 2), (2, 3), (3, 5)]


def test_word_cache_computes_each_word_once_until_full():
    computed, cache = [], WordCache(capacity_bytes=60)

    def compute(uncached_words):
        computed.extend(uncached_words.to_pylist())
        return pc.utf8_upper(uncached_words)

    for batch in (["a", "b"], ["c", "a"], ["b"], ["x" * 40, "c"], ["a"]):
        assert cache.get(pa.array(batch), compute).to_pylist() == [
            word.upper() for word in batch
        ]
    assert computed == ["a", "b", "c", "x" * 40, "a"]


def test_cumulative_offsets_span_groups_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(rows, "RUNNING_GROUP_ROWS", 4)
    sizes_df = spark.range(0, 40, 3).selectExpr("id AS number", "id AS size")
    offsets = collect_by_key(
        rows.with_cumulative_offset(sizes_df, "number", "size"), "number", "start"
    )
    assert offsets == {number: sum(range(0, number, 3)) for number in range(0, 40, 3)}


def test_duplicate_index_disambiguates_duplicate_and_null_keys(spark):
    keys_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    with ScratchSpace(spark) as scratch:
        indexed_df = rows.with_duplicate_index(keys_df, "key", scratch)
        assert indexed_df.agg(
            F.count("*"), F.count_distinct(F.struct("key", "copy"))
        ).first() == (900, 900)


def test_ships_importable_package_archive_to_remote_executors(spark):
    archive_paths = []
    tasks._ship_package.__wrapped__(
        SimpleNamespace(master="yarn", addPyFile=archive_paths.append)
    )
    script = "import sys; sys.path.insert(0, sys.argv[1]); import tallyboard.llm.feistel as m; print(m.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", script, *archive_paths], text=True
    ).startswith(archive_paths[0])
