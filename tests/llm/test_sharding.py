from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyboard.llm.sharding import fisher_yates_permutation, write_shuffled_shards
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import collect_by_key, collect_rows


def test_permutation_matches_sequential_fisher_yates(spark):
    cases_df = spark.range(60).selectExpr("id AS seed", "int(1 + pow(id, 1.5)) AS n")
    swap_indices_col = F.expr(
        "transform(sequence(0L, n - 1), step -> pmod(xxhash64(seed, step), step + 1))"
    )
    for swap_indices, actual in cases_df.select(
        swap_indices_col, fisher_yates_permutation(F.col("n"), F.col("seed"))
    ).collect():
        expected = list(range(len(swap_indices)))
        for step, swap_index in enumerate(swap_indices):
            expected[step], expected[swap_index] = expected[swap_index], expected[step]
        assert actual == expected


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, f"text {n}") for n in range(100, 500)),
        *[(7000, "again")] * 200,
        (None, None),
    ]
    sharded_df = write_shuffled_shards(
        documents(spark, rows), str(tmp_path / "shards"), shards=7, bucket_bytes=20_000
    )
    written_rows = collect_rows(
        sharded_df, "doc_id", "text", "shard", "slot", "bucket", "`a.b`"
    )
    assert Counter(row[:2] for row in written_rows) == Counter(rows)
    assert {row[4:] for row in written_rows} == {("theirs", "theirs")}
    assert max(Counter(row[2] for row in written_rows if row[0] == 7000).values()) < 50
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) - len(rows) // 7 in (
            0,
            1,
        )


def test_order_is_random_seed_dependent_and_independent_of_partitioning(
    spark, tmp_path
):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "string(id) AS text", "map('a', 1) AS details"
    )

    def write_and_collect_slots(df, dir_name, seed):
        sharded_df = write_shuffled_shards(
            df, str(tmp_path / dir_name), 1, seed, bucket_bytes=50_000
        )
        return list(collect_by_key(sharded_df, "doc_id", "slot").values())

    baseline = write_and_collect_slots(docs, "a", 1)
    repartitioned = write_and_collect_slots(docs.repartition(3), "b", 1)
    reseeded = write_and_collect_slots(docs, "c", 2)
    assert baseline == repartitioned
    assert (
        np.abs(
            np.corrcoef([baseline, reseeded, range(1000), np.roll(baseline, 1)])
            - np.eye(4)
        ).max()
        < 0.12
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shuffled_shards(documents(spark, []), str(tmp_path / "shards"), 4).count()
        == 0
    )
