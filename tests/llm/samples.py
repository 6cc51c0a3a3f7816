"""Synthetic texts and vectors for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "nu", "re", "sa", "té", "vo", "wi", "zu", "an", "er"]

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "record",
        "key",
        "copy",
        "count",
        "start",
        "bucket",
        "block",
        "slot",
        "shard",
        "rank",
        "lane",
        "weight",
    ),
    *(
        "component",
        "node",
        "vector",
        "id",
        "ids",
        "score",
        "toxicity",
        "pii",
        "_position",
        "_salt",
        "a.b",
    ),
)


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  Two\twords\n",
    "ÉCOLE école no break\x1f 日本語のテキスト 😀 \U0002a6a5 \x00",
    "x" * 5000,
    random_text(random.Random(0), 30_000),
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (ID, text) rows, with extra columns whose names collide with the operators' own."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", rows, partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("theirs").alias(name) for name in CLASHING_COLUMNS))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
