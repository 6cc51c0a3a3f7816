"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest are assigned to one LSH bucket
per sketch band, and the buckets are searched in two passes. The first pass verifies only each
document's top candidates, which connects a large cluster of near duplicates at linear cost. The second
checks every pair in a bucket that is not yet connected, so no candidate is dropped. Text is fetched
only for documents whose signatures are similar enough to a candidate's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    to_list_array,
    chunk_by_size,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
)
from tallyboard.llm.linking import (
    assign_tiles,
    map_to_component_ids,
    find_connected_components,
)
from tallyboard.llm.rows import (
    pack_records,
    column,
    unpack_records,
    deduplicate_by_key,
    text_or_empty,
)
from tallyboard.llm.sketching import (
    min_matching_coordinates,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from tallyboard.llm.tasks import Columns, map_batches, map_groups, iter_chunk_ranges
from tallyboard.llm.words import to_binary_array, get_utf8_bytes
from tallyboard.operators.keys import (
    broadcast_if_small,
    broadcast_or_salted_join,
    take_first_per_key,
)
from tallyboard.storage.files import WriteResult
from tallyboard.storage.scratch import ScratchSpace

# Buckets are split into blocks of about this many documents or shingles, whichever limit is reached first.
BLOCK_DOCUMENTS = 400
SHINGLES_PER_BLOCK = 1_000_000

# Number of candidates verified per document in the first pass.
TOP_CANDIDATES_PER_DOC = 2

# Probability that signature screening rejects a pair whose similarity is exactly at the threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-7

PAIRS_AT_ONCE = 20_000
SKETCH_CHUNK_BYTES = 1024 * 1024
TILE_KEY = ("bucket", "tile")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability about (1 - s ** band_size) ** bands.
    With the defaults, that is two in a million at the threshold and far lower above it.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the sizes positive: {self}"
            )

    @property
    def sketch_size(self) -> int:
        return self.bands * self.band_size


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and `kept` is true for that document.

    Texts that are null or have no words match nothing, and long texts are never truncated.
    Rows with the same id are deduplicated, keeping the text that sorts first. Rows with a null id are
    dropped. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        texts = docs.select(
            column(id_col).cast("long").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        texts = deduplicate_by_key(
            texts.where("doc_id IS NOT NULL"), "doc_id", F.col("text"), scratch
        )
        schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
        sketches = scratch.keep(
            map_batches(texts, partial(_sketch_texts, similarity), schema)
        )

        fingerprint_groups = sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        )
        duplicate_groups = scratch.keep(
            fingerprint_groups.where("copies > 1").drop("copies")
        )
        assignments = broadcast_or_salted_join(
            sketches,
            duplicate_groups,
            "fingerprint",
            spread_by=["doc_id"],
            also="n_shingles > 0",
        )
        assignments = assignments.withColumn(
            "component", F.coalesce("original", "doc_id")
        )
        representatives = assignments.where("n_shingles > 0 AND component = doc_id")

        bucket_members, component_mappings = (
            _assign_lsh_buckets(representatives, similarity),
            [],
        )
        signatures = sketches.select("doc_id", "signature")
        for exhaustive in (False, True):
            unresolved = _filter_unresolved_buckets(bucket_members, scratch)
            if not unresolved.count:
                break
            bucket_members = unresolved.rows.drop("ways")
            edges = _find_verified_edges(
                unresolved.rows, signatures, texts, similarity, exhaustive, scratch
            )
            if edges.count:
                component_mappings.append(
                    find_connected_components(edges.rows, scratch)
                )
                bucket_members = map_to_component_ids(
                    bucket_members, "component", component_mappings[-1], "doc_id"
                )

        for mapping in component_mappings:
            assignments = map_to_component_ids(
                assignments, "component", mapping, "doc_id"
            )
        result = assignments.selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id = component AS kept",
        )
        return ScratchSpace(spark).keep(result)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per cluster found by `find_near_duplicates`. Rows with a null id are retained."""
    scratch = ScratchSpace(docs.sparkSession)
    duplicate_ids = scratch.keep(
        find_near_duplicates(docs, similarity, id_col, text_col)
        .where("NOT kept")
        .select("doc_id")
    )
    records = pack_records(docs, doc_id=column(id_col).cast("long"))
    unique_records = deduplicate_by_key(
        records, "doc_id", F.col("record")[text_col], scratch
    )
    salt_exprs = ["if(doc_id IS NULL, spark_partition_id(), 0)"]
    return unpack_records(
        broadcast_or_salted_join(
            unique_records, duplicate_ids, "doc_id", spread_by=salt_exprs, how="anti"
        )
    )


def _sketch_texts(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute each text's shingle count, fingerprint and signature.

    The signature stores one byte per sketch coordinate. Byte collisions can only add candidates.
    """
    sketch_size = similarity.sketch_size
    for batch in batches:
        for start, stop in iter_chunk_ranges(batch["text"], SKETCH_CHUNK_BYTES):
            shingle_sets = compute_shingle_sets(
                batch["text"][start:stop], similarity.shingle_words
            )
            signatures = splitmix64(
                compute_similarity_sketches(shingle_sets, sketch_size, similarity.seed)
            ).astype(np.uint8)
            yield [
                batch["doc_id"][start:stop],
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                to_binary_array(
                    signatures.ravel(), np.arange(len(shingle_sets) + 1) * sketch_size
                ),
            ]


def _assign_lsh_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_size = similarity.band_size
    banded = sketches.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket"
    return banded.selectExpr(bucket_expr, "band", "doc_id", "n_shingles", "component")


def _filter_unresolved_buckets(
    bucket_members: DataFrame, scratch: ScratchSpace
) -> WriteResult:
    """Keep the members of buckets that span multiple components, adding each bucket's block count as `ways`."""
    load_expr = f"sum(greatest(n_shingles, {SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS}))"
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS unsettled"),
        F.expr(f"ceil({load_expr} / {SHINGLES_PER_BLOCK}) AS ways"),
    )
    unresolved = scratch.keep(bucket_stats.where("unsettled").select("bucket", "ways"))
    return scratch.write(
        broadcast_or_salted_join(
            bucket_members, unresolved, "bucket", spread_by=["doc_id"], how="inner"
        )
    )


def _find_verified_edges(
    bucket_members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    exhaustive: bool,
    scratch: ScratchSpace,
) -> WriteResult:
    """Return verified edges between components that share a bucket.

    If `exhaustive`, the edges connect all matching components. Otherwise only top candidates are verified.
    """
    tiles = assign_tiles(bucket_members.join(signatures, "doc_id"), "bucket", "doc_id")
    candidates = scratch.keep(
        (_generate_all_candidates if exhaustive else _generate_top_candidates)(
            tiles, similarity
        )
    )
    candidate_ids = scratch.keep(candidates.select("doc_id").distinct())
    with_text = candidates.join(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"), "doc_id"
    )
    edges = map_groups(
        with_text,
        TILE_KEY,
        partial(_verify_pairs, similarity),
        "src long, dst long",
        ["doc_id"],
    )
    return scratch.write(edges)


def _generate_top_candidates(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with its top candidates from its own blocks, ranked by matching signature coordinates."""

    def find_best_matches(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        best_scores = np.zeros(rows.num_rows, np.int64)
        last_row = rows.num_rows - 1
        for left, right, match_counts, _ in _screen_pairs(rows, offsets, similarity):
            np.maximum.at(
                best_scores, left, match_counts * rows.num_rows + last_row - right
            )
            np.maximum.at(
                best_scores, right, match_counts * rows.num_rows + last_row - left
            )
        matched_indices = np.flatnonzero(best_scores)
        match_counts, reversed_indices = np.divmod(
            best_scores[matched_indices], rows.num_rows
        )
        matched_rows = rows.select([*TILE_KEY, "doc_id"]).take(matched_indices)
        yield [
            *matched_rows.columns,
            rows["doc_id"].take(last_row - reversed_indices),
            match_counts,
        ]

    schema = "bucket long, tile long, doc_id long, partner long, agreement long"
    best_matches = map_groups(
        tiles.where("side = 0"), TILE_KEY, find_best_matches, schema, ["doc_id"]
    ).repartition("doc_id")
    pairs = best_matches.groupBy("doc_id", "partner", "agreement").agg(
        F.min(F.struct(*TILE_KEY)).alias("place")
    )
    top_pairs = take_first_per_key(
        pairs, ["doc_id"], [F.desc("agreement"), "partner"], TOP_CANDIDATES_PER_DOC
    )
    return (
        top_pairs.selectExpr(
            "place.*", "stack(2, doc_id, partner, partner, NULL) AS (doc_id, partner)"
        )
        .groupBy(*TILE_KEY, "doc_id")
        .agg(F.collect_list("partner").alias("partners"))
        .withColumn("component", F.col("doc_id"))
    )


def _generate_all_candidates(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return every candidate pair that passes screening, emitting each only in its first shared band."""

    def find_tile_candidates(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        bands = rows["band"].to_numpy()
        band_size = similarity.band_size
        pair_chunks = [np.empty((2, 0), np.int64)]
        for left, right, _, match_mask in _screen_pairs(rows, offsets, similarity):
            shared_bands = np.logical_and.reduce(
                [match_mask[:, i::band_size] for i in range(band_size)]
            )
            pair_chunks.append(
                np.stack([left, right])[:, shared_bands.argmax(axis=1) == bands[left]]
            )
        left, right = pairs = np.concatenate(pair_chunks, axis=1)
        paired_indices = np.unique(pairs)
        candidate_ids = to_list_array(
            rows["doc_id"].take(right),
            np.bincount(left, minlength=rows.num_rows)[paired_indices],
        )
        yield [
            *rows.select([*TILE_KEY, "doc_id", "component"])
            .take(paired_indices)
            .columns,
            candidate_ids,
        ]

    schema = "bucket long, tile long, doc_id long, component long, partners array<long>"
    return map_groups(tiles, TILE_KEY, find_tile_candidates, schema, ["doc_id"])


def _screen_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the pairs in each tile that are not yet connected and pass the set size and signature filters.

    Yields left and right row indices, the number of matching coordinates, and a mask of those coordinates.
    """
    sides, components, sizes = (
        rows[name].to_numpy() for name in ("side", "component", "n_shingles")
    )
    signatures = get_utf8_bytes(rows["signature"])[0].reshape(rows.num_rows, -1)
    min_matches = min_matching_coordinates(
        similarity.sketch_size, similarity.threshold, SCREENING_FALSE_NEGATIVE_RATE
    )
    pair_counts = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(rows.num_rows) - 1
    )
    for start, stop in chunk_by_size(pair_counts, PAIRS_AT_ONCE):
        left = start + lengths_to_row_indices(pair_counts[start:stop])
        right = concat_ranges(np.arange(start, stop) + 1, pair_counts[start:stop])
        is_eligible = (components[left] != components[right]) & (
            sides[left] + sides[right] == 0
        )
        left = left[is_eligible]
        right = right[is_eligible]
        has_similar_size = np.minimum(
            sizes[left], sizes[right]
        ) + 1 > similarity.threshold * np.maximum(sizes[left], sizes[right])
        left = left[has_similar_size]
        right = right[has_similar_size]
        match_mask = signatures.take(left, axis=0) == signatures.take(right, axis=0)
        match_counts = np.bitwise_count(np.packbits(match_mask, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        passed = match_counts >= min_matches
        yield left[passed], right[passed], match_counts[passed], match_mask[passed]


def _verify_pairs(
    similarity: SimilarityConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity, using union-find to skip pairs already connected."""
    shingle_sets = [
        shingles
        for start, stop in iter_chunk_ranges(rows["text"])
        for shingles in compute_shingle_sets(
            rows["text"][start:stop], similarity.shingle_words
        )
    ]
    doc_ids, components, candidate_ids = (
        rows[name].to_pylist() for name in ("doc_id", "component", "partners")
    )
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for start, stop in pairwise(offsets.tolist()):
        index_by_id = dict(zip(doc_ids[start:stop], range(start, stop)))
        for left in range(start, stop):
            for right in map(index_by_id.get, candidate_ids[left]):
                roots = find_root(components[left]), find_root(components[right])
                if roots[0] != roots[1]:
                    intersection_size = len(
                        np.intersect1d(
                            shingle_sets[left], shingle_sets[right], assume_unique=True
                        )
                    )
                    if intersection_size * denominator >= numerator * (
                        len(shingle_sets[left])
                        + len(shingle_sets[right])
                        - intersection_size
                    ):
                        parents[max(roots)] = min(roots)
    yield [list(parents), [find_root(node) for node in parents]]
