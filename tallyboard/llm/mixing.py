"""Interleave sources according to target weights with Pfair scheduling, using only DataFrame operations.

Each source's documents are shuffled and split into blocks. Block j of a source with share w is released
in slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block
with the earliest deadline, so after t slots every source is less than one block away from w * t blocks.
Weights are integers, so the schedule is periodic, with their sum as the period. Only one period is
computed, and each block's slot is derived from it arithmetically. Sources too rare for their own slot in
a period share one lane (the unit of scheduling), so the number of sources is unbounded. When sources have
targets, the weights only control the interleaving rate, so rounding a weight never drops a document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.rows import (
    pack_records,
    column,
    unpack_records,
    with_duplicate_index,
)
from tallyboard.operators.keys import broadcast_or_salted_join, join_dimension
from tallyboard.session import get_shuffle_partitions
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.scratch import ScratchSpace

# Maximum sum of the weights. Bounds the size of the schedule and lane tables, which are broadcast.
MAX_PERIOD = 10_000

# Each source's random order is split into this many ranges per shuffle partition so it can be ranked in parallel.
CELLS_PER_PARTITION = 4

_LANE_KEY = ("is_rare", "name")

# Total number of slots per period used by a group of sources.
_SLOT_COUNT_SQL = "bigint(sum(floor(weight)) + ceil(sum(if(is_rare, weight, 0))))"


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, source_col: str = "source"
) -> DataFrame:
    """Compute a `weight` and `target` per `source` that downsample large sources without repeating documents.

    A source's target is its share of the corpus after raising sizes to `exponent`, capped at its document
    count. Null is treated as a regular source. A source too small to fill one slot out of MAX_PERIOD gets
    a fractional weight equal to the part of a slot it fills. All other weights are rounded up to integers,
    so no source falls behind its target.
    """
    sizes = docs.groupBy(column(source_col).cast("string").alias("source")).agg(
        F.count("*").alias("size")
    )
    smoothed_size = F.pow("size", exponent)
    scale = sizes.agg(F.sum("size") / F.sum(smoothed_size)).scalar()
    targets = sizes.select(
        "source",
        F.least("size", F.round(smoothed_size * scale).cast("long")).alias("target"),
    )
    stored = ScratchSpace(docs.sparkSession).write(targets, total=F.sum("target"))
    total = stored.measures["total"] or 1
    is_rare = f"target * {MAX_PERIOD} < {total}"
    # Leave headroom for rounding up, which adds less than one slot to a weight and never
    # raises a halved weight above its original value.
    slot_budget = max(
        MAX_PERIOD - stored.rows.where(f"NOT {is_rare}").count(), MAX_PERIOD // 2
    )
    total_slots = total if total <= MAX_PERIOD else slot_budget
    slots_sql = f"cast(target * {total_slots} AS decimal(20, 0)) / cast({total} AS decimal(20, 0))"
    weight_sql = f"if({is_rare}, floor({slots_sql}, 12), ceil({slots_sql})) AS weight"
    return stored.rows.selectExpr("source", weight_sql, "target")


def build_pfair_schedule(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign every document its position in a Pfair schedule.

    `weights` is either a mapping from source to integer weight or a DataFrame with `source` and `weight`.

    Input columns are preserved. The following are added, overwriting any columns with the same names:

    - `target_share`: the source's weight divided by the sum of the weights;
    - `block`: the index, within the source, of the row's block of `block_size` documents;
    - `release`, `deadline` and `slot`, with release <= slot < deadline;
    - `position`: the position in the training order, with gaps only after a source's final partial block;
    - `in_mix`: false starting at the first slot whose source is exhausted, since the shares only hold until then.

    A weights DataFrame may contain weights below 1. Those sources are shuffled together and scheduled as a
    single source, whose weight is their sum rounded up and whose share is reported as the `target_share` of
    each. If they are exhausted before the others, their slots stay empty and the mix continues.

    A weights DataFrame may also have a `target` column. `in_mix` is then true for exactly that many documents
    per source, or for all of them if the source has fewer or the target is null. A source keeps its share of
    the slots until it reaches its target; its later slots are excluded from the mix, and other sources continue.

    A source without a positive weight is excluded from the mix, and its other added columns are null. A source
    without documents is excluded from the sum of the weights. Null is treated as a regular source, and deadline
    ties are broken by source sort order. Rows with duplicate or null ids count as separate documents. Document
    text is not used, and empty input produces an empty result.
    """
    if block_size < 1:
        raise ValueError("a block must hold at least one document")
    spark = docs.sparkSession
    scratch = ScratchSpace(docs.sparkSession)
    if isinstance(weights, Mapping):
        if not all(
            isinstance(weight, int) and weight >= 0 for weight in weights.values()
        ):
            raise ValueError(
                "weights must be whole numbers, such as percentages, and not negative"
            )
        weight_rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights = create_literal_df(spark, weight_rows, "source string, weight long")

    records = pack_records(
        docs, key=column(id_col), source=column(source_col).cast("string")
    )
    sources, period = _build_weighted_sources(records, weights, scratch)
    lanes = scratch.keep(_build_lanes(sources))
    schedule = scratch.keep(schedule_earliest_deadline_first(lanes, period))

    def with_slot(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn("turn", F.expr("block % weight"))
        scheduled = turns.join(F.broadcast(schedule), ["lane", "turn"], "left")
        return scheduled.withColumn(
            "slot", F.expr(f"block DIV weight * {period} + slot")
        )

    if "target" in weights.columns:
        in_mix = "rank < lane_target"
    else:
        first_missing = lanes.withColumn(
            "block", F.expr(f"(documents + {block_size - 1}) DIV {block_size}")
        )
        cutoff_slot = (
            with_slot(first_missing)
            .agg(F.expr("min(struct(is_rare, slot)).slot"))
            .first()[0]
            or 0
        )
        in_mix = f"slot < {cutoff_slot}"

    source_keys = sources.select("source", "rare_target", *_LANE_KEY)
    source_lanes = join_dimension(
        source_keys, F.broadcast(lanes), *_LANE_KEY, match_null=True
    )
    source_lanes = source_lanes.select(
        "source", "rare_target", "lane", "weight", "lane_target"
    )
    indexed = with_duplicate_index(records, "key", scratch)
    weighted = broadcast_or_salted_join(
        indexed,
        source_lanes,
        "source",
        spread_by=["key", "copy"],
        match_null=True,
        no_larger_than=sources,
    )
    ranked = _with_random_rank(
        _with_surplus_flag(weighted.fillna(-1, ["lane"]), sources, seed), "lane", seed
    )
    return unpack_records(
        with_slot(
            ranked.withColumn(
                "block", F.expr(f"if(lane < 0, NULL, rank DIV {block_size})")
            )
        ),
        {
            "target_share": F.expr(f"weight / {period}"),
            "block": F.col("block"),
            "release": F.expr(_release_time_sql("block", "weight", period)),
            "deadline": F.expr(_deadline_sql("block", "weight", period)),
            "slot": F.col("slot"),
            "position": F.expr(f"slot * {block_size} + rank % {block_size}"),
            "in_mix": F.expr(f"coalesce({in_mix}, false)"),
        },
    )


def mix_documents(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows `build_pfair_schedule` includes in the mix, in schedule order, with only the input columns."""
    records = pack_records(docs, doc_id=column(id_col), source=column(source_col))
    return unpack_records(
        build_pfair_schedule(records, weights, block_size, seed)
        .where("in_mix")
        .orderBy("position")
    )


def _release_time_sql(block: str, weight: str, period: int) -> str:
    return f"{block} * {period}L DIV {weight}"


def _deadline_sql(block: str, weight: str, period: int) -> str:
    return f"(({block} + 1) * {period}L + {weight} - 1) DIV {weight}"


def _build_weighted_sources(
    records: DataFrame, weights: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the non-empty, positively weighted sources with their lane keys, and the schedule period.

    `rare_target` is the target of a rare source that has more documents than its target, and null otherwise.
    """
    target = (
        F.sum("target" if "target" in weights.columns else F.lit(None))
        .cast("long")
        .alias("target")
    )
    totals = weights.groupBy(F.expr("string(source) AS source")).agg(
        F.sum("weight").alias("weight"), target
    )
    sizes = records.groupBy("source").agg(F.count("*").alias("documents"))
    active_sources = join_dimension(
        sizes, totals.where("weight > 0"), "source", how="inner", match_null=True
    )
    keyed = active_sources.selectExpr(
        "*", "weight < 1 AS is_rare", "if(weight < 1, NULL, source) AS name"
    )
    keyed = keyed.withColumn(
        "rare_target", F.expr("if(is_rare AND target < documents, target, NULL)")
    )
    stored = scratch.write(keyed, period=F.expr(_SLOT_COUNT_SQL))
    period = stored.measures["period"] or 1
    if period > MAX_PERIOD:
        raise ValueError(
            f"the weights add up to {period}; scale them to at most {MAX_PERIOD}"
        )
    return stored.rows, period


def _build_lanes(sources: DataFrame) -> DataFrame:
    """Build one `lane` per source, numbered from 0, with all rare sources sharing the last lane."""
    lanes = sources.groupBy(*_LANE_KEY).agg(
        F.expr(_SLOT_COUNT_SQL).alias("weight"),
        F.sum("documents").alias("documents"),
        F.sum(F.least("target", "documents")).alias("lane_target"),
    )
    sorted_lanes = lanes.agg(
        F.sort_array(F.collect_list(F.struct(*lanes.columns))).alias("lanes")
    )
    return sorted_lanes.selectExpr("posexplode(lanes) AS (lane, item)").select(
        "lane", "item.*"
    )


def schedule_earliest_deadline_first(lanes: DataFrame, period: int) -> DataFrame:
    """Compute one period of the schedule, returning the `slot` for each `lane` and `turn`.

    `lanes` must be numbered consecutively from 0 and have a `weight` column.
    """
    priorities_sql = f"""transform(weights, (weight, lane) -> if(
        {_release_time_sql("state.served[lane]", "weight", period)} <= now,
        {_deadline_sql("state.served[lane]", "weight", period)} * {MAX_PERIOD} + lane,
        NULL))"""
    next_state_sql = """named_struct(
        'served', transform(state.served, (blocks, lane) -> blocks + int(lane = chosen)),
        'order', concat(state.order, array(chosen)))"""
    lane_order_sql = f"""aggregate(
        sequence(0, {period - 1}),
        named_struct('served', array_repeat(0, size(weights)), 'order', cast(array() AS array<int>)),
        (state, now) -> transform(array(int(array_min({priorities_sql}) % {MAX_PERIOD})), chosen -> {next_state_sql})[0],
        state -> state.order)"""
    weights = lanes.agg(
        F.expr("sort_array(collect_list(struct(lane, weight))).weight AS weights")
    )
    slots = weights.selectExpr(f"posexplode_outer({lane_order_sql}) AS (slot, lane)")
    return slots.withColumn(
        "turn", F.row_number().over(Window.partitionBy("lane").orderBy("slot")) - 1
    )


def _with_surplus_flag(records: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add `surplus`, flagging rows beyond a rare source's target so they don't displace others in the shared lane."""
    records = records.withColumn("surplus", F.lit(False))
    if sources.where("rare_target IS NOT NULL").isEmpty():
        return records
    # Wrap the source in a struct to make the join key null-safe.
    capped = records.where("rare_target IS NOT NULL").withColumn(
        "origin", F.struct("source")
    )
    # Use a different seed from the lane's shuffle, or the selected rows would cluster at the start of the lane.
    flagged = _with_random_rank(capped, "origin", ~seed).withColumn(
        "surplus", F.expr("rank >= rare_target")
    )
    return records.where("rare_target IS NULL").unionByName(
        flagged.select(*records.columns)
    )


def _with_random_rank(records: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Add a zero-based `rank` within each `group_col` value, in seeded random order with `surplus` rows last.

    Rows are ranked within hash ranges to avoid sorting an entire group in a single task.
    """
    cell_bits = (
        CELLS_PER_PARTITION * get_shuffle_partitions(records.sparkSession)
    ).bit_length()
    hashed = records.withColumn("draw", F.expr(f"xxhash64({seed}L, 'mix', key, copy)"))
    hashed = hashed.withColumn(
        "cell",
        F.expr(
            f"shiftright(draw, {64 - cell_bits}) + if(surplus, {1 << cell_bits}, 0)"
        ),
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("cell")
    ) - F.col("count")
    cell_offsets = (
        hashed.groupBy(group_col, "cell")
        .count()
        .select(group_col, "cell", rows_before.alias("start"))
    )
    rank_in_cell = (
        F.row_number().over(
            Window.partitionBy(group_col, "cell").orderBy("draw", "key", "copy")
        )
        - 1
    )
    return hashed.join(cell_offsets, [group_col, "cell"]).withColumn(
        "rank", F.col("start") + rank_in_cell
    )
