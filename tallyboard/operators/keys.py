"""Deduplication by key and skew-resistant many-to-one joins."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.text import quoted
from tallyboard.session import settings_applied, get_shuffle_partitions

# Measured as compressed file size. The rows take about five times as much in executor memory.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Lower limit for joins that run on every batch, whose broadcasts accumulate on the driver.
SMALL_BROADCAST_BYTES = 128 * 1024
BROADCAST_LIMIT_CONFIG_KEY = "spark.tallyboard.broadcastLimitBytes"

# A key is hot if its row count exceeds the average shuffle partition's divided by this number.
SLICES_PER_PARTITION = 4

# As a salt, this spreads even exact duplicates, but it blocks pushdown of later filters to the scan.
INPUT_PARTITION_ID_SQL = "spark_partition_id()"

# Lazily supplies the result of `hot_keys`; called only if a join needs salting.
HotKeysProvider = Callable[[], DataFrame]


def take_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, sorted by `order`. Null is treated as a regular key.

    Spark applies the row_number filter both before and after the shuffle, so each input partition
    shuffles at most `count` rows per key. This optimization applies only while `count` is below
    spark.sql.optimizer.windowGroupLimitThreshold.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where(f"_position <= {count}")
        .drop("_position")
    )


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Unlike distinct(), this lets Spark prune unused columns before the shuffle.
    """
    return take_first_per_key(rows, keys, keys)


def join_dimension(
    rows: DataFrame,
    dimension_df: DataFrame,
    *keys: str,
    how: str = "left",
    match_null: bool = False,
    also: str = "true",
) -> DataFrame:
    """Perform a many-to-one join of `rows` to `dimension_df` on `keys`.

    Null keys match only if `match_null` is set. `also` is an additional SQL join condition.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle
    and the next step does not rely on the join's partitioning. A dimension that was just grouped by
    its key breaks the first condition, and a following groupBy breaks the second. Null-safe equality
    is hashed differently from the plain key, which keeps the join's partitioning independent of both.
    """
    if not match_null:
        dimension_df = dimension_df.where(
            " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        dimension_df.withColumnsRenamed(key_aliases),
        F.expr(f"{condition} AND ({also})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for stored data."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast limit, which the session config may lower."""
    session_limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONFIG_KEY, str(BROADCAST_LIMIT_BYTES)
        )
    )
    return estimate_size_bytes(rows) <= min(BROADCAST_LIMIT_BYTES, session_limit)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps explicit and automatic broadcasts at SMALL_BROADCAST_BYTES.

    Larger joins shuffle. The settings are session-wide, so enter it before starting concurrent jobs.
    """
    config_keys = (
        BROADCAST_LIMIT_CONFIG_KEY,
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return settings_applied(
        spark, dict.fromkeys(config_keys, str(SMALL_BROADCAST_BYTES))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits the limit. Otherwise the join shuffles, so its keys must not be skewed."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def hot_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the keys, including null, that would overload a task, with row count `_rows` and split factor `_ways`.

    Each hot key holds more than a fixed share of the rows, so there are fewer than SLICES_PER_PARTITION
    per shuffle partition regardless of input size. The result is therefore safe to broadcast.
    """
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    split_factor = F.ceil(
        F.col("_rows") * num_slices / counts_df.agg(F.sum("_rows")).scalar()
    )
    return counts_df.select(
        *keys, "_rows", split_factor.cast("int").alias("_ways")
    ).where("_ways > 1")


def broadcast_or_salted_join(
    rows: DataFrame,
    dimension_df: DataFrame,
    *keys: str,
    spread_by: Sequence[str],
    how: str = "left",
    also: str = "true",
    match_null: bool = False,
    hot: HotKeysProvider | None = None,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Run `join_dimension`, handling skew without relying on adaptive query execution.

    The dimension is broadcast if its estimated size is within the limit. Otherwise the rows of each hot
    key are salted with a hash of the `spread_by` expressions, and its dimension rows are replicated once
    per salt. Hashing columns preserves filter pushdown and gives a retried task the same salts.

    `hot` supplies precomputed `hot_keys`; without it, `rows` is read twice. Spark estimates a join's size
    as the product of its sides, so for a dimension produced by a join, pass `no_larger_than`: a DataFrame
    whose size is used as an upper bound instead.
    """
    if fits_broadcast(dimension_df if no_larger_than is None else no_larger_than):
        return join_dimension(
            rows,
            F.broadcast(dimension_df),
            *keys,
            how=how,
            match_null=match_null,
            also=also,
        )

    split_factors_df = F.broadcast(
        (hot() if hot else hot_keys(rows, *keys)).drop("_rows")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_split_factor_df = join_dimension(
            df, split_factors_df, *keys, match_null=True
        ).fillna(1, ["_ways"])
        return with_split_factor_df.withColumn("_salt", F.expr(salt_sql)).drop("_ways")

    salted_df = add_salt(rows, f"pmod(hash({', '.join(spread_by)}), _ways)")
    replicated_df = add_salt(dimension_df, "explode(sequence(0, _ways - 1))")
    return join_dimension(
        salted_df,
        replicated_df,
        *keys,
        "_salt",
        how=how,
        match_null=match_null,
        also=also,
    ).drop("_salt")


def semi_join_skewed(
    rows: DataFrame, keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Perform a null-safe, skew-resistant semi join of `rows` on all columns of `keys`."""
    return broadcast_or_salted_join(
        rows, keys, *keys.columns, spread_by=spread_by, how="left_semi", match_null=True
    )


def is_in_null_safe(name: str, values: Collection) -> Column:
    """Return a predicate that column `name` is in `values`, where None matches null."""
    is_in_values = F.col(name).isin([value for value in values if value is not None])
    return is_in_values | F.isnull(name) if None in values else is_in_values


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
