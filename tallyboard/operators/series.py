"""Time spines and aggregated time series, with at most one row per key and period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.calendar import period_start, period_sequence

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def build_time_spine(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    grain: str = "day",
) -> DataFrame:
    """Return one row per period from `start` through `end`, with its first day as `date_day`."""
    date_day = F.explode(period_sequence(start, end, grain)).alias("date_day")
    return spark.range(0, 1, numPartitions=1).select(date_day)


def fill_gaps(
    series_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start: date,
    end: date,
    grain: str = "day",
) -> DataFrame:
    """Ensure each key has a row for every period from `start` through `end`, filling missing values with 0.

    No rows are removed: those with a null or out-of-range period are kept.
    """
    value_cols = [name for name in series_df.columns if name not in (*keys, period_col)]
    # The collected array is bounded: one element per period that has data.
    existing_points = F.collect_list(F.struct(period_col, *value_cols)).alias("_points")
    missing_points = F.transform(
        F.array_except(period_sequence(start, end, grain), f"_points.{period_col}"),
        lambda day: F.struct(
            day.alias(period_col), *(F.lit(None).alias(name) for name in value_cols)
        ),
    )
    dense_df = (
        series_df.groupBy(*keys)
        .agg(existing_points)
        .select(*keys, F.inline(F.concat("_points", missing_points)))
    )
    return dense_df.fillna(0, value_cols).select(*series_df.columns)


def period_to_date_sum(
    value_col: str, keys: Sequence[str], date_col: str, grain: str
) -> Column:
    """Return the running total of a daily series, reset at the start of each `grain` period."""
    period_window = Window.partitionBy(*keys, period_start(date_col, grain)).orderBy(
        date_col
    )
    return F.sum(value_col).over(
        period_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def roll_up(
    daily_df: DataFrame, date_col: str, grains: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a daily series to one row per `grain` and `period_start`, without rescanning detail rows."""
    buckets = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    )
    return (
        daily_df.select("*", F.inline(F.array(*buckets)))
        .groupBy("grain", "period_start")
        .agg(*aggregates)
    )
