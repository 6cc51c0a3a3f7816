"""Validate a metric request and compute its result as a single DataFrame.

Each mart contributes rows with the same grouping columns and its own measures. These are unioned and
aggregated, which aligns the marts, including null groups, without joining them. This avoids join
fan-out, and a mart's metrics are null in groups where it has no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.calendar import (
    GRAINS,
    period_start_date,
    period_start,
    utc_day,
)
from tallyboard.functions.numbers import safe_divide
from tallyboard.metrics.definitions import (
    ENTRIES_MART,
    MANAGERS_MART,
    METRICS,
    Mart,
    RatioMetric,
    CumulativeMetric,
    SumMetric,
)
from tallyboard.operators.keys import is_in_null_safe, join_dimension, union_by_name
from tallyboard.operators.series import (
    CALENDAR_END,
    CALENDAR_START,
    fill_gaps,
    period_to_date_sum,
)
from tallyboard.storage.warehouse import MARTS, Warehouse

METRIC_TIME = "metric_time"

# Every mart can be grouped or filtered by manager and by manager attributes.
SHARED_DIMENSIONS = ("manager_id", *MANAGERS_MART.dimensions)


class RequestError(ValueError):
    """Raised for an invalid request, such as an unknown metric or a dimension that a metric does not support."""


@dataclass(frozen=True)
class Request:
    """The metrics to compute and how to group and filter them. Validated on construction."""

    metrics: Sequence[str]
    by: Sequence[str] = ()
    grain: str | None = None
    """Adds `metric_time`, the first day of each period."""
    start: date | None = None
    end: date | None = None
    where: Mapping[str, Sequence] = field(default_factory=dict)
    """Allowed values per dimension, such as a single manager ID. None matches null values."""
    fill_gaps: bool = False
    """Whether to zero-fill periods without data across the date range, which defaults to the standard calendar."""

    def __post_init__(self) -> None:
        unknown_metrics = [name for name in self.metrics if name not in METRICS]
        if unknown_metrics or not self.metrics:
            raise RequestError(
                f"unknown or no metrics {unknown_metrics}; choose from {', '.join(METRICS)}"
            )
        if len({*self.metrics, *self.by}) < len(self.metrics) + len(self.by):
            raise RequestError("a metric or dimension is asked for twice")
        if self.grain not in GRAINS and (self.grain or self.fill_gaps):
            raise RequestError(f"the grain must be one of {', '.join(GRAINS)}")
        if self.start and self.end and self.start > self.end:
            raise RequestError(f"the range starts on {self.start}, after its end")
        # Mart-specific dimensions do not apply to other marts, even those with a column of the same name.
        mart_dimensions = self.marts[0].dimensions if len(self.marts) == 1 else ()
        allowed_dimensions = dict.fromkeys((*mart_dimensions, *SHARED_DIMENSIONS))
        for name in self.dimensions:
            if name not in allowed_dimensions:
                metrics = ", ".join(self.metrics)
                options = ", ".join(allowed_dimensions)
                raise RequestError(
                    f"{metrics} cannot be sliced by {name}, only by {options}"
                )

    @property
    def inputs(self) -> list[str]:
        """The requested metrics, with each ratio expanded into its numerator and denominator."""
        components = (
            (
                (metric.numerator, metric.denominator)
                if isinstance(metric := METRICS[name], RatioMetric)
                else (name,)
            )
            for name in self.metrics
        )
        return list(dict.fromkeys(name for names in components for name in names))

    @property
    def marts(self) -> list[Mart]:
        """The marts that supply the requested measures."""
        return list(dict.fromkeys(_get_base_metric(name).mart for name in self.inputs))

    @property
    def dimensions(self) -> list[str]:
        """The dimensions used for grouping or filtering."""
        return list(dict.fromkeys((*self.by, *self.where)))

    @property
    def tables(self) -> list[str]:
        """The names of the marts that must be read."""
        needs_managers_mart = any(
            name in MANAGERS_MART.dimensions for name in self.dimensions
        )
        return list(
            dict.fromkeys(
                mart.name for mart in self.marts + [MANAGERS_MART] * needs_managers_mart
            )
        )


def read_required_marts(warehouse: Warehouse, request: Request) -> dict[str, DataFrame]:
    """Read the marts a request needs, pruning the entries fact table to the month partitions in its date range."""

    def is_in_range(month: Column) -> Column:
        return month.between(
            period_start_date(request.start or date.min, "month"),
            request.end or date.max,
        )

    partition_filters = (
        {ENTRIES_MART.name: is_in_range} if request.start or request.end else {}
    )
    return {
        name: warehouse.table(MARTS, name).read(partition_filters.get(name))
        for name in request.tables
    }


def _get_base_metric(name: str) -> SumMetric:
    metric = METRICS[name]
    return METRICS[metric.total] if isinstance(metric, CumulativeMetric) else metric


def compute_metrics(
    marts: Mapping[str, DataFrame], request: Request, run_date: date
) -> DataFrame:
    """Return one row per group with `metric_time` (if a grain is set), the dimensions, then the metrics.

    Cumulative metrics are reported as of each period's last day, capped at the end of the date range
    or, if there is none, the run date.
    """
    time_cols = [METRIC_TIME] if request.grain else []
    sum_metrics = [
        name for name in request.inputs if isinstance(METRICS[name], SumMetric)
    ]
    measure_dfs = [
        _select_measures(
            marts, request, names, request.grain, request.start, request.end
        )
        for mart in request.marts
        if (names := [name for name in sum_metrics if METRICS[name].mart == mart])
    ]
    measure_dfs += [
        _compute_cumulative_measures(marts, request, name, run_date)
        for name in request.inputs
        if name not in sum_metrics
    ]

    totals_df = _sum_by_group(
        union_by_name(measure_dfs), [*time_cols, *request.by], request.inputs
    )
    if request.fill_gaps:
        start_date = request.start or min(CALENDAR_START, request.end or CALENDAR_START)
        end_date = request.end or max(CALENDAR_END, start_date)
        totals_df = fill_gaps(
            totals_df, request.by, METRIC_TIME, start_date, end_date, request.grain
        )
    elif not time_cols and not request.by:
        totals_df = totals_df.fillna(
            0,
            [
                name
                for name in request.inputs
                if _get_base_metric(name).type == "bigint"
            ],
        )

    def build_metric_column(name: str) -> Column:
        metric = METRICS[name]
        if isinstance(metric, RatioMetric):
            return safe_divide(metric.numerator, metric.denominator).alias(name)
        return F.expr(f"cast({name} AS {_get_base_metric(name).type}) AS {name}")

    return totals_df.select(
        *time_cols, *request.by, *map(build_metric_column, request.metrics)
    )


def _sum_by_group(
    df: DataFrame, group_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measure_cols)
    )


def _select_measures(
    marts: Mapping[str, DataFrame],
    request: Request,
    metric_names: Sequence[str],
    grain: str | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Select the grouping columns and the measures for `metric_names`, which must all belong to one mart."""
    mart = _get_base_metric(metric_names[0]).mart
    df = marts[mart.name]
    date_col = (
        F.col(mart.time) if dict(df.dtypes)[mart.time] == "date" else utc_day(mart.time)
    )
    if start:
        df = df.where(date_col >= start)
    if end:
        df = df.where(date_col <= end)

    joined_dimensions = [
        name
        for name in request.dimensions
        if name not in ("manager_id", *mart.dimensions)
    ]
    group_cols = {
        name: F.col(name) for name in request.dimensions if name in mart.dimensions
    }
    if grain:
        group_cols[METRIC_TIME] = period_start(date_col, grain)
    if joined_dimensions or "manager_id" in request.dimensions:
        group_cols["manager_id"] = F.col(mart.manager)
    df = df.select(
        *group_cols.values(),
        *(F.expr(_get_base_metric(name).amount) for name in metric_names),
    ).toDF(*group_cols, *metric_names)

    if joined_dimensions:
        manager_attributes = marts[MANAGERS_MART.name].select(
            "manager_id", *joined_dimensions
        )
        df = join_dimension(
            _sum_by_group(df, list(group_cols), metric_names),
            manager_attributes,
            "manager_id",
        )
    for name, values in request.where.items():
        df = df.where(is_in_null_safe(name, values))
    return df


def _compute_cumulative_measures(
    marts: Mapping[str, DataFrame], request: Request, metric_name: str, run_date: date
) -> DataFrame:
    """Compute a period-to-date metric per group, accumulating from the period start even if it precedes the range."""
    reset_grain = METRICS[metric_name].grain
    end_date = request.end or max(run_date, request.start or run_date)
    if not request.grain:
        return _select_measures(
            marts,
            request,
            [metric_name],
            None,
            period_start_date(end_date, reset_grain),
            end_date,
        )

    start_date = request.start and period_start_date(request.start, reset_grain)
    daily_df = _sum_by_group(
        _select_measures(marts, request, [metric_name], "day", start_date, end_date),
        [METRIC_TIME, *request.by],
        [metric_name],
    )
    if not start_date:
        # Before the standard calendar starts, generate daily rows only for periods that have data.
        start_date = period_start_date(min(CALENDAR_START, end_date), reset_grain)
        reset_date = period_start(METRIC_TIME, reset_grain)
        period_days = F.sequence(
            reset_date,
            F.date_sub(reset_date + F.expr(f"INTERVAL {GRAINS[reset_grain]}"), 1),
        )
        pre_calendar_df = daily_df.where(F.col(METRIC_TIME) < start_date).select(
            F.explode(period_days).alias(METRIC_TIME), *request.by
        )
        daily_df = _sum_by_group(
            union_by_name([daily_df, pre_calendar_df]),
            [METRIC_TIME, *request.by],
            [metric_name],
        )
    date_col = F.col(METRIC_TIME)
    period_col = period_start(METRIC_TIME, request.grain)
    is_period_end = (date_col == end_date) | (
        period_start(F.date_add(date_col, 1), request.grain) != period_col
    )
    return (
        fill_gaps(daily_df, request.by, METRIC_TIME, start_date, end_date)
        .withColumn(
            metric_name,
            period_to_date_sum(metric_name, request.by, METRIC_TIME, reset_grain),
        )
        .where(
            is_period_end
            & (date_col >= request.start if request.start else F.lit(True))
        )
        .withColumn(METRIC_TIME, period_col)
    )
