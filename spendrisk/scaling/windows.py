"""Skew-tolerant window functions over groups of any size, in one shuffle.

``Window.partitionBy(card)`` sends a card's entire history to one task. This module splits large
groups into slices and gives each slice only the context it needs from the others:

* a copy of the previous slice's tail, for row frames and lags;
* one pre-aggregated count row per preceding second, for time range counts;
* a broadcast row per slice or per split group, for running and whole-group aggregates.

Small groups are not split. If there are no large groups, the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spendrisk.functions.numeric import flag, zero_if_null
from spendrisk.runtime import checkpoint
from spendrisk.scaling.slices import IN_TAIL, SLICE, TASK, SlicePlan

# True for a slice's own rows, false for replicated tail rows, null for pre-aggregated count rows.
_IS_OWN_ROW = "_own"
_WEIGHT = "_weight"


@dataclass(frozen=True)
class RollingAggregate:
    """An aggregate over the last ``rows`` rows, including the current row."""

    aggregate: Column
    rows: int

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate.over(window.rowsBetween(1 - self.rows, 0))


@dataclass(frozen=True)
class Lag:
    """The value ``rows`` rows before the current row, or null if the group has no such row."""

    value: Column
    rows: int = 1

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value, self.rows).over(window)


@dataclass(frozen=True)
class TotalAggregate:
    """An aggregate over the entire group, including following rows."""

    aggregate: Column

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate including the current row; ``merge`` combines two nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return self.aggregate(when(col(_IS_OWN_ROW), self.value)).over(
            cumulative_window
        )


@dataclass(frozen=True)
class RangeCount:
    """A count of the current row and preceding rows less than ``span`` before it in the first sort column."""

    span: int


Measure = RollingAggregate | Lag | TotalAggregate | RunningAggregate | RangeCount


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def max_lookback_rows(measures: Mapping[str, Measure]) -> int:
    """Return the maximum number of preceding rows read by any row frame or lag in ``measures``."""
    frame_lookbacks = [
        measure.rows - 1
        for measure in _filter_measures_by_type(measures, RollingAggregate).values()
    ]
    lag_offsets = [
        measure.rows for measure in _filter_measures_by_type(measures, Lag).values()
    ]
    return max([0, *frame_lookbacks, *lag_offsets])


def with_window_measures(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``key`` and sorted ascending by ``order_by``.

    The ``key`` column must not contain nulls; without a key, the whole table is one group.
    ``order_by`` must break all ties between distinct rows in a group. ``df`` is scanned more than
    once, a few columns at a time, so checkpoint it first if it is expensive to compute.
    """
    lookback = max_lookback_rows(measures)
    slice_plan = SlicePlan.of(df, key, order_by, lookback, row_count)
    keys = list(slice_plan.keys)
    result_df = df.withColumns({_IS_OWN_ROW: lit(True), _WEIGHT: lit(1)})
    if not slice_plan.marks:
        result_df = (
            result_df.repartition(slice_plan.partitions, key) if key else result_df
        )
        return _evaluate_measures(result_df, keys, order_by, measures).drop(
            _IS_OWN_ROW, _WEIGHT
        )

    result_df = slice_plan.with_slice(result_df)
    sliced_df = result_df.filter(slice_plan.is_cut(key)) if key else result_df
    if lookback:
        result_df = _replicate_tail_rows(result_df)
    total_aggs = {
        name: measure.aggregate.alias(name)
        for name, measure in _filter_measures_by_type(measures, TotalAggregate).items()
    }
    totals_df = sliced_df.groupBy(*keys).agg(count("*"), *total_aggs.values())
    if spans := [
        measure.span
        for measure in _filter_measures_by_type(measures, RangeCount).values()
    ]:
        range_counts_df, totals_df = _summarize_slices(
            sliced_df, slice_plan, max(spans), total_aggs
        )
        result_df = result_df.unionByName(range_counts_df, allowMissingColumns=True)
    result_df = _evaluate_measures(
        slice_plan.deal(result_df), [*keys, SLICE, TASK], order_by, measures
    )
    result_df = _merge_running_aggregates(
        result_df, sliced_df, keys, _filter_measures_by_type(measures, RunningAggregate)
    )
    result_df = _apply_sequence_totals(
        result_df, totals_df.select(*keys, *total_aggs), keys, list(total_aggs)
    )
    return result_df.drop(_IS_OWN_ROW, _WEIGHT, SLICE, IN_TAIL, TASK)


def _filter_measures_by_type(
    measures: Mapping[str, Measure], measure_type: type
) -> dict:
    return {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, measure_type)
    }


def _evaluate_measures(
    df: DataFrame,
    partition_by: list[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Evaluate the measures per window partition with a single sort, dropping replicated and pre-aggregated rows."""
    row_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    range_window = Window.partitionBy(*partition_by).orderBy(order_by[0])

    # Spark recomputes a sliding frame for every row but updates a cumulative frame incrementally, so
    # subtracting two cumulative sums costs the same regardless of how many rows are in the span.
    def count_in_range(span: int) -> Column:
        cumulative_count = F.sum(_WEIGHT).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        expired_count = F.sum(_WEIGHT).over(
            range_window.rangeBetween(Window.unboundedPreceding, -span)
        )
        return cumulative_count - zero_if_null(expired_count)

    range_measures = _filter_measures_by_type(measures, RangeCount)
    return (
        df.withColumns(
            {
                name: count_in_range(measure.span)
                for name, measure in range_measures.items()
            }
        )
        .filter(col(_IS_OWN_ROW).isNotNull())
        .withColumns(
            {
                name: measure.over(row_window)
                for name, measure in measures.items()
                if name not in range_measures
            }
        )
        .filter(_IS_OWN_ROW)
    )


def _replicate_tail_rows(df: DataFrame) -> DataFrame:
    """Replicate each slice's tail rows into the next slice."""
    own_row_flags = when(col(IN_TAIL), lit([True, False])).otherwise(lit([True]))
    return df.withColumn(_IS_OWN_ROW, explode(own_row_flags)).withColumns(
        {SLICE: col(SLICE) + flag(~col(_IS_OWN_ROW)), _WEIGHT: flag(col(_IS_OWN_ROW))}
    )


def _summarize_slices(
    sliced_df: DataFrame,
    slice_plan: SlicePlan,
    span: int,
    total_aggs: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Return pre-aggregated counts and totals for the split groups, computed in one scan.

    Rows are counted per value of the first sort column, and each count is replicated to every later
    slice that starts within ``span``. The totals have one row per group.
    """
    range_col = slice_plan.order[0]
    overlaps_later_slice = col("_reach") > col(SLICE)
    detail_cols = [*slice_plan.keys, SLICE, "_reach", "_tick"]
    summary_df = checkpoint(
        slice_plan.with_reach(sliced_df, "_reach", span - 1)
        .withColumn("_tick", when(overlaps_later_slice, col(range_col)))
        .groupingSets(
            [detail_cols, slice_plan.keys] if total_aggs else [detail_cols],
            *detail_cols,
        )
        .agg(count("*").alias(_WEIGHT), *total_aggs.values())
    )
    target_slices = explode(
        when(overlaps_later_slice, sequence(col(SLICE) + 1, "_reach"))
    ).alias(SLICE)
    range_counts_df = summary_df.select(
        *slice_plan.keys, col("_tick").alias(range_col), _WEIGHT, target_slices
    )
    return range_counts_df, summary_df.filter(col(SLICE).isNull())


def _merge_running_aggregates(
    df: DataFrame,
    sliced_df: DataFrame,
    keys: list[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """Merge each running aggregate with the partial results from the group's preceding slices."""
    if not measures:
        return df
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs_df = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: measure.aggregate(col(name)).over(preceding_window)
                for name, measure in measures.items()
            }
        )
    )
    merged_exprs = {
        name: measure.merge(col("_rest")[name], col(name))
        for name, measure in measures.items()
    }
    return (
        _join_slice_summary(df, prefix_aggs_df, [*keys, SLICE])
        .withColumns(merged_exprs)
        .drop("_rest")
    )


def _apply_sequence_totals(
    df: DataFrame, totals_df: DataFrame, keys: list[str], total_cols: list[str]
) -> DataFrame:
    """Replace per-slice totals with whole-group totals for groups that were split."""
    if not total_cols:
        return df
    group_totals = col("_rest")
    total_exprs = {
        name: when(group_totals.isNull(), col(name)).otherwise(group_totals[name])
        for name in total_cols
    }
    return (
        _join_slice_summary(df, totals_df, keys).withColumns(total_exprs).drop("_rest")
    )


def _join_slice_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join ``summary_df``, which has at most one row per slice, as the ``_rest`` struct column."""
    summary_struct_df = summary_df.select(struct("*").alias("_rest"))
    if not join_keys:
        return df.withColumn("_rest", summary_struct_df.scalar())
    return df.join(
        broadcast(summary_struct_df),
        [col(key) == col("_rest")[key] for key in join_keys],
        "left",
    )
