"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nvl2, row_number, when

from spendrisk.columns import CARD, TIME, TXN_ID
from spendrisk.functions.numeric import zero_if_null
from spendrisk.runtime import checkpoint
from spendrisk.scaling.slices import SLICE, TASK, SlicePlan
from spendrisk.scaling.windows import with_window_measures, running_sum


def with_rank(
    summary: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number, ascending by ``order_by``, to an aggregated DataFrame of any size."""
    sort_columns = {
        f"_by_{position}": column for position, column in enumerate(order_by)
    }
    checkpointed = checkpoint(summary.withColumns(sort_columns))
    return with_window_measures(
        checkpointed, None, list(sort_columns), {output_col: running_sum(lit(1))}
    ).drop(*sort_columns)


def with_card_time_order(txns: DataFrame) -> DataFrame:
    """Add a global ``row_index`` (0-based) and per-card ``card_seq`` (1-based), ordered by card, time and ID.

    Rows are range-partitioned into slices with a single shuffle. Only cards that span a slice
    boundary need a count from earlier slices, so one small table holds the offsets for both columns.
    """
    sort_columns = (CARD, TIME, TXN_ID)
    slice_plan = SlicePlan.of(txns, None, sort_columns)
    sliced = slice_plan.with_slice(txns).select(*txns.columns, SLICE)
    slice_window = Window.partitionBy(SLICE, TASK).orderBy(*sort_columns)
    card_window = Window.partitionBy(SLICE, TASK, CARD).orderBy(TIME, TXN_ID)
    numbered = slice_plan.deal(sliced).withColumns(
        {
            "row_index": row_number().over(slice_window).cast("long") - 1,
            "card_seq": row_number().over(card_window).cast("long"),
        }
    )
    if not slice_plan.marks:
        return numbered.drop(SLICE, TASK)

    def count_preceding_rows(*partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_at")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return zero_if_null(F.sum("count").over(preceding_window))

    boundary_card = when(slice_plan.is_cut(CARD), col(CARD))
    offsets = (
        sliced.groupBy(col(SLICE).alias("_at"), boundary_card.alias("_cut_card"))
        .count()
        .select(
            "_at",
            "_cut_card",
            count_preceding_rows().alias("_rows_before"),
            nvl2("_cut_card", count_preceding_rows("_cut_card"), lit(0)).alias(
                "_card_rows_before"
            ),
        )
    )
    join_condition = (col(SLICE) == col("_at")) & boundary_card.eqNullSafe(
        col("_cut_card")
    )
    return numbered.join(broadcast(offsets), join_condition, "left").select(
        *txns.columns,
        (col("row_index") + col("_rows_before")).alias("row_index"),
        (col("card_seq") + col("_card_rows_before")).alias("card_seq"),
    )
