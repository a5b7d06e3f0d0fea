"""Schedule nudges for high-scoring purchases, with a cooldown period after each nudge.

Whether a purchase triggers a nudge depends recursively on the card's previous nudge, so no window
frame can express it. Cards with few events are processed with a fold over a single array. Hot cards,
which exceed the array size limit, are processed in parallel by pointer jumping. Both give the same schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from spendrisk.columns import AMOUNT, CARD, SCORE, TIME
from spendrisk.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    from_epoch_micros,
)
from spendrisk.functions.numeric import cents
from spendrisk.operators.cleaning import has_card_and_time
from spendrisk.runtime import checkpoint
from spendrisk.scaling.joins import KeyDistribution, Lookup
from spendrisk.scaling.limits import MAX_ARRAY_ROWS
from spendrisk.scaling.windows import with_window_measures, running_max, running_min


def cooldown_schedule(
    scores_df: DataFrame, min_score: float = 60, pause_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return one row per nudge, with the count and spend of qualifying purchases in its cooldown period."""
    if pause_seconds < 1:
        raise ValueError(f"pause_seconds must be at least 1, not {pause_seconds}")
    pause_micros = pause_seconds * MICROS_PER_SECOND
    qualifying_df = scores_df.filter(has_card_and_time() & (col(SCORE) >= min_score))
    events_df = qualifying_df.select(
        CARD,
        epoch_micros(col(TIME)).alias("at"),
        lit(1).cast("long").alias("txns"),
        cents(col(AMOUNT)).alias("cents"),
    )
    exceeds_array_limit = col("count") > MAX_ARRAY_ROWS.of(scores_df.sparkSession)
    hot_cards = Lookup(
        checkpoint(
            qualifying_df.groupBy(CARD).count().filter(exceeds_array_limit).select(CARD)
        ),
        CARD,
    )

    if hot_cards.row_count == 0:
        nudges_df = _schedule_by_fold(events_df, pause_micros)
    else:
        card_distribution = KeyDistribution(events_df, CARD, spread_by=["at", "cents"])
        regular_df = hot_cards.join(events_df, "anti", card_distribution)
        hot_df = checkpoint(
            hot_cards.join(events_df, "semi", card_distribution)
            .groupBy(CARD, "at")
            .agg(*_coverage_aggregates())
        )
        nudges_df = _schedule_by_fold(regular_df, pause_micros).unionByName(
            _schedule_by_pointer_jumping(hot_df, pause_micros)
        )
    return nudges_df.select(
        CARD,
        col("number").cast("long").alias("nudge_no"),
        from_epoch_micros(col("at")).alias("nudged_at"),
        col("txns").alias("covered_txns"),
        (col("cents") / 100).alias("covered_spend"),
    )


def _coverage_aggregates() -> list[Column]:
    return [F.sum("txns").alias("txns"), F.sum("cents").alias("cents")]


def _schedule_by_fold(events_df: DataFrame, pause_micros: int) -> DataFrame:
    """Fold each card's events in time order, merging each into the current nudge or starting a new one."""

    def make_state(closed_nudges: Column, open_nudge: Column) -> Column:
        return struct(closed_nudges.alias("closed"), open_nudge.alias("open"))

    def get_all_nudges(acc: Column) -> Column:
        return array_append(acc.closed, acc.open)

    def merge_event(acc: Column, event: Column) -> Column:
        totals = (
            (acc.open[name] + event[name]).alias(name) for name in ("txns", "cents")
        )
        merged_state = make_state(acc.closed, struct(acc.open.at.alias("at"), *totals))
        return when(event.at < acc.open.at + pause_micros, merged_state).otherwise(
            make_state(get_all_nudges(acc), event)
        )

    initial_state = make_state(F.slice("moments", 1, 0), get("moments", 0))
    nudges = aggregate(
        F.slice("moments", 2, size("moments")),
        initial_state,
        merge_event,
        get_all_nudges,
    )
    return (
        events_df.groupBy(CARD)
        .agg(sort_array(collect_list(struct("at", "txns", "cents"))).alias("moments"))
        .select(CARD, posexplode(nudges))
        .select(CARD, (col("pos") + 1).alias("number"), "col.*")
    )


def _schedule_by_pointer_jumping(events_df: DataFrame, pause_micros: int) -> DataFrame:
    """Find the nudges in about log2(nudges per card) iterations, then assign each event to its nudge.

    ``jumps_df`` is a step function that maps a nudge at or just before ``at`` to the one ``stride``
    nudges later, at ``target``. Applying it to the known nudges doubles their count, and composing it
    with itself doubles the stride. Rows with the same target are merged, so the table never grows.
    """
    jumps_df = events_df.select(
        CARD, (col("at") - pause_micros).alias("at"), col("at").alias("target")
    )
    nudges_df = checkpoint(
        events_df.groupBy(CARD).agg(
            F.min("at").alias("at"), lit(1).cast("long").alias("number")
        )
    )
    stride = 1
    while not nudges_df.filter(col("number") == stride).isEmpty():
        targets_df = jumps_df.select(
            CARD, col("target").alias("at"), col("at").alias("origin")
        )
        resolved_df = checkpoint(
            _with_jump_target(
                nudges_df.unionByName(targets_df, allowMissingColumns=True), jumps_df
            )
        )
        next_nudges_df = resolved_df.filter(col("number").isNotNull())
        nudges_df = nudges_df.unionByName(
            next_nudges_df.select(
                CARD,
                col("landing").alias("at"),
                (col("number") + stride).alias("number"),
            )
        )
        jumps_df = checkpoint(
            resolved_df.filter(col("origin").isNotNull())
            .groupBy(CARD, col("landing").alias("target"))
            .agg(F.max("origin").alias("at"))
        )
        nudges_df = checkpoint(nudges_df)
        stride *= 2

    timeline_df = nudges_df.withColumn("nudged_at", col("at")).unionByName(
        events_df, allowMissingColumns=True
    )
    latest_nudge_measures = {
        "_number": running_max(col("number")),
        "_at": running_max(col("nudged_at")),
    }
    # Nudge rows have a null txns and nulls sort first, so each nudge precedes the event that triggered it.
    return (
        with_window_measures(timeline_df, CARD, ("at", "txns"), latest_nudge_measures)
        .groupBy(CARD, col("_number").alias("number"), col("_at").alias("at"))
        .agg(*_coverage_aggregates())
    )


def _with_jump_target(starts_df: DataFrame, jumps_df: DataFrame) -> DataFrame:
    """Add ``landing``, the target of the first jump at or after each row (a forward as-of join). Drop unmatched rows."""
    combined_df = jumps_df.unionByName(starts_df, allowMissingColumns=True).withColumns(
        {"_before": -col("at"), "_is_start": col("target").isNull()}
    )
    resolved_df = with_window_measures(
        combined_df,
        CARD,
        ("_before", "_is_start"),
        {"landing": running_min(col("target"))},
    )
    return resolved_df.filter(col("_is_start") & col("landing").isNotNull()).select(
        *starts_df.columns, "landing"
    )
