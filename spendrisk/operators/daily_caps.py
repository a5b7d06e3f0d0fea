"""Propose a daily cap on each card's discretionary spending and simulate it on the card's purchases.

A declined purchase consumes no budget, so each decision depends on all earlier ones that day. Card-days
with few purchases are processed with a fold over a single array. Hot card-days, which exceed the array
size limit, are first reduced in parallel passes that each at least halve the remaining budget. Both
give the same decisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
)

from spendrisk.columns import AMOUNT, CARD, LABEL, TIME, TXN_ID
from spendrisk.functions.numeric import zero_if_null
from spendrisk.runtime import checkpoint, stage
from spendrisk.scaling.joins import KeyDistribution, Lookup
from spendrisk.scaling.limits import MAX_ARRAY_ROWS
from spendrisk.scaling.windows import with_window_measures, running_sum

_CARD_DAY = "card_day"
_METRIC_COLUMNS = ("txns", "cents", "impulse_txns", "impulse_cents")


def simulate_daily_caps(labelled_df: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return each card's daily cap and metrics for the purchases it would decline.

    The cap is ``factor`` times the card's mean discretionary spend on days with discretionary purchases.
    """
    purchases_df = labelled_df.filter(col("is_impulse_cat") == 1).select(
        CARD,
        concat_ws(":", CARD, unix_date(to_date(TIME))).alias(_CARD_DAY),
        TIME,
        TXN_ID,
        rint(col(AMOUNT) * 100).alias("cents"),
        LABEL,
    )
    purchases_df = stage(purchases_df.filter(col("cents") > 0), "purchases")
    daily_totals_df = checkpoint(
        purchases_df.groupBy(CARD, _CARD_DAY).agg(
            count("*").alias("txns"), F.sum("cents").alias("cents")
        )
    )
    raw_cap = F.sum("cents") * factor / count("*")
    caps_df = checkpoint(
        daily_totals_df.groupBy(CARD).agg(
            (raw_cap - raw_cap % 1).alias("cap"), F.sum("txns").alias("all_txns")
        )
    )

    budget_lookup = Lookup(caps_df.select(CARD, col("cap").alias("remaining")), CARD)
    declined_df = (
        _compute_declined_metrics(
            budget_lookup.join(
                purchases_df, "inner", KeyDistribution(purchases_df, CARD)
            ),
            daily_totals_df,
        )
        .filter(col("txns") > 0)
        .groupBy(CARD)
        .agg(
            count_distinct(_CARD_DAY).alias("days"),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
        )
    )
    return caps_df.join(declined_df, CARD, "left").select(
        CARD,
        (col("cap") / 100).alias("daily_cap"),
        col("all_txns").alias("n_purchases"),
        zero_if_null("days").alias("capped_days"),
        zero_if_null("txns").cast("long").alias("declined_txns"),
        (zero_if_null("cents") / 100).alias("declined_spend"),
        zero_if_null("impulse_txns").cast("long").alias("declined_impulse_txns"),
        (zero_if_null("impulse_cents") / 100).alias("declined_impulse_spend"),
    )


def _compute_declined_metrics(
    purchases_df: DataFrame, daily_totals_df: DataFrame
) -> DataFrame:
    """Compute ``_METRIC_COLUMNS`` for declined purchases. The result may have several rows per card-day."""
    exceeds_array_limit = col("txns") > MAX_ARRAY_ROWS.of(purchases_df.sparkSession)
    partial_dfs = []
    while (
        hot_days := Lookup(
            daily_totals_df.filter(exceeds_array_limit).select(_CARD_DAY), _CARD_DAY
        )
    ).row_count:
        day_distribution = KeyDistribution(purchases_df, _CARD_DAY)
        partial_dfs.append(
            _apply_caps_by_fold(hot_days.join(purchases_df, "anti", day_distribution))
        )
        decisions_df = stage(
            _run_budget_halving_step(
                stage(
                    hot_days.join(purchases_df, "semi", day_distribution), "busy-days"
                )
            ),
            "verdicts",
        )
        partial_dfs.append(
            decisions_df.filter("is_declined").select(
                CARD, _CARD_DAY, *_purchase_metrics(struct("cents", LABEL))
            )
        )
        purchases_df = decisions_df.filter("NOT is_declined").drop("is_declined")
        daily_totals_df = checkpoint(
            purchases_df.groupBy(_CARD_DAY).agg(count("*").alias("txns"))
        )
    return reduce(DataFrame.unionByName, partial_dfs, _apply_caps_by_fold(purchases_df))


def _purchase_metrics(purchase: Column) -> list[Column]:
    values = (lit(1), purchase.cents, purchase[LABEL], purchase.cents * purchase[LABEL])
    return [
        value.cast("double").alias(name) for name, value in zip(_METRIC_COLUMNS, values)
    ]


def _apply_caps_by_fold(purchases_df: DataFrame) -> DataFrame:
    def apply_purchase(acc: Column, purchase: Column) -> Column:
        updated_metrics = (
            (acc[name] + value).alias(name)
            for name, value in zip(_METRIC_COLUMNS, _purchase_metrics(purchase))
        )
        accepted_state = acc.withField("remaining", acc.remaining - purchase.cents)
        declined_state = struct(acc.remaining.alias("remaining"), *updated_metrics)
        return when(purchase.cents <= acc.remaining, accepted_state).otherwise(
            declined_state
        )

    initial_state = struct(
        "remaining", *(lit(0.0).alias(name) for name in _METRIC_COLUMNS)
    )
    return (
        purchases_df.groupBy(CARD, _CARD_DAY, "remaining")
        .agg(
            sort_array(collect_list(struct(TIME, TXN_ID, "cents", LABEL))).alias(
                "purchases"
            )
        )
        .select(
            CARD,
            _CARD_DAY,
            inline(array(aggregate("purchases", initial_state, apply_purchase))),
        )
        .drop("remaining")
    )


def _run_budget_halving_step(purchases_df: DataFrame) -> DataFrame:
    """Apply the cap up to each card-day's pivot purchase, and return the declined and undecided rows.

    The pivot is the first accepted purchase that leaves at most half of the budget. Before it, every
    purchase of up to half the budget is accepted and every larger one is declined, so a running sum
    of the small purchases is enough to locate it.
    """
    cents = col("cents")
    budget = col("remaining")
    sort_key = struct(TIME, TXN_ID)
    pivot = col("turn")
    is_small = 2 * cents <= budget
    running_small_spend = {"small": running_sum(when(is_small, cents).otherwise(0.0))}
    budget_after = budget - col("small") - when(is_small, 0.0).otherwise(cents)
    pivots_df = (
        with_window_measures(
            purchases_df, _CARD_DAY, (TIME, TXN_ID), running_small_spend
        )
        .filter(budget_after.between(0, budget / 2))
        .groupBy(_CARD_DAY)
        .agg(
            F.min(struct(sort_key.alias("place"), budget_after.alias("left"))).alias(
                "turn"
            )
        )
    )
    is_after_pivot = coalesce(sort_key > pivot.place, lit(False))
    return (
        Lookup(checkpoint(pivots_df), _CARD_DAY)
        .join(purchases_df, "left", KeyDistribution(purchases_df, _CARD_DAY))
        .filter(is_after_pivot | ~(is_small | sort_key.eqNullSafe(pivot.place)))
        .withColumns(
            {
                "is_declined": ~is_after_pivot | (cents > pivot.left),
                "remaining": pivot.left,
            }
        )
        .drop("turn")
    )
