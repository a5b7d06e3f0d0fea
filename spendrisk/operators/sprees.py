"""Sessionize each card's purchases by inactivity gap.

Purchases in the same gap-sized time bucket always share a session, so they are pre-aggregated into a span.
This bounds the rows per card (four spans a day for a six-hour gap) regardless of its purchase
volume. ``session_window`` would instead shuffle all of a card's purchases to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spendrisk.columns import AMOUNT, CARD, TIME
from spendrisk.config import Rule
from spendrisk.functions.clock import epoch_seconds, period_number
from spendrisk.functions.numeric import flag, money_sum
from spendrisk.operators.features import category_columns

SESSION_ID = "_chain"


def aggregate_purchase_spans(
    txns: DataFrame, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate start and end time, count, spend and ``extra_aggs`` per card and time bucket."""
    return (
        txns.groupBy(
            CARD, period_number(epoch_seconds(col(TIME)), gap_seconds).alias("_period")
        )
        .agg(
            F.min(TIME).alias("started_at"),
            F.max(TIME).alias("ended_at"),
            count("*").alias("txn_count"),
            money_sum(col(AMOUNT)).alias("total_spend"),
            *extra_aggs,
        )
        .drop("_period")
    )


def with_session_id(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign the same ``SESSION_ID`` to a card's spans that overlap or are less than ``gap_seconds`` apart."""
    card_window = Window.partitionBy(CARD).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = flag(
        epoch_seconds(col("started_at")) - epoch_seconds(previous_max_end)
        >= gap_seconds
    )
    return spans.withColumn(SESSION_ID, is_new_session).withColumn(
        SESSION_ID, F.sum(SESSION_ID).over(card_window)
    )


def merge_sessions(sessionized: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each session's spans into one row, including the aggregates in ``extra_aggs``."""
    return (
        sessionized.groupBy(CARD, SESSION_ID)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("txn_count").alias("txn_count"),
            money_sum(col("total_spend")).alias("total_spend"),
            *extra_aggs,
        )
        .drop(SESSION_ID)
    )


def spending_sprees(txns: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Return sessions of any duration with, by default, at least three purchases and no six-hour gap."""
    gap_seconds = rule.velocity_seconds
    impulse_cat_count = F.sum(category_columns(rule)["is_impulse_cat"]).alias(
        "impulse_cat_count"
    )
    sessionized = with_session_id(
        aggregate_purchase_spans(txns, gap_seconds, impulse_cat_count), gap_seconds
    )
    sessions = merge_sessions(
        sessionized, F.sum("impulse_cat_count").alias("impulse_cat_count")
    )
    return sessions.filter(col("txn_count") >= rule.min_velocity)
