"""Streaming aggregations of hourly spend and rapid-repeat purchase sessions.

Both are incremental: each micro-batch's aggregate is merged into the matching stored rows,
so earlier transactions are never reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, sequence

from spendrisk.columns import AMOUNT, CARD, CATEGORY, TIME
from spendrisk.config import Rule
from spendrisk.functions.clock import day_number, epoch_seconds, truncate_to_hour
from spendrisk.functions.numeric import money_sum
from spendrisk.operators.sprees import (
    SESSION_ID,
    merge_sessions,
    aggregate_purchase_spans,
    with_session_id,
)
from spendrisk.runtime import checkpoint
from spendrisk.scaling.joins import Lookup
from spendrisk.sources.table import DAY, REMOVED
from spendrisk.streaming.feed import deduplicate_feed
from spendrisk.streaming.jobs import (
    StreamingJob,
    LiveTable,
    add_batch_idempotently,
    collect_distinct_days,
)


def start_hourly_spend(feed_df: DataFrame, job: StreamingJob) -> LiveTable:
    """Maintain purchase count and spend per wall-clock hour and category. Totals are kept in the state store."""
    table = job.dated_table(
        feed_df.sparkSession, "hourly_spend", ["hour_start", CATEGORY]
    )
    hourly_df = (
        deduplicate_feed(feed_df)
        .groupBy(truncate_to_hour(col(TIME)).alias("hour_start"), CATEGORY)
        .agg(count("*").alias("txn_count"), money_sum(col(AMOUNT)).alias("total_spend"))
        .withColumn(DAY, day_number(epoch_seconds(col("hour_start"))))
    )
    query = job.for_each_update(
        hourly_df,
        lambda batch_df, batch_id: add_batch_idempotently(table, batch_df, batch_id),
    )
    return LiveTable(query, lambda: table.read().drop(DAY))


def start_rapid_repeat_runs(
    feed_df: DataFrame, job: StreamingJob, rule: Rule = Rule()
) -> LiveTable:
    """Maintain per-card sessions of two or more purchases, with gaps under five minutes by default.

    Single purchases are also stored, since a late row may merge them into a session. Each session is
    stored under every day it spans, so a micro-batch reads only the days its own rows can affect.
    """
    gap_seconds = rule.rapid_repeat_seconds
    table = job.dated_table(feed_df.sparkSession, "runs", [CARD, "started_at"])
    start = epoch_seconds(col("started_at"))
    end = epoch_seconds(col("ended_at"))

    def explode_days(spans_df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        return spans_df.withColumn(
            DAY,
            explode(
                sequence(
                    day_number(start - margin_seconds), day_number(end + margin_seconds)
                )
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = checkpoint(
            aggregate_purchase_spans(batch_df, gap_seconds).withColumn(
                "is_new", lit(True)
            )
        )
        if batch_id > 0:
            card_days_df = checkpoint(
                explode_days(spans_df, gap_seconds).select(CARD, DAY).distinct()
            )
            stored_df = table.read(collect_distinct_days(card_days_df))
            matched_df = (
                Lookup(card_days_df, CARD, DAY)
                .join(stored_df, "semi")
                .drop(DAY)
                .distinct()
            )
            spans_df = matched_df.withColumn("is_new", lit(False)).unionByName(spans_df)
        add_batch_idempotently(
            table,
            explode_days(_run_changes(with_session_id(spans_df, gap_seconds))),
            batch_id,
        )

    def read_sessions() -> DataFrame:
        deduplicated_df = table.read().filter(col(DAY) == day_number(start))
        return deduplicated_df.filter(col("txn_count") >= 2).drop(DAY)

    return LiveTable(
        job.for_each_update(deduplicate_feed(feed_df), process_batch), read_sessions
    )


def _run_changes(sessionized_df: DataFrame) -> DataFrame:
    """Return upserts for sessions with new spans, and tombstones for the stored sessions merged into them."""
    session_window = Window.partitionBy(CARD, SESSION_ID)
    session_columns = {
        "changed": bool_or("is_new").over(session_window),
        "chain_start": F.min("started_at").over(session_window),
    }
    changed_df = checkpoint(
        sessionized_df.withColumns(session_columns).filter("changed")
    )
    superseded_df = changed_df.filter(
        ~col("is_new") & (col("started_at") > col("chain_start"))
    )
    tombstones_df = superseded_df.select(
        CARD, "started_at", "ended_at", lit(True).alias(REMOVED)
    )
    return merge_sessions(changed_df).unionByName(
        tombstones_df, allowMissingColumns=True
    )
