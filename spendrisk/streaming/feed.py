"""Process the live transaction feed. Delivery is at least once, unordered, and may be arbitrarily late."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from spendrisk.columns import CARD, TIME, TRANSACTION_COLUMNS, TXN_ID
from spendrisk.config import Rule
from spendrisk.functions.clock import day_number, epoch_seconds, period_number
from spendrisk.operators.cleaning import clean_transactions
from spendrisk.operators.features import HistoryFeature, with_history_features
from spendrisk.runtime import checkpoint
from spendrisk.scaling.joins import KeyDistribution, Lookup
from spendrisk.scaling.windows import max_lookback_rows
from spendrisk.sources.table import DAY, DatePartitionedTable, Table
from spendrisk.streaming.jobs import (
    StreamingJob,
    LiveTable,
    add_batch_idempotently,
    collect_distinct_days,
)

_PERIOD = "_period"
_STALE = "_stale"
_FIRST_NEW = "_first_new"

# A row can arrive this many purchases late and still have its full lookback in the card's tail.
_EXTRA_TAIL_ROWS = 16
# Every micro-batch reads the card summary table, so compact it frequently.
_CARD_TABLE_CHANGES = 4


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Clean and deduplicate transactions, emitting each on first arrival. The state store holds only IDs."""
    return (
        clean_transactions(feed_df)
        .select(*TRANSACTION_COLUMNS)
        .dropDuplicates([TXN_ID])
    )


def start_feature_upserts(
    feed_df: DataFrame,
    job: StreamingJob,
    table_name: str,
    feature: HistoryFeature,
    build_upserts: Callable[[DataFrame, DataFrame], DataFrame],
    rule: Rule = Rule(),
) -> LiveTable:
    """Maintain a per-transaction table whose rows depend on the card's recent history.

    ``feature`` is computed for new rows and recomputed for rows with a late arrival in their lookback.
    ``build_upserts`` receives those rows and the stored rows they were computed from, and returns the
    rows to upsert, which must retain ``DAY``.

    The cost of a micro-batch does not grow with the stream's age. Each card has one summary row with
    its latest purchases (the tail) and its row counts per period. Most new rows need only the tail.
    For a high-volume card or a very late row, the counts determine which days of history to read.
    """
    spark = feed_df.sparkSession
    lookback = Lookback(max_lookback_rows(feature.measures), rule.velocity_seconds)
    history_table = job.dated_table(spark, "history")
    output_table = job.dated_table(spark, table_name, [TXN_ID])
    summary_table = Table(spark, f"{job.folder}/cards", [CARD], _CARD_TABLE_CHANGES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = day_number(epoch_seconds(col(TIME)))
        add_batch_idempotently(history_table, batch_df.withColumn(DAY, day), batch_id)
        # Summaries are written last, so a replayed batch is either complete or sees their pre-batch state.
        if summary_table.last_batch() == batch_id:
            return
        new_df = history_table.last_added().select(*TRANSACTION_COLUMNS)
        if batch_id == 0:
            summaries_df = None
            context_df = new_df.withColumn(_STALE, lit(True))
        else:
            affected_cards = Lookup(
                checkpoint(new_df.groupBy(CARD).agg(F.min(TIME).alias(_FIRST_NEW))),
                CARD,
            )
            # Spark pushes a semi-join, but not an inner join, below the window that finds each card's latest version.
            summaries_df = checkpoint(
                affected_cards.join(
                    affected_cards.join(summary_table.read(), "semi"), "inner"
                )
            )
            context_df = checkpoint(
                lookback.stored_neighbours(new_df, summaries_df, history_table).union(
                    new_df.select("*", lit(True))
                )
            )
        features_df = (
            with_history_features(context_df, [feature], rule)
            .filter(_STALE)
            .withColumn(DAY, day)
        )
        if output_table.last_batch() != batch_id:
            output_table.add(build_upserts(features_df, context_df), batch_id)
        summary_table.add(lookback.summaries(new_df, summaries_df), batch_id)

    return LiveTable(
        job.for_each_update(deduplicate_feed(feed_df), process_batch),
        lambda: output_table.read().drop(DAY),
    )


@dataclass(frozen=True)
class Lookback:
    """A feature's lookback window, in rows and seconds. A period is a time bucket of length ``seconds``."""

    rows: int
    seconds: int

    @property
    def tail_rows(self) -> int:
        return self.rows + _EXTRA_TAIL_ROWS

    def summaries(self, new_df: DataFrame, summaries_df: DataFrame | None) -> DataFrame:
        """Merge new rows into the previous summaries and return each affected card's ``tail`` and ``periods``."""
        latest_first = Window.partitionBy(CARD).orderBy(desc(TIME), desc(TXN_ID))
        tails_df = (
            (
                new_df
                if summaries_df is None
                else new_df.union(summaries_df.select(inline("tail")))
            )
            .withColumn("back", row_number().over(latest_first))
            .filter(col("back") <= self.tail_rows)
            .groupBy(CARD)
            .agg(collect_list(struct(*TRANSACTION_COLUMNS)).alias("tail"))
        )
        periods = collect_list(struct(_PERIOD, "rows")).alias("periods")
        return tails_df.join(
            self._period_counts(new_df, summaries_df)
            .groupBy(CARD)
            .agg(periods)
            .hint("merge"),
            CARD,
        )

    def stored_neighbours(
        self,
        new_df: DataFrame,
        summaries_df: DataFrame,
        history_table: DatePartitionedTable,
    ) -> DataFrame:
        """Return stored rows that ``new_df`` can affect, marked stale, plus the lookback for new and stale rows."""
        first_new_time = col(_FIRST_NEW)
        preceding_rows = F.filter("tail", lambda row: row[TIME] < first_new_time)
        covered_seconds = epoch_seconds(first_new_time) - epoch_seconds(
            array_min(col("tail")[TIME])
        )
        tail_covers_lookback = (size("tail") < self.tail_rows) | (
            (size(preceding_rows) >= self.rows) & (covered_seconds >= self.seconds)
        )
        neighbours_df = summaries_df.filter(tail_covers_lookback).select(
            inline("tail"), _FIRST_NEW, lit(True).alias(_STALE)
        )
        if not summaries_df.filter(~tail_covers_lookback).isEmpty():
            neighbours_df = neighbours_df.unionByName(
                self._from_history(
                    new_df, summaries_df.filter(~tail_covers_lookback), history_table
                )
            )
        return neighbours_df.select(
            *TRANSACTION_COLUMNS,
            (col(_STALE) & (col(TIME) >= first_new_time)).alias(_STALE),
        )

    def _from_history(
        self,
        new_df: DataFrame,
        summaries_df: DataFrame,
        history_table: DatePartitionedTable,
    ) -> DataFrame:
        asc_window = Window.partitionBy(CARD).orderBy(_PERIOD)
        desc_window = Window.partitionBy(CARD).orderBy(desc(_PERIOD))
        period, end_offset = col(_PERIOD), col("end")
        start_offset = end_offset - col("rows")

        periods_since_new = period - F.max(when(col("has_new"), period)).over(
            asc_window
        )
        rows_since_new = start_offset - F.max(when(col("has_new"), end_offset)).over(
            asc_window
        )
        periods_to_stale = F.min(when(col(_STALE), period)).over(desc_window) - period
        rows_to_stale = (
            F.min(when(col(_STALE), start_offset)).over(desc_window) - end_offset
        )
        days = sequence(
            day_number(period * self.seconds),
            day_number((period + 1) * self.seconds - 1),
        )
        required_periods_df = checkpoint(
            self._period_counts(new_df, summaries_df)
            .join(summaries_df.select(CARD, _FIRST_NEW), CARD)
            .withColumn("end", F.sum("rows").over(asc_window))
            .withColumn(_STALE, (periods_since_new <= 1) | (rows_since_new < self.rows))
            .withColumn(
                "is_read", (periods_to_stale <= 1) | (rows_to_stale < self.rows)
            )
            .filter("is_read")
            .select(CARD, _PERIOD, explode(days).alias(DAY), _FIRST_NEW, _STALE)
        )
        history_df = history_table.read(
            collect_distinct_days(required_periods_df)
        ).withColumn(_PERIOD, self._period())
        join_keys = (CARD, _PERIOD, DAY)
        matched_df = (
            Lookup(required_periods_df, *join_keys)
            .join(history_df, "inner", KeyDistribution(history_df, *join_keys))
            .drop(_PERIOD, DAY)
        )
        return Lookup(new_df.select(TXN_ID), TXN_ID).join(matched_df, "anti")

    def _period_counts(
        self, new_df: DataFrame, summaries_df: DataFrame | None
    ) -> DataFrame:
        """Count rows per card and period. A card's output is bounded by the date range, whatever its volume."""
        counts_df = new_df.select(
            CARD,
            self._period().alias(_PERIOD),
            lit(1).alias("rows"),
            lit(True).alias("has_new"),
        )
        if summaries_df is not None:
            counts_df = counts_df.union(
                summaries_df.select(CARD, inline("periods"), lit(False))
            )
        return counts_df.groupBy(CARD, _PERIOD).agg(
            F.sum("rows").alias("rows"), bool_or("has_new").alias("has_new")
        )

    def _period(self) -> Column:
        return period_number(epoch_seconds(col(TIME)), self.seconds)
