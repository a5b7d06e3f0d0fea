"""Process a batch of new and updated transactions: upsert it, update labels, and score it.

Feed rows with the same ID are assumed to be exact duplicates. Each step is atomic and safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spendrisk.columns import CARD, LABEL, TRANSACTION_COLUMNS, TXN_ID
from spendrisk.config import Rule
from spendrisk.operators.cleaning import clean_transactions, validate_transaction_schema
from spendrisk.operators.features import with_features
from spendrisk.operators.labels import label_transactions, with_label
from spendrisk.plans.training import Scorer
from spendrisk.runtime import checkpoint, stage
from spendrisk.scaling.joins import KeyDistribution, Lookup
from spendrisk.sources.table import REMOVED, Table


class _FeedBatch:
    """A feed's transactions, deduplicated by ID."""

    def __init__(self, feed: DataFrame):
        validate_transaction_schema(feed)
        self.messages = checkpoint(
            feed.select(*TRANSACTION_COLUMNS).dropDuplicates([TXN_ID])
        )
        self.ids = Lookup(self.messages.select(TXN_ID), TXN_ID)

    def restated_rows(self, existing: DataFrame) -> DataFrame:
        """Return the existing rows whose IDs appear in the feed.

        A feed too large to broadcast is first semi-joined with just the existing IDs. The other columns
        are then shuffled only if the set of matching IDs is also too large to broadcast.
        """
        ids = self.ids
        if not ids.fits_broadcast:
            ids = Lookup(
                checkpoint(
                    ids.table.join(
                        existing.select(TXN_ID).hint("merge"), TXN_ID, "semi"
                    )
                ),
                TXN_ID,
            )
        return ids.join(existing, "semi")

    def merged_histories(
        self, transactions: DataFrame, cards: Lookup, distribution: KeyDistribution
    ) -> DataFrame:
        """Return all cleaned rows for ``cards`` with the feed merged in. ``_from_feed`` flags the feed rows."""
        unchanged = self.ids.join(
            cards.join(
                clean_transactions(transactions).select(*TRANSACTION_COLUMNS),
                "semi",
                distribution,
            ),
            "anti",
        )
        incoming = clean_transactions(self.messages).withColumn("_from_feed", lit(True))
        return stage(
            unchanged.withColumn("_from_feed", lit(False)).unionByName(incoming),
            "histories",
        )


def merge_feed(transactions: Table, feed: DataFrame) -> DataFrame:
    """Upsert the feed without cleaning it, and return all rows with their ``origin``: inserted, replaced or kept.

    Replaced rows keep their existing values for columns that are not in the feed. The table is
    scanned in full once for the merge, and a second time only if the result is evaluated.
    """
    batch = _FeedBatch(feed)
    existing = transactions.read()
    matched = (
        batch.restated_rows(existing)
        .drop(*TRANSACTION_COLUMNS[1:])
        .withColumn("origin", lit("replaced"))
    )
    upserts = stage(
        batch.messages.join(matched, TXN_ID, "left").fillna({"origin": "inserted"}),
        "merge",
    )
    transactions.add(upserts.drop("origin"))
    return (
        batch.ids.join(existing, "anti")
        .withColumn("origin", lit("kept"))
        .unionByName(upserts)
    )


def merged_transactions(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the cleaned transactions with the feed merged in, without modifying stored data."""
    batch = _FeedBatch(feed)
    return clean_transactions(
        batch.ids.join(transactions.select(*TRANSACTION_COLUMNS), "anti").unionByName(
            batch.messages
        )
    )


def build_label_table(
    transactions: DataFrame, labels: Table, rule: Rule = Rule()
) -> None:
    """Clean and label the raw transactions, and overwrite ``labels`` with their ID, card and label."""
    labels.replace(
        label_transactions(clean_transactions(transactions), rule).select(
            TXN_ID, CARD, LABEL
        )
    )


def relabel(
    transactions: DataFrame, feed: DataFrame, labels: Table, rule: Rule = Rule()
) -> DataFrame:
    """Update ``labels`` for the feed, and return the IDs whose ``old_label`` and ``new_label`` differ.

    ``transactions`` may or may not already include the feed. A single row can shift a card's
    month-end baseline and thus change any of its labels, so every card that gains or loses a row
    is fully relabelled. Other cards are not recomputed.
    """
    batch = _FeedBatch(feed)
    existing = labels.read()
    previous_cards = batch.ids.join(existing, "semi").select(CARD)
    affected_cards = _distinct_card_lookup(
        batch.messages.select(CARD).union(previous_cards)
    )
    distribution = KeyDistribution(transactions, CARD)

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            TXN_ID,
            col(CARD).alias(f"{prefix}_card"),
            col(LABEL).alias(f"{prefix}_label"),
        )

    old_labels = select_with_prefix(
        affected_cards.join(existing, "semi", distribution), "old"
    )
    new_labels = select_with_prefix(
        label_transactions(
            batch.merged_histories(transactions, affected_cards, distribution), rule
        ),
        "new",
    )
    label_changed = ~col("old_label").eqNullSafe(col("new_label"))
    changes = checkpoint(
        old_labels.join(new_labels, TXN_ID, "full").filter(
            label_changed | (col("old_card") != col("new_card"))
        )
    )
    labels.add(
        changes.select(
            TXN_ID,
            col("new_card").alias(CARD),
            col("new_label").alias(LABEL),
            col("new_label").isNull().alias(REMOVED),
        )
    )
    return changes.filter(label_changed).select(TXN_ID, "old_label", "new_label")


def feed_features(
    transactions: DataFrame,
    feed: DataFrame,
    category_codes: Lookup,
    rule: Rule = Rule(),
) -> DataFrame:
    """Compute features for each feed row using its card's full merged history."""
    batch = _FeedBatch(feed)
    histories = batch.merged_histories(
        transactions,
        _distinct_card_lookup(batch.messages),
        KeyDistribution(transactions, CARD),
    )
    return (
        with_features(histories, category_codes, rule)
        .filter("_from_feed")
        .drop("_from_feed")
    )


def score_feed(transactions: DataFrame, feed: DataFrame, scorer: Scorer) -> DataFrame:
    """Return ``feed_features`` with each row's label and score added."""
    features = feed_features(transactions, feed, scorer.category_codes, scorer.rule)
    return scorer.forest.score(with_label(features, scorer.rule))


def _distinct_card_lookup(df: DataFrame) -> Lookup:
    return Lookup(checkpoint(df.select(CARD).dropna().distinct()), CARD)
