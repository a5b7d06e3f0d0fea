"""Queries that assign impulse labels to the stored transactions and analyse the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.columns import AMOUNT, CARD, CATEGORY, CRITERIA, LABEL, RAW_SCORE, TXN_ID
from spendrisk.config import Rule, SourceColumns
from spendrisk.operators import patterns, resends, triggers
from spendrisk.operators.cleaning import to_transaction_schema, clean_transactions
from spendrisk.operators.labels import label_point_in_time, label_transactions
from spendrisk.operators.tallies import ImpulseAggregates
from spendrisk.sources.datasets import POSITION, read_table, transactions, with_position

EVENT_COLUMNS = SourceColumns(
    txn_id="event_id",
    time="ts",
    card="user_id",
    category="event_type",
    amount="value",
    gender=None,
)
EVENT_RULE = Rule(
    impulse_categories=("purchase", "click"), essential_categories=("view", "signup")
)


def impulse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's six criterion flags, the number of criteria met and its label."""
    return _load_labelled_transactions(spark, data_dir).select(
        TXN_ID, CARD, *CRITERIA, RAW_SCORE, LABEL
    )


def point_in_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's full-history label and its point-in-time label, which uses no future data."""
    labelled_df = label_point_in_time(transactions(spark, data_dir))
    return labelled_df.select(TXN_ID, CARD, LABEL, "known_baseline", "known_label")


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of transactions labelled as impulse purchases."""
    return patterns.label_prevalence(_load_labelled_transactions(spark, data_dir))


def category_impulse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by impulse rate."""
    return patterns.ranked_category_rates(_load_labelled_transactions(spark, data_dir))


def hourly_spend_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount of normal and impulse purchases by hour of day."""
    return patterns.hourly_spend(_load_labelled_transactions(spark, data_dir))


def day_of_month_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount and impulse rate by day of month."""
    return patterns.day_of_month_surge(_load_labelled_transactions(spark, data_dir))


def age_band_impulse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impulse rate and impulse spend by cardholder age band."""
    return patterns.age_band_rates(_load_labelled_transactions(spark, data_dir))


def merchant_impulse_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants in each category by impulse purchase count."""
    return patterns.top_impulse_merchants(_load_labelled_transactions(spark, data_dir))


def trigger_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each behavioural trigger, overall and among impulse purchases."""
    return triggers.trigger_rates(_load_labelled_transactions(spark, data_dir))


def trigger_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total spend for each observed combination of criteria."""
    return triggers.trigger_combinations(_load_labelled_transactions(spark, data_dir))


def card_dominant_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently met criterion among each card's impulse purchases."""
    return triggers.dominant_triggers(_load_labelled_transactions(spark, data_dir))


def label_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions and cards per criteria threshold, with and without treating late night as night."""
    return triggers.rule_sensitivity(_load_labelled_transactions(spark, data_dir))


def resent_purchase_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label changes per card after deduplicating purchases resent under different transaction IDs."""
    return resends.measure_resend_impact(transactions(spark, data_dir))


def configured_rule_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impulse rates by web event type, adapting the labelling rule through configuration only."""
    events_df = clean_transactions(
        to_transaction_schema(
            with_position(read_table(spark, data_dir, "events")), EVENT_COLUMNS
        )
    )
    return ImpulseAggregates.of(
        label_transactions(events_df, EVENT_RULE, (TXN_ID, AMOUNT, CATEGORY, POSITION))
    ).category_rates()


def _load_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_transactions(transactions(spark, data_dir))
