"""Behavioural feature queries on the stored transactions, for each feature group and the full feature set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.columns import (
    AMOUNT,
    CARD,
    CATEGORY,
    FEATURES,
    LABEL,
    TRANSACTION_COLUMNS,
    TXN_ID,
)
from spendrisk.ml import forest
from spendrisk.operators import features
from spendrisk.operators.encoding import (
    CATEGORY_CODE,
    fit_category_codes,
    encode_categoricals,
)
from spendrisk.operators.labels import with_label
from spendrisk.plans.training import build_feature_table
from spendrisk.runtime import scratch_path
from spendrisk.scaling.joins import KeyDistribution
from spendrisk.sources.datasets import read_table, transactions
from spendrisk.sources.table import Table


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return each transaction with its 26 features."""
    table = Table(spark, scratch_path(spark, "feature-table"), [TXN_ID])
    build_feature_table(read_table(spark, data_dir, "card_txns"), table)
    return table.read().select(*TRANSACTION_COLUMNS, *FEATURES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's 24 model features as an array, along with its label."""
    features_df, _ = features.fit_features(transactions(spark, data_dir))
    matrix_df, _ = forest.feature_matrix(with_label(features_df))
    return matrix_df.select(TXN_ID, "features", LABEL)


def calendar_trigger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields and the weekend, night, late-night and month-end flags."""
    calendar_columns = features.calendar_columns()
    return (
        transactions(spark, data_dir)
        .withColumns(calendar_columns)
        .select(TXN_ID, *calendar_columns)
    )


def category_gender_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the category flags and encode category and gender as integers."""
    txns_df = transactions(spark, data_dir)
    flags = features.category_columns()
    encoded_df = encode_categoricals(
        txns_df.withColumns(flags),
        fit_category_codes(txns_df),
        KeyDistribution(txns_df, CATEGORY),
    )
    return encoded_df.select(TXN_ID, CATEGORY, *flags, "gender_enc", CATEGORY_CODE)


def rolling_spend_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's 7- and 30-row rolling mean and standard deviation of amounts, and each amount's z-score."""
    return _compute_transaction_feature(spark, data_dir, features.rolling_baselines())


def purchase_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card's purchases in the six-hour window ending at each transaction."""
    return _compute_transaction_feature(spark, data_dir, features.velocity())


def impulse_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the card's last ten purchases that are in impulse categories."""
    return _compute_transaction_feature(spark, data_dir, features.category_drift())


def rapid_repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the card's previous purchase and flag gaps under five minutes."""
    return _compute_transaction_feature(spark, data_dir, features.purchase_intervals())


def month_end_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's baseline amount and flag month-end purchases above 1.5 times that baseline."""
    return _compute_transaction_feature(
        spark, data_dir, features.month_end_spike(), AMOUNT
    )


def card_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transaction count, amount mean and standard deviation, and month-end baseline."""
    return features.card_spend_stats(transactions(spark, data_dir))


def _compute_transaction_feature(
    spark: SparkSession,
    data_dir: str,
    feature: features.HistoryFeature,
    *extra_columns: str,
) -> DataFrame:
    features_df = features.with_history_features(
        transactions(spark, data_dir), [feature]
    )
    return features_df.select(TXN_ID, CARD, *extra_columns, *feature.columns)
