"""Alerts, labels and scores for streaming transactions. A late row triggers recomputation of subsequent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendrisk.columns import (
    CARD,
    CATEGORY,
    LABEL,
    RAW_SCORE,
    SCORE,
    TIME,
    TXN_ID,
    VELOCITY,
)
from spendrisk.config import Rule
from spendrisk.operators.encoding import encode_categoricals
from spendrisk.operators.features import (
    recent_behaviour,
    velocity,
    with_stored_lifetime_features,
)
from spendrisk.operators.labels import recent_criteria, with_label
from spendrisk.plans.training import Scorer
from spendrisk.scaling.joins import KeyDistribution, Lookup
from spendrisk.sources.table import DAY
from spendrisk.streaming.feed import start_feature_upserts
from spendrisk.streaming.jobs import StreamingJob, LiveTable


def start_velocity_alerts(
    feed_df: DataFrame, job: StreamingJob, rule: Rule = Rule()
) -> LiveTable:
    """Emit an alert for each purchase that meets the velocity threshold (by default, three per card in six hours).

    Late rows can only increase velocity, so alerts are never retracted.
    """

    def build_alerts(df: DataFrame, context_df: DataFrame) -> DataFrame:
        return df.filter(col(VELOCITY) >= rule.min_velocity).select(
            TXN_ID, CARD, TIME, VELOCITY, DAY
        )

    return start_feature_upserts(
        feed_df, job, "alerts", velocity(rule), build_alerts, rule
    )


def start_labelling(
    feed_df: DataFrame, job: StreamingJob, card_totals: Lookup, rule: Rule = Rule()
) -> LiveTable:
    """Assign each transaction an impulse label, using the static month-end baselines in ``card_totals``."""

    def build_labels(df: DataFrame, context_df: DataFrame) -> DataFrame:
        features_df = with_stored_lifetime_features(
            df, card_totals, KeyDistribution(context_df, CARD), rule
        )
        return with_label(features_df, rule).select(TXN_ID, CARD, RAW_SCORE, LABEL, DAY)

    return start_feature_upserts(
        feed_df, job, "labels", recent_criteria(rule), build_labels, rule
    )


def start_scoring(feed_df: DataFrame, job: StreamingJob, model_dir: str) -> LiveTable:
    """Compute each transaction's label and risk score using the model and rule saved in ``model_dir``."""
    scorer = Scorer.load(feed_df.sparkSession, model_dir)
    rule = scorer.rule

    def build_scores(df: DataFrame, context_df: DataFrame) -> DataFrame:
        features_df = with_stored_lifetime_features(
            df, scorer.card_totals, KeyDistribution(context_df, CARD), rule
        )
        features_df = encode_categoricals(
            features_df, scorer.category_codes, KeyDistribution(context_df, CATEGORY)
        )
        return scorer.forest.score(with_label(features_df, rule)).select(
            TXN_ID, CARD, LABEL, SCORE, DAY
        )

    return start_feature_upserts(
        feed_df, job, "scores", recent_behaviour(rule), build_scores, rule
    )
