"""Rule-based labelling: a purchase is impulsive when it meets at least three of six criteria."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from spendrisk.columns import CRITERIA, LABEL, RAW_SCORE, TXN_ID, VELOCITY
from spendrisk.config import Rule
from spendrisk.functions.numeric import flag
from spendrisk.operators.features import (
    HistoryFeature,
    combine_features,
    month_end_spike,
    month_end_spike_point_in_time,
    purchase_intervals,
    rolling_baselines,
    capped_velocity,
    with_history_features,
)


def with_label(features_df: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Add the criteria flags, the number of criteria met and the label to a DataFrame of features.

    ``is_late_night`` is only a model feature: it does not count towards the night criterion.
    """
    criteria = {
        "high_zscore": flag(col("amt_zscore") > rule.zscore_above),
        "night_or_weekend": greatest("is_night", "is_weekend"),
        "high_velocity": flag(col(VELOCITY) >= rule.min_velocity),
    }
    criteria_met = sum(map(col, CRITERIA), lit(0))
    return features_df.withColumns(criteria).withColumns(
        {RAW_SCORE: criteria_met, LABEL: flag(criteria_met >= rule.min_criteria)}
    )


def recent_criteria(rule: Rule = Rule()) -> HistoryFeature:
    """Return the minimal set of bounded-lookback features required by the rule."""
    return combine_features(
        [rolling_baselines(rule), capped_velocity(rule), purchase_intervals(rule)]
    )


def label_transactions(
    txns_df: DataFrame,
    rule: Rule = Rule(),
    tie_breakers: Sequence[str] = (TXN_ID,),
    also: Iterable[HistoryFeature] = (),
) -> DataFrame:
    """Label cleaned transactions, computing only the features the rule requires plus those in ``also``."""
    features_df = with_history_features(
        txns_df,
        [recent_criteria(rule), month_end_spike(rule), *also],
        rule,
        tie_breakers,
    )
    return with_label(features_df, rule).drop(VELOCITY)


def count_criteria_with_override(criterion: str, replacement: Column) -> Column:
    """Count the criteria a labelled row would meet with ``criterion`` overridden by ``replacement``."""
    return col(RAW_SCORE) - col(criterion) + replacement


def point_in_time_label_column(rule: Rule = Rule()) -> Column:
    """Compute the label using ``known_spike`` instead of ``eom_spike``, which depends on future rows."""
    return flag(
        count_criteria_with_override("eom_spike", col("known_spike"))
        >= rule.min_criteria
    )


def label_point_in_time(txns_df: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Add both the full-history label and the point-in-time ``known_label``, which uses no future rows."""
    labelled_df = label_transactions(
        txns_df, rule, also=[month_end_spike_point_in_time(rule)]
    )
    return labelled_df.withColumn("known_label", point_in_time_label_column(rule))
