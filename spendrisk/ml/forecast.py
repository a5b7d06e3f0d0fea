"""Forecast each card's probability of an impulse purchase in the coming week.

A logistic regression is trained on the last ``training_weeks`` (default 8) before a cutoff. Features
summarize a card's history up to the start of a week, and the label is whether it made an impulse purchase
that week. To prevent leakage, no data from the cutoff onward is used in training, including in the
month-end baseline behind the training labels.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    sequence,
    to_date,
    unix_date,
    when,
)

from spendrisk.columns import CARD, LABEL, PROBABILITY, TIME
from spendrisk.config import Rule
from spendrisk.functions.numeric import flag
from spendrisk.operators.features import month_end_spike
from spendrisk.operators.labels import (
    count_criteria_with_override,
    point_in_time_label_column,
    label_transactions,
)
from spendrisk.runtime import checkpoint

# Weekly exponential decay factors for long-term and short-term activity.
_DECAYS = (0.95, 0.6)
_ACTIVITY_METRICS = ("purchases", "impulses", "near_misses", "discretionary", "bursts")


def backtest_last_week(
    txns: DataFrame, rule: Rule = Rule(), training_weeks: int = 8
) -> DataFrame:
    """Forecast the last seven days from earlier data, returning ``probability`` and ``actual`` per card."""
    (last_day,) = txns.agg(coalesce(F.max(_epoch_day()), lit(0))).first()
    return forecast_week(txns, last_day - 6, rule, training_weeks)


def forecast_week(
    txns: DataFrame, cutoff_day: int, rule: Rule = Rule(), training_weeks: int = 8
) -> DataFrame:
    """Forecast the week starting at ``cutoff_day`` (days since the Unix epoch) for every card seen before it."""
    examples_df = checkpoint(
        _build_examples(
            _aggregate_weekly_activity(txns, cutoff_day, rule), training_weeks
        )
    )
    train_df = examples_df.filter(col("target_week") < 0)
    forecast_df = examples_df.filter(col("target_week") == 0)

    n_examples, n_positive = train_df.agg(
        count("*"), count_if(col("actual") == 1)
    ).first()
    if 0 < n_positive < n_examples:
        estimator = LogisticRegression(
            labelCol="actual",
            probabilityCol="_odds",
            regParam=0.01,
            maxIter=50,
            tol=1e-5,
        )
        forecast_df = estimator.fit(train_df).transform(forecast_df)
        probability = vector_to_array("_odds")[1]
    else:
        probability = lit((n_positive + 1) / (n_examples + 2))
    return forecast_df.select(CARD, probability.alias(PROBABILITY), "actual")


def _epoch_day() -> Column:
    return unix_date(to_date(TIME))


def _aggregate_weekly_activity(
    txns: DataFrame, cutoff_day: int, rule: Rule
) -> DataFrame:
    """Aggregate ``_ACTIVITY_METRICS`` per card and week. Week 0 starts at the cutoff; earlier weeks are negative."""
    is_before_cutoff = _epoch_day() < cutoff_day
    labeled_df = label_transactions(
        txns, rule, also=[month_end_spike(rule, prefix="known", known=is_before_cutoff)]
    )
    is_near_miss = (
        count_criteria_with_override("eom_spike", col("known_spike"))
        == rule.min_criteria - 1
    )
    return labeled_df.groupBy(
        CARD, floor((_epoch_day() - cutoff_day) / 7).alias("week")
    ).agg(
        count("*").alias("purchases"),
        F.sum(
            when(is_before_cutoff, point_in_time_label_column(rule)).otherwise(
                col(LABEL)
            )
        ).alias("impulses"),
        count_if(is_near_miss).alias("near_misses"),
        F.sum("is_impulse_cat").alias("discretionary"),
        F.sum("high_velocity").alias("bursts"),
    )


def _build_examples(weekly_df: DataFrame, training_weeks: int) -> DataFrame:
    """Build one labeled example per card and target week, with features from earlier weekly rates.

    Repartitioning by card before exploding the target weeks avoids shuffling the exploded rows.
    """
    lag_weeks = when(col("week") < col("target_week"), col("target_week") - col("week"))
    history_weeks = F.max(lag_weeks)

    def decayed_weekly_rate(metric: str, decay: float) -> Column:
        total_weight = (1 - F.pow(decay, history_weeks)) / (1 - decay)
        return F.sum(col(metric) * F.pow(decay, lag_weeks - 1)) / total_weight

    log_rates = (
        log(decayed_weekly_rate(metric, decay) + 0.05)
        for metric in _ACTIVITY_METRICS
        for decay in _DECAYS
    )
    has_impulse_purchase = (col("week") == col("target_week")) & (col("impulses") > 0)
    return (
        weekly_df.repartition(CARD)
        .withColumn("target_week", explode(sequence(lit(-training_weeks), lit(0))))
        .groupBy(CARD, "target_week")
        .agg(
            history_weeks.alias("age"),
            array(*log_rates, log(history_weeks), log(F.min(lag_weeks))).alias(
                "features"
            ),
            F.max(flag(has_impulse_purchase)).alias("actual"),
        )
        .filter(col("age").isNotNull())
        .withColumn("features", array_to_vector("features"))
    )
