"""Behavioural features of cleaned transactions.

Row features depend only on the transaction itself. History features also depend on the card's other
transactions; ``with_history_features`` computes any number of them in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofmonth,
    lit,
    month,
    stddev_samp,
    try_divide,
    when,
)

from spendrisk.columns import (
    AMOUNT,
    CARD,
    CATEGORY,
    FEATURES,
    EPOCH_SECONDS,
    TIME,
    TRANSACTION_COLUMNS,
    TXN_ID,
    VELOCITY,
)
from spendrisk.config import Rule
from spendrisk.functions.clock import epoch_seconds
from spendrisk.functions.numeric import (
    EPSILON,
    cents,
    finite_or_zero,
    flag,
    ratio_or_zero,
    zero_if_null,
)
from spendrisk.operators.encoding import fit_category_codes, encode_categoricals
from spendrisk.runtime import checkpoint
from spendrisk.scaling.joins import KeyDistribution, Lookup
from spendrisk.scaling.windows import (
    Lag,
    Measure,
    RangeCount,
    TotalAggregate,
    RollingAggregate,
    with_window_measures,
    running_sum,
)

# Row features required by the window measures. The rest are added after the shuffle to reduce its size.
_MEASURE_INPUT_COLUMNS = (EPOCH_SECONDS, "is_end_of_month", "is_impulse_cat")


def calendar_columns(rule: Rule = Rule()) -> dict[str, Column]:
    """Return the calendar fields (Monday is day 0) and time-based flags."""
    hour = F.hour(TIME)
    weekday = F.weekday(TIME)
    day = dayofmonth(TIME)
    return {
        "hour": hour,
        "dayofweek": weekday,
        "day": day,
        "month": month(TIME),
        EPOCH_SECONDS: epoch_seconds(col(TIME)),
        "is_weekend": flag(weekday.isin(*rule.weekend_days)),
        "is_night": flag(hour.isin(*rule.night_hours)),
        "is_late_night": flag(hour.isin(*rule.late_night_hours)),
        "is_end_of_month": flag(day >= rule.month_end_from_day),
    }


def category_columns(rule: Rule = Rule()) -> dict[str, Column]:
    """Return flags for discretionary and essential categories, using exact matching."""
    return {
        "is_impulse_cat": flag(col(CATEGORY).isin(*rule.impulse_categories)),
        "is_essential_cat": flag(col(CATEGORY).isin(*rule.essential_categories)),
    }


@dataclass(frozen=True)
class HistoryFeature:
    """Window measures over a card's history and the feature columns derived from them."""

    measures: Mapping[str, Measure]
    columns: Mapping[str, Column]

    def derive(self, measures_df: DataFrame) -> DataFrame:
        return measures_df.withColumns(dict(self.columns)).drop(*self.measures)


def combine_features(features: Iterable[HistoryFeature]) -> HistoryFeature:
    measures, columns = {}, {}
    for feature in features:
        measures |= feature.measures
        columns |= feature.columns
    return HistoryFeature(measures, columns)


def rolling_baselines(rule: Rule = Rule()) -> HistoryFeature:
    """Compute the rolling mean, sample standard deviation and z-score of the amount."""
    amount = col(AMOUNT)
    stddev = finite_or_zero(col("_long_std"))
    # The mean of identical amounts can have floating-point error, which dividing by EPSILON would amplify.
    zscore = when(
        stddev > 0, (amount - col("_long_mean")) / (stddev + EPSILON)
    ).otherwise(0.0)
    return HistoryFeature(
        measures={
            "_short_mean": RollingAggregate(avg(amount), rule.short_frame_rows),
            "_short_std": RollingAggregate(stddev_samp(amount), rule.short_frame_rows),
            "_long_mean": RollingAggregate(avg(amount), rule.long_frame_rows),
            "_long_std": RollingAggregate(stddev_samp(amount), rule.long_frame_rows),
        },
        columns={
            "rolling_mean_7": col("_short_mean"),
            "rolling_std_7": finite_or_zero(col("_short_std")),
            "rolling_mean_30": col("_long_mean"),
            "rolling_std_30": stddev,
            "amt_zscore": zscore,
        },
    )


def velocity(rule: Rule = Rule()) -> HistoryFeature:
    """Count purchases in the trailing window (six hours by default), including the current row."""
    return HistoryFeature(
        {"_recent": RangeCount(rule.velocity_seconds)}, {VELOCITY: col("_recent")}
    )


def capped_velocity(rule: Rule = Rule()) -> HistoryFeature:
    """Compute ``velocity`` capped at ``rule.min_velocity``, which is enough for the rule and needs only a few lags."""
    lags = {
        f"_second_{offset}_back": Lag(col(EPOCH_SECONDS), offset)
        for offset in range(1, rule.min_velocity)
    }
    in_window_flags = (
        flag(col(EPOCH_SECONDS) - col(name) < rule.velocity_seconds) for name in lags
    )
    return HistoryFeature(lags, {VELOCITY: sum(in_window_flags, lit(1))})


def category_drift(rule: Rule = Rule()) -> HistoryFeature:
    """Compute the discretionary share of recent purchases (the last ten by default)."""
    return HistoryFeature(
        {"_drift": RollingAggregate(avg("is_impulse_cat"), rule.drift_frame_rows)},
        {"impulse_cat_ratio_last10": col("_drift")},
    )


def purchase_intervals(rule: Rule = Rule()) -> HistoryFeature:
    """Compute seconds since the previous purchase. A card's first purchase gets 0, so it counts as a rapid repeat."""
    gap_seconds = zero_if_null(col(EPOCH_SECONDS) - col("_second_1_back"))
    return HistoryFeature(
        {"_second_1_back": Lag(col(EPOCH_SECONDS))},
        {
            "time_since_last_txn": gap_seconds,
            "rapid_repeat": flag(gap_seconds < rule.rapid_repeat_seconds),
        },
    )


def month_end_spike(
    rule: Rule = Rule(), prefix: str = "eom", known: Column | None = None
) -> HistoryFeature:
    """Compute the card's mean amount outside month end, and flag month-end spikes above that baseline.

    The baseline uses the card's full history, or only the rows matching ``known`` if it is given.
    """
    baseline_cents = (
        _non_month_end_cents() if known is None else when(known, _non_month_end_cents())
    )
    total_col = f"_{prefix}_cents"
    count_col = f"_{prefix}_rows"
    return HistoryFeature(
        {
            total_col: TotalAggregate(F.sum(baseline_cents)),
            count_col: TotalAggregate(F.count(baseline_cents)),
        },
        _baseline_and_spike(prefix, col(total_col), col(count_col), rule),
    )


def month_end_spike_point_in_time(rule: Rule = Rule()) -> HistoryFeature:
    """Compute ``month_end_spike`` from the card's preceding rows only, as ``known_baseline`` and ``known_spike``."""
    current_cents = zero_if_null(_non_month_end_cents())
    current_count = 1 - col("is_end_of_month")
    return HistoryFeature(
        {
            "_cents_so_far": running_sum(current_cents),
            "_rows_so_far": running_sum(current_count),
        },
        _baseline_and_spike(
            "known",
            col("_cents_so_far") - current_cents,
            col("_rows_so_far") - current_count,
            rule,
        ),
    )


def spend_stats() -> HistoryFeature:
    """Compute the mean and sample standard deviation of all the card's amounts, or 0 where undefined."""
    return HistoryFeature(
        measures={
            "_spend_rows": TotalAggregate(F.count(AMOUNT)),
            "_spend_cents": TotalAggregate(F.sum(cents(col(AMOUNT)))),
            "_spend_std": TotalAggregate(stddev_samp(AMOUNT)),
        },
        columns={
            "card_mean_spend": ratio_or_zero("_spend_cents", col("_spend_rows") * 100),
            "card_std_spend": finite_or_zero(col("_spend_std")),
        },
    )


def recent_behaviour(rule: Rule = Rule()) -> HistoryFeature:
    """Combine all model features with a bounded lookback window."""
    return combine_features(
        [
            rolling_baselines(rule),
            velocity(rule),
            category_drift(rule),
            purchase_intervals(rule),
        ]
    )


def lifetime_behaviour(rule: Rule = Rule()) -> HistoryFeature:
    """Combine all model features computed over a card's full history."""
    return combine_features([month_end_spike(rule), spend_stats()])


def _non_month_end_cents() -> Column:
    return when(col("is_end_of_month") == 0, cents(col(AMOUNT)))


def _baseline_and_spike(
    prefix: str, total_cents: Column, count: Column, rule: Rule
) -> dict[str, Column]:
    # Compare in whole cents and avoid division, so exactly 1.5 times the baseline is never flagged as a spike.
    exceeds_threshold = (count > 0) & (
        cents(col(AMOUNT)) * count > total_cents * rule.spike_factor
    )
    return {
        f"{prefix}_baseline": try_divide(total_cents, count * 100),
        f"{prefix}_spike": flag((col("is_end_of_month") == 1) & exceeds_threshold),
    }


def with_history_features(
    txns_df: DataFrame,
    features: Iterable[HistoryFeature],
    rule: Rule = Rule(),
    tie_breakers: Sequence[str] = (TXN_ID,),
    row_count: int | None = None,
) -> DataFrame:
    """Add the row features and the given history features.

    Each card's rows are ordered by time, then by ``tie_breakers``. Passing ``row_count`` avoids an extra scan.
    """
    combined = combine_features(features)
    row_features = calendar_columns(rule) | category_columns(rule)
    prepared_df = txns_df.withColumns(
        {name: row_features.pop(name) for name in _MEASURE_INPUT_COLUMNS}
    )
    measures_df = with_window_measures(
        prepared_df,
        CARD,
        (EPOCH_SECONDS, TIME, *tie_breakers),
        combined.measures,
        row_count,
    )
    return combined.derive(measures_df).withColumns(row_features)


def with_features(
    txns_df: DataFrame,
    category_codes: Lookup,
    rule: Rule = Rule(),
    tie_breakers: Sequence[str] = (TXN_ID,),
    row_count: int | None = None,
) -> DataFrame:
    """Return the six transaction columns and all 26 features, followed by any extra columns of ``txns_df``."""
    extra_columns = [
        name
        for name in txns_df.columns
        if name not in (*TRANSACTION_COLUMNS, *FEATURES)
    ]
    features_df = with_history_features(
        txns_df,
        [recent_behaviour(rule), lifetime_behaviour(rule)],
        rule,
        tie_breakers,
        row_count,
    )
    category_distribution = KeyDistribution(txns_df, CATEGORY, spread_by=tie_breakers)
    return encode_categoricals(
        features_df, category_codes, category_distribution
    ).select(*TRANSACTION_COLUMNS, *FEATURES, *extra_columns)


def fit_features(
    txns_df: DataFrame, rule: Rule = Rule(), tie_breakers: Sequence[str] = (TXN_ID,)
) -> tuple[DataFrame, Lookup]:
    """Fit category codes and return the ``with_features`` output and the codes. The fitting scan also counts the rows."""
    category_counts_df = checkpoint(txns_df.groupBy(CATEGORY).count())
    (row_count,) = category_counts_df.agg(zero_if_null(F.sum("count"))).first()
    category_codes = fit_category_codes(category_counts_df)
    return (
        with_features(txns_df, category_codes, rule, tie_breakers, row_count),
        category_codes,
    )


def lifetime_totals(txns_df: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Aggregate the ``lifetime_behaviour`` measures to one row per card, as a snapshot for later transactions."""
    measures = lifetime_behaviour(rule).measures
    return (
        txns_df.withColumns(calendar_columns(rule))
        .groupBy(CARD)
        .agg(*(measure.aggregate.alias(name) for name, measure in measures.items()))
    )


def with_stored_lifetime_features(
    df: DataFrame,
    totals: Lookup,
    card_distribution: KeyDistribution,
    rule: Rule = Rule(),
) -> DataFrame:
    """Add the ``lifetime_behaviour`` features from stored totals. Unseen cards get a null baseline and statistics of 0."""
    return lifetime_behaviour(rule).derive(totals.join(df, census=card_distribution))


def card_spend_stats(txns_df: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Return each card's transaction count, mean amount, standard deviation and month-end baseline."""
    columns = lifetime_behaviour(rule).columns
    return lifetime_totals(txns_df, rule).select(
        CARD,
        col("_spend_rows").alias("n_txns"),
        *(
            columns[name].alias(name)
            for name in ("card_mean_spend", "card_std_spend", "eom_baseline")
        ),
    )
