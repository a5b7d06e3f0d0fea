"""DuckDB SQL equivalents of the queries in ``features``."""

from spendrisk.queries.common_sql import (
    FEATURES,
    LABELS,
    TIME,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
)

_TIMING_FLAGS = "is_weekend, is_night, is_late_night, is_end_of_month"
_ROLLING = "rolling_mean_7, rolling_std_7, rolling_mean_30, rolling_std_30, amt_zscore"
_GENDER_CODE = "(gender = 'M')::INT"

FEATURE_TABLE_BUILD = f"""
    SELECT {TRANSACTION_COLUMNS}, hour, dayofweek, day, month, {_TIMING_FLAGS}, is_impulse_cat, is_essential_cat,
        {_ROLLING}, ts_unix, txn_velocity_6h, impulse_cat_ratio_last10, time_since_last_txn, rapid_repeat,
        eom_baseline, eom_spike, card_mean_spend, card_std_spend, {_GENDER_CODE} AS gender_enc, category_enc
    FROM {FEATURES}"""

FEATURE_MATRIX = f"""
    SELECT txn_id,
        [amt, hour, dayofweek, day, {_TIMING_FLAGS}, is_impulse_cat, is_essential_cat, {_ROLLING},
            txn_velocity_6h, impulse_cat_ratio_last10, time_since_last_txn, rapid_repeat, eom_spike,
            card_mean_spend, card_std_spend, {_GENDER_CODE}, category_enc]::DOUBLE[] AS features,
        impulse_label
    FROM {LABELS}"""

CALENDAR_TRIGGER_FLAGS = f"SELECT txn_id, hour, dayofweek, day, month, ts_unix, {_TIMING_FLAGS} FROM {FEATURES}"

CATEGORY_GENDER_ENCODING = f"""
    SELECT txn_id, category, is_impulse_cat, is_essential_cat, {_GENDER_CODE} AS gender_enc, category_enc
    FROM {FEATURES}"""

ROLLING_SPEND_BASELINES = f"SELECT txn_id, cc_num, {_ROLLING} FROM {FEATURES}"

PURCHASE_VELOCITY = f"SELECT txn_id, cc_num, txn_velocity_6h FROM {FEATURES}"

IMPULSE_CATEGORY_DRIFT = (
    f"SELECT txn_id, cc_num, impulse_cat_ratio_last10 FROM {FEATURES}"
)

RAPID_REPEAT_GAPS = (
    f"SELECT txn_id, cc_num, time_since_last_txn, rapid_repeat FROM {FEATURES}"
)

MONTH_END_SPIKES = (
    f"SELECT txn_id, cc_num, amt, eom_baseline, eom_spike FROM {FEATURES}"
)

CARD_SPEND_STATS = f"""
    SELECT cc_num, count(*) AS n_txns, avg(amt) AS card_mean_spend, coalesce(stddev_samp(amt), 0) AS card_std_spend,
        avg(amt) FILTER (day({TIME}) < 25) AS eom_baseline
    FROM {TRANSACTIONS} GROUP BY cc_num"""
