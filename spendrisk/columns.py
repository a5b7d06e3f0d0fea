"""Column names and column lists shared across stages."""

TXN_ID = "txn_id"
TIME = "trans_date_trans_time"
CARD = "cc_num"
CATEGORY = "category"
AMOUNT = "amt"
GENDER = "gender"

EPOCH_SECONDS = "ts_unix"
VELOCITY = "txn_velocity_6h"
RAW_SCORE = "impulse_raw_score"
LABEL = "impulse_label"
PROBABILITY = "probability"
SCORE = "impulse_risk_score"
MEAN_SCORE = "mean_risk_score"
TIER = "risk_tier"

TRANSACTION_COLUMNS = (TXN_ID, TIME, CARD, CATEGORY, AMOUNT, GENDER)

# Behavioural columns of the feature table, in schema order.
FEATURES = (
    "hour",
    "dayofweek",
    "day",
    "month",
    "is_weekend",
    "is_night",
    "is_late_night",
    "is_end_of_month",
    "is_impulse_cat",
    "is_essential_cat",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_30",
    "rolling_std_30",
    "amt_zscore",
    "ts_unix",
    "txn_velocity_6h",
    "impulse_cat_ratio_last10",
    "time_since_last_txn",
    "rapid_repeat",
    "eom_baseline",
    "eom_spike",
    "card_mean_spend",
    "card_std_spend",
    "gender_enc",
    "category_enc",
)

# Model inputs in feature vector order: the amount, then all features except three helper columns.
MODEL_INPUTS = (
    AMOUNT,
    *(name for name in FEATURES if name not in ("month", "ts_unix", "eom_baseline")),
)

# The six impulse rule criteria, mapping each 0/1 flag column to its name in reports.
CRITERIA = {
    "is_impulse_cat": "category",
    "high_zscore": "amount",
    "night_or_weekend": "timing",
    "high_velocity": "velocity",
    "rapid_repeat": "repeat",
    "eom_spike": "month_end",
}
