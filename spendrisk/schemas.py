"""Output schemas of a scoring run: transaction scores and card risk profiles."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from spendrisk.columns import (
    AMOUNT,
    CARD,
    CATEGORY,
    LABEL,
    MEAN_SCORE,
    SCORE,
    TIER,
    TIME,
)

SCORES_SCHEMA = (
    StructType()
    .add(CARD, LongType())
    .add(TIME, TimestampNTZType())
    .add(AMOUNT, DoubleType())
    .add(CATEGORY, StringType())
    .add(SCORE, DoubleType())
    .add(LABEL, IntegerType())
)

PROFILES_SCHEMA = (
    StructType()
    .add(CARD, LongType())
    .add(MEAN_SCORE, DoubleType())
    .add("max_risk_score", DoubleType())
    .add("impulse_txn_count", LongType())
    .add("total_txn_count", LongType())
    .add("total_spend", DoubleType())
    .add("impulse_spend", DoubleType())
    .add("top_category", StringType())
    .add("night_txn_pct", DoubleType())
    .add("weekend_txn_pct", DoubleType())
    .add("eom_spike_count", LongType())
    .add("rapid_repeat_count", LongType())
    .add("impulse_ratio", DoubleType())
    .add("impulse_spend_ratio", DoubleType())
    .add(TIER, StringType())
)
