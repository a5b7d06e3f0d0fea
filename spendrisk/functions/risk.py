"""Column expressions for predicted labels, risk scores, risk tiers and card number display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from spendrisk.config import Tiers
from spendrisk.functions.numeric import flag, round_half_even


def predicted_label(probability: Column) -> Column:
    return flag(probability > 0.5)


def risk_score(probability: Column) -> Column:
    """Convert a probability to a score from 0 to 100, rounded to one decimal place."""
    return round_half_even(probability * 100, 1)


def risk_tier(mean: Column, tiers: Tiers = Tiers()) -> Column:
    return (
        when(mean >= tiers.high, "HIGH")
        .when(mean >= tiers.medium, "MEDIUM")
        .otherwise("LOW")
    )


def mask_card(card: Column, keep: int = 14) -> Column:
    """Return the first ``keep`` digits and an ellipsis. The default truncates the number but does not anonymize it."""
    return concat(substring(card.cast("string"), 1, keep), lit("..."))
