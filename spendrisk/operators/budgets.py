"""Budget metrics for spending advice: each card's monthly spend compared with its historical average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, when

from spendrisk.columns import AMOUNT, CARD, TIME
from spendrisk.config import Rule
from spendrisk.functions.clock import month_number, format_month
from spendrisk.functions.numeric import money_sum
from spendrisk.operators.features import category_columns

_HALF_A_CENT = 0.005


def monthly_discretionary_review(txns_df: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Sum discretionary and essential spend per card and active month, with the prior months' discretionary mean."""
    category_flags = category_columns(rule)
    discretionary = col("discretionary_spend")
    essential = col("essential_spend")
    prior_months_window = (
        Window.partitionBy(CARD)
        .orderBy("_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        txns_df.groupBy(CARD, month_number(col(TIME)).alias("_month"))
        .agg(
            money_sum(col(AMOUNT), where=category_flags["is_impulse_cat"] == 1).alias(
                "discretionary_spend"
            ),
            money_sum(col(AMOUNT), where=category_flags["is_essential_cat"] == 1).alias(
                "essential_spend"
            ),
        )
        .select(
            CARD,
            format_month(col("_month")).alias("month"),
            discretionary,
            essential,
            when(discretionary >= _HALF_A_CENT, essential / discretionary).alias(
                "essential_ratio"
            ),
            avg(discretionary).over(prior_months_window).alias("usual_discretionary"),
        )
    )
