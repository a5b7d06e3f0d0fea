"""Portfolio-level reports built from card profiles and saved scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    struct,
    try_divide,
    when,
)

from spendrisk.columns import CARD, MEAN_SCORE, TIER, TIME
from spendrisk.config import DEFAULT_NUDGES, TIER_NAMES, Nudge, Tiers
from spendrisk.functions.clock import month_number, format_month
from spendrisk.functions.numeric import to_minor_units
from spendrisk.functions.risk import mask_card
from spendrisk.operators.nudges import short_nudge
from spendrisk.operators.profiles import risk_summaries
from spendrisk.operators.tallies import ImpulseAggregates
from spendrisk.scaling.ranks import top_ranked


def tier_counts(profiles: DataFrame) -> DataFrame:
    """Count the cards in each of the three tiers, including empty tiers."""
    counts = profiles.agg(
        *(count_if(col(TIER) == tier).alias(tier) for tier in TIER_NAMES)
    )
    return counts.unpivot([], list(TIER_NAMES), TIER, "n_cards")


def portfolio_kpis(profiles: DataFrame, aggregates: ImpulseAggregates) -> DataFrame:
    """Return the portfolio KPIs as a single row.

    ``avg_impulse_rate`` weights every card equally; it is not the share of all purchases.
    """
    purchase_kpis = struct(
        col("txn_count").alias("total_txns"),
        col("impulse_count").alias("impulse_txns"),
        "total_spend",
        "impulse_spend",
        try_divide(col("impulse_spend") * 100, "total_spend").alias(
            "impulse_spend_pct"
        ),
    )
    card_kpis = profiles.agg(
        (avg(to_minor_units(col("impulse_ratio"), 1000)) / 10).alias(
            "avg_impulse_rate"
        ),
        *(
            count_if(col(TIER) == tier).alias(f"{tier.lower()}_cards")
            for tier in TIER_NAMES
        ),
    )
    kpis = card_kpis.withColumn(
        "purchases", aggregates.totals().select(purchase_kpis).scalar()
    )
    return kpis.select("purchases.*", *card_kpis.columns)


def top_risk_cards(profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cards by mean score, breaking ties by ascending card number."""
    selected = profiles.select(
        CARD,
        MEAN_SCORE,
        TIER,
        "impulse_ratio",
        "total_spend",
        "impulse_spend",
        "top_category",
    )
    return _rank_cards_by_risk(selected, k)


def watchlist(
    profiles: DataFrame,
    nudges: Mapping[str, Nudge] = DEFAULT_NUDGES,
    k: int = 5,
    visible_digits: int = 14,
) -> DataFrame:
    """Return the ``k`` riskiest cards, each with a masked card number and a one-line nudge."""
    return _rank_cards_by_risk(
        profiles.select(CARD, MEAN_SCORE, TIER, "impulse_ratio", "total_spend"), k
    ).select(
        "risk_rank",
        mask_card(col(CARD), visible_digits).alias("masked_card"),
        TIER,
        MEAN_SCORE,
        (col("impulse_ratio") * 100).alias("impulse_pct"),
        "total_spend",
        short_nudge(col(TIER), nudges).alias("nudge"),
    )


def _rank_cards_by_risk(profiles: DataFrame, k: int) -> DataFrame:
    return top_ranked(profiles, [-col(MEAN_SCORE), col(CARD)], k, "risk_rank")


def monthly_tier_migration(scores: DataFrame, tiers: Tiers = Tiers()) -> DataFrame:
    """Count cards per monthly tier transition. ``from_tier`` is NONE for cards inactive in the previous month."""
    monthly = risk_summaries(
        scores, tiers, also_by=[month_number(col(TIME)).alias("month")]
    )
    card_window = Window.partitionBy(CARD).orderBy("month")
    was_active = lag("month").over(card_window) == col("month") - 1
    return (
        monthly.withColumn(
            "from_tier", when(was_active, lag(TIER).over(card_window)).otherwise("NONE")
        )
        .groupBy("month", "from_tier", col(TIER).alias("to_tier"))
        .agg(count("*").alias("n_cards"))
        .withColumn("month", format_month(col("month")))
    )
