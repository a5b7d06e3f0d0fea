"""Dashboard metrics computed from a stream of scored transactions.

These are plain streaming aggregations, with one row of state per card or per month and category.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendrisk.columns import CARD, CATEGORY, MEAN_SCORE, TIER
from spendrisk.config import DEFAULT_NUDGES, Nudge, Tiers
from spendrisk.operators.nudges import short_nudge
from spendrisk.operators.profiles import risk_summaries
from spendrisk.operators.tallies import ImpulseAggregates
from spendrisk.streaming.jobs import StreamingJob, LiveTable


def start_card_tiers(
    scores_df: DataFrame,
    job: StreamingJob,
    nudges: Mapping[str, Nudge] = DEFAULT_NUDGES,
    tiers: Tiers = Tiers(),
) -> LiveTable:
    """Maintain each card's running counts, spend, scores, risk tier and nudge message."""
    card_tiers_df = risk_summaries(scores_df, tiers).select(
        CARD,
        "total_txn_count",
        "total_spend",
        "impulse_txn_count",
        "impulse_spend",
        MEAN_SCORE,
        "max_risk_score",
        TIER,
        short_nudge(col(TIER), nudges).alias("nudge"),
    )
    return job.keep_current(card_tiers_df, "card_tiers", [CARD])


def start_dashboard_trend(scores_df: DataFrame, job: StreamingJob) -> LiveTable:
    """Maintain impulse counts, spend and rate per month and category."""
    return job.keep_current(
        ImpulseAggregates.of(scores_df).monthly_category_trend(),
        "trend",
        ["month", CATEGORY],
    )
