"""Card profiles and dashboard metrics computed from the archived scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.operators import distributions, portfolio
from spendrisk.operators.profiles import (
    card_profiles,
    risk_summaries,
    summaries_with_top_category,
    with_habit_flags,
)
from spendrisk.operators.tallies import ImpulseAggregates
from spendrisk.plans.dashboard import unpivot_reports, run_dashboard
from spendrisk.plans.scoring import publish_profiles
from spendrisk.runtime import scratch_path
from spendrisk.sources.datasets import (
    POSITION,
    read_archived_scores,
    load_nudge_texts,
    with_position,
)
from spendrisk.sources.results import (
    PROFILES_NAME,
    SCORES_NAME,
    write_profiles,
    write_scores,
)


def card_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each card's risk profile and tier to CSV and read the result back."""
    return publish_profiles(
        _build_archive_profiles(spark, data_dir), scratch_path(spark, "profiles")
    )


def dashboard_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job on CSVs of the archived scores and profiles, and unpivot its reports to one row per cell."""
    profiles_path = scratch_path(spark, PROFILES_NAME)
    scores_path = scratch_path(spark, SCORES_NAME)
    write_profiles(_build_archive_profiles(spark, data_dir), profiles_path)
    write_scores(read_archived_scores(spark, data_dir), scores_path)
    output_dir = scratch_path(spark, "dashboard")
    return unpivot_reports(
        run_dashboard(
            spark,
            profiles_path,
            scores_path,
            output_dir,
            load_nudge_texts(spark, data_dir),
        )
    )


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per risk tier."""
    return portfolio.tier_counts(risk_summaries(read_archived_scores(spark, data_dir)))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio KPIs for the dashboard."""
    scores_df = read_archived_scores(spark, data_dir)
    return portfolio.portfolio_kpis(
        risk_summaries(scores_df), ImpulseAggregates.of(scores_df)
    )


def monthly_impulse_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impulse rate by month."""
    return ImpulseAggregates.of(read_archived_scores(spark, data_dir)).monthly_trend()


def top_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by mean risk score."""
    return portfolio.top_risk_cards(
        summaries_with_top_category(read_archived_scores(spark, data_dir))
    )


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk cards, each with a truncated card number and a short nudge."""
    return portfolio.watchlist(
        risk_summaries(read_archived_scores(spark, data_dir)),
        load_nudge_texts(spark, data_dir),
    )


def monthly_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise month-over-month card transitions between risk tiers."""
    return portfolio.monthly_tier_migration(read_archived_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of risk scores with 50 equal-width bins."""
    return distributions.score_histogram(read_archived_scores(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each integer score threshold."""
    return distributions.threshold_sweep(read_archived_scores(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles for impulse and normal purchases in each category."""
    return distributions.approx_amount_quantiles(read_archived_scores(spark, data_dir))


def _build_archive_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_profiles(
        with_habit_flags(
            with_position(read_archived_scores(spark, data_dir)),
            tie_breakers=[POSITION],
        )
    )
