"""Run a streaming job over a stored table until all available input is processed, and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.columns import CARD, TRANSACTION_COLUMNS
from spendrisk.operators.features import lifetime_totals
from spendrisk.plans.training import train
from spendrisk.runtime import scratch_path, stage
from spendrisk.scaling.joins import Lookup
from spendrisk.sources.datasets import (
    load_nudge_texts,
    restore_export_files,
    stream_table,
    transactions,
)
from spendrisk.sources.export import stream_lines
from spendrisk.streaming.activity import start_hourly_spend, start_rapid_repeat_runs
from spendrisk.streaming.exports import start_export_ingest
from spendrisk.streaming.jobs import StreamingJob
from spendrisk.streaming.scores import start_card_tiers, start_dashboard_trend
from spendrisk.streaming.transactions import (
    start_labelling,
    start_scoring,
    start_velocity_alerts,
)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and return the accepted records."""
    lines_df = stream_lines(spark, restore_export_files(spark, data_dir))
    return (
        start_export_ingest(lines_df, _create_job(spark))
        .when_finished()
        .select(*TRANSACTION_COLUMNS)
    )


def stream_hourly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's transaction count and total spend per hour and category."""
    return start_hourly_spend(
        _read_feed_stream(spark, data_dir), _create_job(spark)
    ).when_finished()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed transactions that bring a card's trailing six-hour transaction count to three or more."""
    return start_velocity_alerts(
        _read_feed_stream(spark, data_dir), _create_job(spark)
    ).when_finished()


def stream_rapid_repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of consecutive feed transactions less than five minutes apart."""
    return start_rapid_repeat_runs(
        _read_feed_stream(spark, data_dir), _create_job(spark)
    ).when_finished()


def stream_impulse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the feed using static month-end baselines computed from the stored transactions."""
    card_totals = Lookup(
        stage(lifetime_totals(transactions(spark, data_dir)), "card-totals"), CARD
    )
    return start_labelling(
        _read_feed_stream(spark, data_dir), _create_job(spark), card_totals
    ).when_finished()


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with a random forest trained on the stored transactions."""
    model_dir = scratch_path(spark, "model")
    train(transactions(spark, data_dir)).save(model_dir)
    return start_scoring(
        _read_feed_stream(spark, data_dir), _create_job(spark), model_dir
    ).when_finished()


def stream_card_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived scores and return each card's running profile, risk tier and nudge."""
    scores_df = stream_table(spark, data_dir, "score_archive")
    return start_card_tiers(
        scores_df, _create_job(spark), load_nudge_texts(spark, data_dir)
    ).when_finished()


def stream_dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived scores and return impulse rates per month and category."""
    return start_dashboard_trend(
        stream_table(spark, data_dir, "score_archive"), _create_job(spark)
    ).when_finished()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "txn_feed")


def _create_job(spark: SparkSession) -> StreamingJob:
    return StreamingJob(scratch_path(spark, "stream"))
