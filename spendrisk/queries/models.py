"""Random forest training and scoring queries on the stored transactions or the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendrisk.columns import CARD, LABEL, MEAN_SCORE, SCORE, TIER, TXN_ID
from spendrisk.config import Settings
from spendrisk.ml.drift import compute_feature_drift
from spendrisk.ml.explanations import explain_scores
from spendrisk.ml.fairness import fairness_audit
from spendrisk.ml.forecast import backtest_last_week
from spendrisk.ml.split import SplitSizes, class_weight_table, with_test_flag
from spendrisk.operators.encoding import CATEGORY_CODE
from spendrisk.operators.features import fit_features
from spendrisk.operators.labels import label_transactions
from spendrisk.plans.dashboard import run_export_to_dashboard
from spendrisk.plans.feed import feed_features, score_feed
from spendrisk.plans.refresh import refit_model, refresh_scores
from spendrisk.plans.scoring import (
    ScoringOutput,
    publish_results,
    publish_scores,
    run_scoring,
)
from spendrisk.plans.training import Scorer, train, validate_on_unseen_cards
from spendrisk.runtime import run_concurrently, scratch_path, stage
from spendrisk.sources.datasets import (
    load_nudge_texts,
    read_table,
    restore_export_files,
    transactions,
)
from spendrisk.sources.results import read_profiles
from spendrisk.sources.table import Table


def impulse_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end scoring job on the CSV export and return the card profiles it wrote."""
    settings = Settings(nudges=load_nudge_texts(spark, data_dir))
    output = run_scoring(
        spark,
        restore_export_files(spark, data_dir),
        scratch_path(spark, "scoring"),
        settings,
    )
    return read_profiles(spark, output.profiles_path)


def export_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV export, run the dashboard job on the output files and return its KPIs."""
    settings = Settings(nudges=load_nudge_texts(spark, data_dir))
    reports = run_export_to_dashboard(
        spark,
        restore_export_files(spark, data_dir),
        scratch_path(spark, "run"),
        settings,
    )
    return reports["kpi"].withColumn(
        "n_cards", col("high_cards") + col("medium_cards") + col("low_cards")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exactly 20% of the transactions as the test set, stratified by label."""
    labels_df = stage(
        label_transactions(transactions(spark, data_dir)).select(TXN_ID, LABEL),
        "labels",
    )
    return with_test_flag(labels_df, SplitSizes.of(labels_df))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and balanced class weight for each label."""
    return class_weight_table(label_transactions(transactions(spark, data_dir)))


def forest_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the transactions and return evaluation metrics for the holdout set."""
    return train(transactions(spark, data_dir)).evaluate()


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability and class for each holdout transaction."""
    return train(transactions(spark, data_dir)).holdout


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained random forest's top 15 features by importance."""
    return train(transactions(spark, data_dir)).forest.top_importances(spark)


def transaction_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's risk score (0-100) and write the scores to CSV."""
    return publish_scores(transactions(spark, data_dir), scratch_path(spark, "scores"))


def saved_model_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored transactions, save the model, then reload it to score the feed."""
    model_dir = scratch_path(spark, "model")
    train(transactions(spark, data_dir)).save(model_dir)
    stored_df = read_table(spark, data_dir, "card_txns")
    feed_df = read_table(spark, data_dir, "txn_feed")
    return score_feed(stored_df, feed_df, Scorer.load(spark, model_dir)).select(
        TXN_ID, CARD, CATEGORY_CODE, LABEL, SCORE
    )


def unseen_card_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's impulse probability using a model trained without its card."""
    return validate_on_unseen_cards(transactions(spark, data_dir))


def next_week_impulse_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last week of data, returning each card's impulse purchase probability and actual outcome."""
    return backtest_last_week(transactions(spark, data_dir))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each transaction's score into contributions from the 24 model features."""
    training = train(transactions(spark, data_dir))
    return explain_scores(training.forest, training.rows, keep=[TXN_ID, CARD, LABEL])


def score_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model error rates by gender and by age, and score sensitivity to changing only gender."""
    training = train(transactions(spark, data_dir), keep=["dob"])
    return fairness_audit(training.forest, training.rows)


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's distribution drift between the stored transactions and the feed."""
    reference_df, category_codes = fit_features(transactions(spark, data_dir))
    stored_df = read_table(spark, data_dir, "card_txns")
    feed_df = read_table(spark, data_dir, "txn_feed")
    return compute_feature_drift(
        reference_df, feed_features(stored_df, feed_df, category_codes)
    )


def feed_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, publish and refresh from the feed. Return the updated profiles with their previous scores and tiers."""
    output_dir = scratch_path(spark, "refresh")
    txn_table = Table(spark, f"{output_dir}/transactions", [TXN_ID])
    training = train(transactions(spark, data_dir))
    training.save(f"{output_dir}/model")
    write_tasks = [
        lambda: publish_results(
            training.forest.score(training.rows), f"{output_dir}/scoring"
        ),
        lambda: txn_table.replace(read_table(spark, data_dir, "card_txns")),
    ]
    initial_output, _ = run_concurrently(spark, lambda task: task(), write_tasks)

    settings = Settings(nudges=load_nudge_texts(spark, data_dir))
    refresh_scores(
        txn_table,
        read_table(spark, data_dir, "txn_feed"),
        f"{output_dir}/model",
        output_dir,
        settings,
    )
    profiles_df = read_profiles(
        spark, ScoringOutput.current(spark, f"{output_dir}/scoring").profiles_path
    )
    previous_profiles_df = read_profiles(spark, initial_output.profiles_path).select(
        CARD,
        col(MEAN_SCORE).alias("previous_mean_score"),
        col(TIER).alias("previous_tier"),
    )
    return profiles_df.join(previous_profiles_df, CARD, "left")


def model_refit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored transactions, retrain with the feed and compare both models on the last week of data."""
    model_dir = scratch_path(spark, "model")
    train(transactions(spark, data_dir)).save(model_dir)
    return refit_model(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "txn_feed"),
        model_dir,
    )
