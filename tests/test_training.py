import logging
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spendrisk.columns import MODEL_INPUTS
from spendrisk.config import Forest, Settings
from spendrisk.ml import validation
from spendrisk.plans.feed import score_feed
from spendrisk.plans.training import Scorer, train, validate_on_unseen_cards
from spendrisk.sources.datasets import read_table, transactions
from tests.support import assert_same_rows, reference_roc_auc

THREE_CORE_SCORING_SCRIPT = """
import sys
from spendrisk.plans.training import train
from spendrisk.runtime import session_builder
from spendrisk.sources.datasets import transactions

spark = session_builder().master("local[3]").config("spark.sql.shuffle.partitions", 5).getOrCreate()
training = train(transactions(spark, sys.argv[1]))
training.forest.predict(training.rows).select("txn_id", "probability").write.parquet(sys.argv[2])
"""


@pytest.fixture(scope="module")
def training(spark, medium_dir):
    """Train the full-size random forest on the sample transactions."""
    return train(transactions(spark, medium_dir))


@pytest.fixture(scope="module")
def scorer(spark, training, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    training.save(model_dir)
    return Scorer.load(spark, model_dir)


def test_forest_uses_configured_features_and_hyperparameters(training):
    forest = training.forest.trees
    assert training.forest.inputs == MODEL_INPUTS
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (150, 12, 20)


def test_evaluation_metrics_match_holdout_predictions(training, caplog):
    holdout = training.holdout.collect()
    confusion_matrix = Counter(
        (row.impulse_label, int(row.probability > 0.5)) for row in holdout
    )
    tp, fp, fn, tn = (
        confusion_matrix[cell] for cell in ((1, 1), (0, 1), (1, 0), (0, 0))
    )
    roc_auc = reference_roc_auc(
        [row.impulse_label for row in holdout], [row.probability for row in holdout]
    )
    row_counts = (training.rows.count() - len(holdout), len(holdout), tp + fn)
    metrics = (
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
        (tp + tn) / len(holdout),
        roc_auc,
    )

    with caplog.at_level(logging.INFO, "spendrisk"):
        assert_same_rows(training.evaluate(), [(*row_counts, tp, fp, fn, tn, *metrics)])
    assert all(row.prediction == (row.probability > 0.5) for row in holdout)
    assert roc_auc >= 0.97
    assert "Normal" in caplog.text and "Impulse" in caplog.text


def test_labelling_rule_features_rank_high_in_importance(spark, training):
    ranked = (
        training.forest.top_importances(spark, k=24)
        .orderBy("importance_rank")
        .collect()
    )
    importances = [row.importance for row in ranked]
    assert sum(importances) == pytest.approx(1)
    assert importances == sorted(importances, reverse=True)
    assert {"txn_velocity_6h", "amt_zscore", "is_impulse_cat", "rapid_repeat"} <= {
        row.feature for row in ranked[:15]
    }


def test_save_load_round_trip_preserves_scores(training, scorer):
    fitted_scores, loaded_scores = (
        sorted(
            forest.score(training.rows)
            .select("txn_id", "probability", "impulse_risk_score")
            .collect()
        )
        for forest in (training.forest, scorer.forest)
    )
    assert loaded_scores == fitted_scores
    assert all(
        score == round(probability * 100 * 10) / 10
        for _, probability, score in fitted_scores
    )
    assert scorer.forest.inputs == MODEL_INPUTS


def test_saved_model_meets_auc_threshold_on_feed(spark, medium_dir, scorer):
    history_df = read_table(spark, medium_dir, "card_txns")
    feed_df = read_table(spark, medium_dir, "txn_feed")
    scored_rows = (
        score_feed(history_df, feed_df, scorer)
        .select("impulse_label", "impulse_risk_score")
        .collect()
    )
    assert reference_roc_auc(*zip(*scored_rows)) >= 0.97


def test_max_training_rows_does_not_limit_evaluation_or_scoring(
    spark, medium_dir, training
):
    capped_run = train(
        transactions(spark, medium_dir),
        Settings(forest=Forest(max_training_rows=2_500)),
    )
    class_totals_df = capped_run.forest.trees.summary.predictions.groupBy(
        "impulse_label"
    ).agg(count("*"), F.sum("_weight"))
    num_impulse = round(2_500 * training.sizes.train[1] / sum(training.sizes.train))
    assert_same_rows(
        class_totals_df,
        [(0.0, 2_500 - num_impulse, 1_250.0), (1.0, num_impulse, 1_250.0)],
    )

    summary = capped_run.evaluate().first()
    assert (summary.n_train, summary.n_test) == (
        sum(training.sizes.train),
        sum(training.sizes.test),
    )
    assert summary.tp + summary.fp + summary.fn + summary.tn == summary.n_test
    assert summary.roc_area >= 0.97
    assert (
        capped_run.forest.score(capped_run.rows)
        .filter("impulse_risk_score >= 0")
        .count()
        == training.rows.count()
    )


def test_training_is_deterministic_across_core_counts(
    spark, medium_dir, training, tmp_path
):
    command = [
        sys.executable,
        "-c",
        THREE_CORE_SCORING_SCRIPT,
        medium_dir,
        str(tmp_path / "scores"),
    ]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=600)
    expected = sorted(
        training.forest.predict(training.rows).select("txn_id", "probability").collect()
    )
    assert len(expected) >= 10_000
    assert sorted(spark.read.parquet(str(tmp_path / "scores")).collect()) == expected


def test_cross_validation_has_no_card_leakage(spark, medium_dir, monkeypatch, caplog):
    train_card_sets = []
    original_fit = validation.fit_forest

    def fit_spy(df, *args, **kwargs):
        train_card_sets.append(
            {row.cc_num for row in df.select("cc_num").distinct().collect()}
        )
        return original_fit(df, *args, **kwargs)

    monkeypatch.setattr(validation, "fit_forest", fit_spy)
    txns_df = transactions(spark, medium_dir)
    with caplog.at_level(logging.INFO, "spendrisk"):
        predictions = validate_on_unseen_cards(txns_df).collect()

    assert (
        len({row.txn_id for row in predictions}) == len(predictions) == txns_df.count()
    )
    assert all(
        {row.cc_num for row in predictions if row.fold != fold} in train_card_sets
        for fold in range(3)
    )
    assert len({(row.cc_num, row.fold) for row in predictions}) == len(
        {row.cc_num for row in predictions}
    )
    assert (
        reference_roc_auc(
            [row.impulse_label for row in predictions],
            [row.probability for row in predictions],
        )
        >= 0.97
    )
    assert "roc_area  impulse_f1" in caplog.text
