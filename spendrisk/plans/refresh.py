"""Recurring jobs: refresh the scores after a feed, and retrain the model and promote it if it performs better."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, to_date

from spendrisk.columns import (
    CARD,
    CATEGORY,
    LABEL,
    PROBABILITY,
    TIME,
    TRANSACTION_COLUMNS,
    TXN_ID,
)
from spendrisk.config import Forest, Settings
from spendrisk.ml.evaluation import roc_area
from spendrisk.operators.cleaning import clean_transactions
from spendrisk.operators.encoding import CATEGORY_CODE, encode_categoricals
from spendrisk.operators.features import with_features
from spendrisk.operators.labels import with_label
from spendrisk.plans.dashboard import run_current_dashboard
from spendrisk.plans.feed import merge_feed, merged_transactions
from spendrisk.plans.scoring import publish_results
from spendrisk.plans.training import Scorer, Training, train
from spendrisk.runtime import create_literal_df, stage
from spendrisk.scaling.joins import KeyDistribution
from spendrisk.sources.folders import VersionStore
from spendrisk.sources.table import Table

log = logging.getLogger(__name__)


def refresh_scores(
    transactions: Table,
    feed: DataFrame,
    model_dir: str,
    out_dir: str,
    settings: Settings = Settings(),
) -> dict[str, DataFrame]:
    """Merge the feed, score every row with the saved model, and return the new dashboard tables.

    Results are published to ``out_dir/scoring`` and ``out_dir/dashboard``, as in a full run. Scores and
    profiles are published atomically. Replaying a feed, after a failure or by accident, is safe.
    """
    spark = feed.sparkSession
    scorer = Scorer.load(spark, model_dir)
    merged = stage(
        clean_transactions(merge_feed(transactions, feed)).select(*TRANSACTION_COLUMNS),
        "merged",
    )
    labelled = with_label(
        with_features(merged, scorer.category_codes, scorer.rule), scorer.rule
    )
    publish_results(scorer.forest.score(labelled), f"{out_dir}/scoring", settings.tiers)
    return run_current_dashboard(
        spark, f"{out_dir}/scoring", f"{out_dir}/dashboard", settings.nudges
    )


def refit_model(
    transactions: DataFrame,
    feed: DataFrame,
    model_dir: str,
    forest_config: Forest = Forest(),
    holdout_days: int = 7,
) -> DataFrame:
    """Train a challenger and promote it if its ROC AUC on the last ``holdout_days`` days beats the saved model's.

    The saved model was trained on ``transactions``. The challenger is trained on those plus the feed, up
    to the holdout period, and both are evaluated on holdout rows that neither has seen. Each refit saves
    its model, predictions and promotion decision under ``model_dir/refits``. Returns the holdout predictions.
    """
    spark = feed.sparkSession
    champion = Scorer.load(spark, model_dir)
    merged = stage(merged_transactions(transactions, feed), "merged")
    (cutoff,) = merged.agg(date_sub(to_date(F.max(TIME)), holdout_days - 1)).first()
    in_holdout = to_date(TIME) >= lit(cutoff)
    challenger = train(
        merged.filter(~in_holdout), Settings(champion.rule, forest_config)
    )

    labelled = with_label(
        with_features(merged, champion.category_codes, champion.rule), champion.rule
    )
    holdout = stage(
        labelled.filter(in_holdout).join(transactions.select(TXN_ID), TXN_ID, "anti"),
        "unseen",
    )
    with VersionStore(spark, f"{model_dir}/refits").publish() as version:
        challenger.save(f"{version.path}/model")
        _score_with_both_models(holdout, champion, challenger).write.parquet(
            f"{version.path}/trial"
        )
        predictions = spark.read.parquet(f"{version.path}/trial")
        old_auc, new_auc = (
            _roc_area(predictions, f"{prefix}_probability") for prefix in ("old", "new")
        )
        promoted = old_auc is not None and new_auc > old_auc
        decision = {
            "cutoff": str(cutoff),
            "old_roc_area": old_auc,
            "new_roc_area": new_auc,
            "promoted": promoted,
        }
        schema = (
            "cutoff date, old_roc_area double, new_roc_area double, promoted boolean"
        )
        create_literal_df(spark, [decision], schema).write.parquet(
            f"{version.path}/decision"
        )
    log.info("Refit: %s", decision)
    if promoted:
        challenger.save(model_dir)
    return predictions.withColumn("promoted", lit(promoted))


def _score_with_both_models(
    df: DataFrame, champion: Scorer, challenger: Training
) -> DataFrame:
    """Score ``df`` with both models. It must use the champion's category codes and is re-encoded for the challenger."""
    champion_predictions = champion.forest.predict(df).withColumnRenamed(
        PROBABILITY, "old_probability"
    )
    reencoded = encode_categoricals(
        champion_predictions.drop(CATEGORY_CODE),
        challenger.category_codes,
        KeyDistribution(df, CATEGORY),
    )
    predictions = challenger.forest.predict(reencoded).withColumnRenamed(
        PROBABILITY, "new_probability"
    )
    return predictions.select(TXN_ID, CARD, LABEL, "old_probability", "new_probability")


def _roc_area(predictions: DataFrame, probability_col: str) -> float | None:
    return (
        roc_area(predictions.select(LABEL, col(probability_col).alias(PROBABILITY)))
        .first()
        .roc_area
    )
