"""Build the feature table, train the model, and save the artifacts needed for scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendrisk.columns import (
    CARD,
    CATEGORY,
    LABEL,
    PROBABILITY,
    TRANSACTION_COLUMNS,
    TXN_ID,
)
from spendrisk.config import Rule, Settings
from spendrisk.ml.evaluation import class_metrics, classification_summary
from spendrisk.ml.forest import ImpulseForest, fit_forest
from spendrisk.ml.split import IS_TEST, SplitSizes, with_test_flag
from spendrisk.ml.validation import out_of_fold_predictions
from spendrisk.operators.cleaning import clean_transactions
from spendrisk.operators.features import fit_features, lifetime_totals
from spendrisk.operators.labels import with_label
from spendrisk.plans.reporting import log_table
from spendrisk.runtime import checkpoint, create_literal_df, stage
from spendrisk.scaling.joins import Lookup
from spendrisk.sources.folders import VersionStore
from spendrisk.sources.table import Table

log = logging.getLogger(__name__)


def build_feature_table(raw: DataFrame, table: Table, rule: Rule = Rule()) -> None:
    """Validate and clean raw transactions, add features, and overwrite ``table``, keeping any extra columns."""
    features, _ = fit_features(clean_transactions(raw), rule)
    table.replace(features)


@dataclass(frozen=True)
class Scorer:
    """A fitted forest and its training artifacts: the rule, category codes and per-card lifetime totals."""

    forest: ImpulseForest
    category_codes: Lookup
    card_totals: Lookup
    rule: Rule

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorer:
        """Load the latest model saved in ``model_dir``."""
        path = VersionStore(spark, model_dir).current().path
        return cls(
            ImpulseForest.load(f"{path}/forest"),
            Lookup(spark.read.parquet(f"{path}/category_codes"), CATEGORY),
            Lookup(spark.read.parquet(f"{path}/card_totals"), CARD),
            Rule.from_json(spark.read.text(f"{path}/rule").first().value),
        )


@dataclass(frozen=True)
class Training:
    """The result of a training run. ``rows`` holds every transaction with features, label and ``is_test``."""

    forest: ImpulseForest
    category_codes: Lookup
    rows: DataFrame
    sizes: SplitSizes
    rule: Rule

    @cached_property
    def holdout(self) -> DataFrame:
        """Labels, probabilities and predictions for the holdout set."""
        predictions = self.forest.predict(self.rows.filter(IS_TEST))
        return checkpoint(predictions.select(TXN_ID, LABEL, PROBABILITY, "prediction"))

    def evaluate(self) -> DataFrame:
        """Log per-class holdout metrics, and return the split sizes and summary metrics as a single row."""
        log_table(log, "Hold-out quality", class_metrics(self.holdout))
        sizes = {
            "n_train": sum(self.sizes.train),
            "n_test": sum(self.sizes.test),
            "n_test_impulse": self.sizes.test[1],
        }
        metrics = classification_summary(self.holdout).drop("n_impulse", "n_normal")
        return metrics.select(
            *(lit(size).cast("long").alias(name) for name, size in sizes.items()), "*"
        )

    def save(self, model_dir: str) -> None:
        """Publish the model artifacts read by ``Scorer.load``."""
        spark = self.rows.sparkSession
        with VersionStore(spark, model_dir).publish() as version:
            create_literal_df(
                spark, [{"value": self.rule.to_json()}], "value string"
            ).write.text(f"{version.path}/rule")
            self.forest.save(f"{version.path}/forest")
            self.category_codes.table.write.parquet(f"{version.path}/category_codes")
            lifetime_totals(self.rows, self.rule).write.parquet(
                f"{version.path}/card_totals"
            )


def train(
    txns: DataFrame,
    settings: Settings = Settings(),
    tie_breakers: Sequence[str] = (TXN_ID,),
    keep: Sequence[str] = (),
) -> Training:
    """Derive features and labels from cleaned transactions, split into train and test sets, and fit the forest.

    The last column in ``tie_breakers`` must be a unique bigint. Columns in ``keep`` are passed
    through to the result's ``rows`` but are not used as features.
    """
    row_id_col = tie_breakers[-1]
    labelled, category_codes = _build_labelled_features(
        txns, settings.rule, tie_breakers, keep
    )
    sizes = SplitSizes.of(labelled, settings.forest.test_fraction)
    dataset = with_test_flag(labelled, sizes, settings.forest.seed, row_id_col)
    forest = fit_forest(
        dataset.filter(~col(IS_TEST)), sizes.train, settings.forest, row_id_col
    )
    return Training(forest, category_codes, dataset, sizes, settings.rule)


def validate_on_unseen_cards(
    txns: DataFrame, settings: Settings = Settings(), num_folds: int = 3
) -> DataFrame:
    """Cross-validate with folds grouped by card, log ROC AUC and F1 per fold, and return out-of-fold probabilities."""
    labelled, _ = _build_labelled_features(txns, settings.rule, (TXN_ID,))
    predictions = checkpoint(
        out_of_fold_predictions(labelled, settings.forest, num_folds)
    )
    fold_metrics = classification_summary(predictions, by="fold").select(
        "fold", "roc_area", "impulse_f1"
    )
    log_table(log, "Quality on unseen cards", fold_metrics.orderBy("fold"))
    return predictions


def _build_labelled_features(
    txns: DataFrame, rule: Rule, tie_breakers: Sequence[str], keep: Sequence[str] = ()
) -> tuple[DataFrame, Lookup]:
    selected = txns.select(*dict.fromkeys((*TRANSACTION_COLUMNS, *tie_breakers, *keep)))
    features, category_codes = fit_features(selected, rule, tie_breakers)
    return stage(with_label(features, rule), "features"), category_codes
