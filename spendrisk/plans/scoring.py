"""The scoring job: produce scores, card profiles, chart tables and a saved model from a raw export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spendrisk.columns import CARD, TXN_ID
from spendrisk.config import Settings, Tiers
from spendrisk.functions.risk import mask_card
from spendrisk.ml.evaluation import class_metrics, roc_points
from spendrisk.operators.cleaning import limit_by_id
from spendrisk.operators.distributions import score_histogram
from spendrisk.operators.nudges import sample_nudge_card
from spendrisk.operators.patterns import day_of_month_surge, hourly_spend
from spendrisk.operators.portfolio import tier_counts, top_risk_cards
from spendrisk.operators.profiles import HABIT_FLAGS, card_profiles
from spendrisk.operators.tallies import ImpulseAggregates
from spendrisk.plans.ingest import RECORD_ID, ingest_export
from spendrisk.plans.reporting import log_table, write_reports
from spendrisk.plans.training import Training, train
from spendrisk.runtime import get_checkpoint_dir, stage
from spendrisk.schemas import SCORES_SCHEMA
from spendrisk.sources.export import ExportLayout
from spendrisk.sources.folders import Version, VersionStore
from spendrisk.sources.results import (
    PROFILES_NAME,
    SCORES_NAME,
    read_profiles,
    write_profiles,
    write_scores,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """A CSV export and its load options. ``max_rows`` keeps only the first accepted records, for test runs."""

    path: str
    layout: ExportLayout = ExportLayout()
    strict: bool = False
    max_rows: int | None = None


@dataclass(frozen=True)
class ScoringOutput:
    """Output paths of a scoring run."""

    version: Version

    @classmethod
    def current(cls, spark: SparkSession, out_dir: str) -> ScoringOutput:
        """Return the output of the latest completed run in ``out_dir``."""
        return cls(VersionStore(spark, out_dir).current())

    @property
    def scores_path(self) -> str:
        return f"{self.version.path}/{SCORES_NAME}"

    @property
    def profiles_path(self) -> str:
        return f"{self.version.path}/{PROFILES_NAME}"

    @property
    def reports_dir(self) -> str:
        return f"{self.version.path}/reports"

    @property
    def model_dir(self) -> str:
        return f"{self.version.path}/model"

    @property
    def records_dir(self) -> str:
        return f"{self.version.path}/records"


def run_scoring(
    spark: SparkSession,
    export: Export | str,
    out_dir: str,
    settings: Settings = Settings(),
    label: str = "",
) -> ScoringOutput:
    """Load and label the export, train one model, score every row and publish all results as one version."""
    export = Export(export) if isinstance(export, str) else export
    log.info(
        "Scoring %s, with intermediate results in %s",
        export.path,
        get_checkpoint_dir(spark),
    )
    with VersionStore(spark, out_dir).publish(label) as version:
        output = ScoringOutput(version)
        txns = ingest_export(
            spark, export.path, output.records_dir, export.layout, export.strict
        ).transactions
        if export.max_rows is not None:
            txns = limit_by_id(txns, export.max_rows)

        training = train(txns, settings, tie_breakers=(TXN_ID, RECORD_ID))
        training.save(output.model_dir)
        scored = _write_results(
            training.forest.score(training.rows), output, settings.tiers
        )
        _write_run_reports(
            training,
            scored,
            read_profiles(spark, output.profiles_path),
            settings,
            output.reports_dir,
        )
    log.info("Published scores and profiles in %s", version.path)
    return output


def publish_results(
    scored: DataFrame, out_dir: str, tiers: Tiers = Tiers()
) -> ScoringOutput:
    """Publish scores and card profiles as one version. ``scored`` must include the feature columns."""
    with VersionStore(scored.sparkSession, out_dir).publish() as version:
        _write_results(scored, ScoringOutput(version), tiers)
    return ScoringOutput(version)


def publish_scores(
    txns: DataFrame, out_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train on cleaned transactions, publish every row's score as CSV, and return the scores with their IDs."""
    training = train(txns, settings)
    scored = stage(
        training.forest.score(training.rows).select(TXN_ID, *SCORES_SCHEMA.names),
        "scores",
    )
    with VersionStore(txns.sparkSession, out_dir).publish() as version:
        write_scores(scored, ScoringOutput(version).scores_path)
    return scored


def publish_profiles(profiles: DataFrame, out_dir: str) -> DataFrame:
    """Publish card profiles as CSV, and return them as read back from the output."""
    with VersionStore(profiles.sparkSession, out_dir).publish() as version:
        path = ScoringOutput(version).profiles_path
        write_profiles(profiles, path)
    return read_profiles(profiles.sparkSession, path)


def _write_results(scored: DataFrame, output: ScoringOutput, tiers: Tiers) -> DataFrame:
    """Stage the scores to avoid recomputing them, write scores and profiles as CSV, and return the staged scores."""
    scored = stage(scored.select(*SCORES_SCHEMA.names, *HABIT_FLAGS), "scores")
    write_scores(scored, output.scores_path)
    write_profiles(card_profiles(scored, tiers), output.profiles_path)
    return scored


def _write_run_reports(
    training: Training,
    scored: DataFrame,
    profiles: DataFrame,
    settings: Settings,
    out_dir: str,
) -> None:
    spark = scored.sparkSession
    holdout = training.holdout
    builders = {
        "run_counts": lambda: _summarize_run(profiles),
        "holdout_quality": training.evaluate,
        "class_metrics": lambda: class_metrics(holdout),
        "roc_points": lambda: roc_points(holdout),
        "feature_importances": lambda: training.forest.top_importances(spark),
        "score_histogram": lambda: score_histogram(scored),
        "hourly_spend": lambda: hourly_spend(scored),
        "category_rates": lambda: ImpulseAggregates.of(scored).category_rates(),
        "day_of_month_surge": lambda: day_of_month_surge(scored),
        "tier_counts": lambda: tier_counts(profiles),
        "top_risk_cards": lambda: top_risk_cards(profiles),
        "sample_nudge_card": lambda: sample_nudge_card(profiles, settings.nudges),
    }
    reports = write_reports(spark, builders, out_dir)
    log_table(log, "Transactions and labels", reports["run_counts"])
    log_table(log, "Hold-out summary", reports["holdout_quality"])
    log_table(log, "Cards per tier", reports["tier_counts"])
    # Logs have a wider audience than outputs, so mask all but the issuer prefix of each card number.
    log_table(
        log,
        "Riskiest cards",
        reports["top_risk_cards"].withColumn(CARD, mask_card(col(CARD), keep=6)),
    )


def _summarize_run(profiles: DataFrame) -> DataFrame:
    txn_count = F.sum("total_txn_count")
    impulse_count = F.sum("impulse_txn_count")
    return profiles.agg(
        txn_count.alias("n_rows"),
        count("*").alias("n_cards"),
        impulse_count.alias("impulse_count"),
        (impulse_count / txn_count * 100).alias("impulse_pct"),
    )
