"""End-to-end tests for the scoring and dashboard jobs."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from spendrisk.config import DEFAULT_NUDGES, Forest, Nudge, Rule, Settings, Tiers
from spendrisk.plans import dashboard, scoring
from spendrisk.plans.scoring import run_scoring
from spendrisk.plans.training import Scorer
from spendrisk.queries import common_sql, loading_sql, portfolio_sql
from spendrisk.sources.datasets import restore_export_files
from spendrisk.sources.results import read_profiles, read_scores
from tests.support import assert_matches_sql

LABELLED_EXPORT_SQL = common_sql.label_transactions_sql(
    common_sql.features_sql(f"({loading_sql.EXPORT_INGEST})")
)


def raise_interrupted(*_args, **_kwargs):
    raise InterruptedError


def test_scoring_end_to_end_on_sample_export(spark, medium_dir, tmp_path):
    output = run_scoring(
        spark, restore_export_files(spark, medium_dir), str(tmp_path / "out")
    )
    scores = read_scores(spark, output.scores_path)
    profiles = read_profiles(spark, output.profiles_path)

    unscored_df = scores.drop("impulse_risk_score")
    assert_matches_sql(
        unscored_df,
        medium_dir,
        f"SELECT {', '.join(unscored_df.columns)} FROM {LABELLED_EXPORT_SQL}",
    )
    scores.write.parquet(str(tmp_path / "score_archive.parquet"))
    assert_matches_sql(profiles, tmp_path, portfolio_sql.CARD_RISK_PROFILES)
    active_profiles = (
        profiles.filter("total_txn_count >= 20")
        .select("mean_risk_score", "impulse_ratio")
        .collect()
    )
    assert np.corrcoef(np.array(active_profiles).T)[0, 1] >= 0.7

    reports = {
        report_dir.name: spark.read.parquet(str(report_dir))
        for report_dir in Path(output.reports_dir).iterdir()
    }
    assert len(reports) == 12
    assert not any(report.isEmpty() for report in reports.values())
    assert_matches_sql(
        reports["score_histogram"], tmp_path, portfolio_sql.SCORE_HISTOGRAM
    )
    assert_matches_sql(
        reports["top_risk_cards"], tmp_path, portfolio_sql.TOP_RISK_CARDS
    )
    assert reports["run_counts"].first()[:2] == (scores.count(), profiles.count())
    assert len(Scorer.load(spark, output.model_dir).forest.inputs) == 24


def test_parses_settings_from_toml():
    text = '[rule]\nnight_hours = [22, 23]\n[forest]\ntrees = 5\n[nudges.LOW]\nshort = "Fine."\nmessages = ["Good."]\n'
    nudges = {**DEFAULT_NUDGES, "LOW": Nudge("Fine.", ("Good.",))}
    assert Settings.from_toml(text) == Settings(
        Rule(night_hours=(22, 23)), Forest(trees=5), Tiers(), nudges
    )


@pytest.mark.parametrize(
    "text",
    ["[rules]", "rule.min_criteria = 0", "forest.test_fraction = 1", "tiers.high = 1"],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
