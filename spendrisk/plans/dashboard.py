"""The dashboard job, run standalone or directly after scoring."""

from __future__ import annotations

import hashlib
import logging
import posixpath
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from spendrisk.columns import CATEGORY, TIER
from spendrisk.config import DEFAULT_NUDGES, Nudge, Settings
from spendrisk.operators.portfolio import portfolio_kpis, tier_counts, watchlist
from spendrisk.operators.tallies import ImpulseAggregates
from spendrisk.plans.reporting import write_reports
from spendrisk.plans.scoring import Export, ScoringOutput, run_scoring
from spendrisk.sources.folders import VersionStore
from spendrisk.sources.results import read_profiles, read_scores

log = logging.getLogger(__name__)

# The key column of each report table. The KPI table has only one row, so it needs no key.
_ITEM_COLUMNS = {
    "kpi": None,
    "month": "month",
    "tier": TIER,
    "category": CATEGORY,
    "watchlist": "risk_rank",
}


def run_dashboard(
    spark: SparkSession,
    profiles_path: str,
    scores_path: str,
    out_dir: str,
    nudges: Mapping[str, Nudge] = DEFAULT_NUDGES,
    label: str = "",
) -> dict[str, DataFrame]:
    """Read saved profiles and scores, publish the five report tables, and return them by name."""
    profiles = read_profiles(spark, profiles_path)
    aggregates = ImpulseAggregates.of(read_scores(spark, scores_path)).summed()
    builders = {
        "kpi": lambda: portfolio_kpis(profiles, aggregates),
        "month": aggregates.monthly_trend,
        "tier": lambda: tier_counts(profiles),
        "category": lambda: aggregates.category_rates(rounded=True).drop(
            "impulse_count"
        ),
        "watchlist": lambda: watchlist(profiles, nudges),
    }
    with VersionStore(spark, out_dir).publish(label) as version:
        reports = write_reports(spark, builders, version.path)
    log.info("Published the dashboard tables in %s", version.path)
    return reports


def run_current_dashboard(
    spark: SparkSession,
    scoring_dir: str,
    out_dir: str,
    nudges: Mapping[str, Nudge] = DEFAULT_NUDGES,
) -> dict[str, DataFrame]:
    """Call ``run_dashboard`` on the latest profiles and scores published in ``scoring_dir``."""
    output = ScoringOutput.current(spark, scoring_dir)
    source_label = f"scoring{output.version.number}"
    return run_dashboard(
        spark, output.profiles_path, output.scores_path, out_dir, nudges, source_label
    )


def run_export_to_dashboard(
    spark: SparkSession,
    export: Export | str,
    out_dir: str,
    settings: Settings = Settings(),
) -> dict[str, DataFrame]:
    """Publish scores to ``out_dir/scoring``, then build reports from the saved files into ``out_dir/dashboard``.

    If the latest scoring run used the same export and settings but has no dashboard, the job was
    interrupted between the two stages and resumes from the saved scores without retraining.
    """
    export = Export(export) if isinstance(export, str) else export
    scoring_store, dashboard_store = (
        VersionStore(spark, posixpath.join(out_dir, name))
        for name in ("scoring", "dashboard")
    )
    config_hash = hashlib.sha256(repr((export, settings)).encode()).hexdigest()[:12]

    last_scoring = scoring_store.newest()
    last_dashboard = dashboard_store.newest()
    if (
        last_scoring
        and last_scoring.label == config_hash
        and not (
            last_dashboard and last_dashboard.label == f"scoring{last_scoring.number}"
        )
    ):
        log.info("Resuming from the scores in %s", last_scoring.path)
    else:
        run_scoring(spark, export, scoring_store.path, settings, label=config_hash)
    return run_current_dashboard(
        spark, scoring_store.path, dashboard_store.path, settings.nudges
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into one long-format table (one row per cell) for tools that need a single data source."""

    def unpivot_section(section: str) -> DataFrame:
        report = reports[section]
        key_col = _ITEM_COLUMNS[section]
        metric_structs = (
            struct(
                lit(name).alias("metric"),
                (lit(None) if dtype == "string" else col(name))
                .cast("double")
                .alias("number_value"),
                (col(name) if dtype == "string" else lit(None))
                .cast("string")
                .alias("text_value"),
            )
            for name, dtype in report.dtypes
            if name != key_col
        )
        row_key = col(key_col).cast("string") if key_col else lit("all")
        return report.select(
            lit(section).alias("section"),
            row_key.alias("item"),
            inline(array(*metric_structs)),
        )

    return reduce(DataFrame.unionByName, map(unpivot_section, reports))
