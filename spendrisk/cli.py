"""Run the batch jobs from the command line or with spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spendrisk.config import Settings
from spendrisk.ml.forest import OneClassError
from spendrisk.plans.dashboard import (
    run_current_dashboard,
    run_dashboard,
    run_export_to_dashboard,
)
from spendrisk.plans.ingest import validate_export
from spendrisk.plans.reporting import log_table
from spendrisk.plans.scoring import Export, run_scoring
from spendrisk.runtime import session_builder
from spendrisk.sources.export import STATUS, ExportError, ExportLayout
from spendrisk.sources.folders import IncompleteOutputError
from spendrisk.sources.time_formats import STANDARD, TIME_FORMATS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 1 if its input is rejected, or 0 once its results are published."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendrisk").setLevel(logging.INFO)
    try:
        args.job(session_builder().getOrCreate(), args)
    except (ExportError, IncompleteOutputError, OneClassError) as exc:
        log.error("%s", exc)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s", exc.getMessage())
        return 1
    return 0


def _run_validate_command(spark: SparkSession, args: argparse.Namespace) -> None:
    report = validate_export(
        spark, args.export, args.out_dir, _resolve_layout(spark, args), args.strict
    ).report
    log_table(
        log,
        "Records by status",
        report.groupBy(STATUS).agg(F.sum("n_records").alias("records")).orderBy(STATUS),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    run_scoring(spark, _build_export(spark, args), args.out_dir, args.settings)


def _run_dashboard_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.scores is None:
        reports = run_current_dashboard(
            spark, args.results, args.out_dir, args.settings.nudges
        )
    else:
        reports = run_dashboard(
            spark, args.results, args.scores, args.out_dir, args.settings.nudges
        )
    log_table(log, "Portfolio", reports["kpi"])


def _run_pipeline_command(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = run_export_to_dashboard(
        spark, _build_export(spark, args), args.out_dir, args.settings
    )
    log_table(log, "Portfolio", reports["kpi"])


def _build_export(spark: SparkSession, args: argparse.Namespace) -> Export:
    return Export(args.export, _resolve_layout(spark, args), args.strict, args.max_rows)


def _resolve_layout(spark: SparkSession, args: argparse.Namespace) -> ExportLayout:
    time_formats = (
        list(TIME_FORMATS) if args.time_format == "detect" else [args.time_format]
    )
    return ExportLayout.from_header(spark, args.export, time_formats)


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    export, limit, results, settings, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    export.add_argument(
        "export", help="a CSV file of transactions, or a folder of them"
    )
    export.add_argument(
        "--strict",
        action="store_true",
        help="stop on a malformed record or an impossible time",
    )
    export.add_argument(
        "--time-format",
        choices=[*TIME_FORMATS, "detect"],
        default=STANDARD,
        help="how the files write their times",
    )
    limit.add_argument(
        "--max-rows",
        type=int,
        help="use only this many records, those with the smallest ids",
    )
    results.add_argument(
        "results",
        help="the folder that a scoring run published in, or a CSV result of profiles",
    )
    results.add_argument(
        "scores",
        nargs="?",
        help="after a result of profiles, the scores that go with it",
    )
    settings.add_argument(
        "--settings",
        type=_load_settings,
        default=Settings(),
        help="a TOML file of settings",
    )
    output.add_argument("out_dir", help="the folder to publish the results in")

    parser = argparse.ArgumentParser(
        prog="spendrisk",
        description="Impulse-spending analytics for card transactions.",
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job, parents, summary in (
        (
            "validate",
            _run_validate_command,
            [export],
            "count and quarantine the bad records of an export",
        ),
        (
            "score",
            _score,
            [export, limit, settings],
            "score an export and profile its cards",
        ),
        (
            "dashboard",
            _run_dashboard_command,
            [results, settings],
            "build the report tables from saved results",
        ),
        (
            "run",
            _run_pipeline_command,
            [export, limit, settings],
            "score, then build the report tables; resumes between the two",
        ),
    ):
        commands.add_parser(
            name, parents=[*parents, output], help=summary, description=summary
        ).set_defaults(job=job)
    return parser
