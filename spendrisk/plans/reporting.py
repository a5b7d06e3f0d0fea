"""Write report tables and log the small ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendrisk.runtime import run_concurrently

_MAX_LOGGED_ROWS = 20


def write_reports(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], out_dir: str
) -> dict[str, DataFrame]:
    """Build the reports concurrently, write each to ``out_dir/name`` as Parquet, and return the saved tables."""

    def write_report(name: str) -> DataFrame:
        report = builders[name]()
        report.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(report.schema).parquet(f"{out_dir}/{name}")

    return dict(zip(builders, run_concurrently(spark, write_report, builders)))


def log_table(log: logging.Logger, title: str, report: DataFrame) -> None:
    """Log the first rows of a report in aligned columns."""
    lines = [
        report.columns,
        *(
            [_format_value(value) for value in row]
            for row in report.take(_MAX_LOGGED_ROWS)
        ),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    text = "\n".join(
        "  ".join(cell.rjust(width) for cell, width in zip(line, widths))
        for line in lines
    )
    log.info("%s\n%s", title, text)


def _format_value(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
