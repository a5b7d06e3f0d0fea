"""Ingest CSV exports as files arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendrisk.sources.export import OUTCOME, ExportLayout, ParsedExport, parse_lines
from spendrisk.streaming.jobs import StreamingJob, LiveTable


def start_export_ingest(
    lines_df: DataFrame, job: StreamingJob, layout: ExportLayout = ExportLayout()
) -> LiveTable:
    """Append valid records from ``stream_lines`` to a typed table, and quarantine the rest.

    Both are partitions of one file sink, ``records/outcome=accepted`` and ``records/outcome=rejected``,
    so they commit together and exactly once. Fields are mapped by position in ``layout``. Header rows
    are written to ``outcome=header`` and never fail the stream.
    """
    parsed_df = parse_lines(lines_df, layout)
    path = f"{job.folder}/records"

    def read_accepted() -> DataFrame:
        return ParsedExport(
            lines_df.sparkSession.read.schema(parsed_df.schema).parquet(path), layout
        ).transactions

    return LiveTable(
        job.configure(parsed_df.writeStream)
        .format("parquet")
        .partitionBy(OUTCOME)
        .start(path),
        read_accepted,
    )
