"""Readers for the tables in a data directory, each stored at ``<data_dir>/<table_name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendrisk.columns import CRITERIA, LABEL, PROBABILITY, TIER
from spendrisk.config import TIER_NAMES, Nudge
from spendrisk.operators.cleaning import clean_transactions
from spendrisk.runtime import scratch_path
from spendrisk.scaling.limits import BATCH_BYTES_PER_CORE
from spendrisk.sources.export import write_lines
from spendrisk.sources.folders import Location

POSITION = "_position"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a file stream, with micro-batches sized for about one task per core."""
    batch_bytes = BATCH_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(read_table(spark, data_dir, table_name).schema)
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


def with_position(df: DataFrame) -> DataFrame:
    """Add ``POSITION``, the row index within the source file, as a stable tiebreaker for duplicate rows."""
    return df.withColumn(POSITION, col("_metadata.row_index"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the stored transactions."""
    return clean_transactions(read_table(spark, data_dir, "card_txns"))


def restore_export_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the CSV export files from stored lines and return their directory, which is deleted on exit."""
    path = scratch_path(spark, "export")
    write_lines(read_table(spark, data_dir, "txn_export_lines"), path)
    Location(spark, path).remove_at_exit()
    return path


def read_archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical transactions with their original scores and labels."""
    return read_table(spark, data_dir, "score_archive")


def read_archived_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the true labels and predicted probabilities from a previous model's holdout set."""
    return read_table(spark, data_dir, "holdout_archive").select(
        col("true_label").alias(LABEL), PROBABILITY
    )


def load_nudge_texts(spark: SparkSession, data_dir: str) -> dict[str, Nudge]:
    """Load nudges keyed by risk tier. The table has at most one row for each of the three tiers."""
    rows = (
        read_table(spark, data_dir, "nudge_texts")
        .filter(col(TIER).isin(*TIER_NAMES))
        .collect()
    )
    return {row[TIER]: Nudge(row.short_nudge, tuple(row.nudges)) for row in rows}


def load_trigger_nudge_texts(
    spark: SparkSession, data_dir: str
) -> dict[tuple[str, str], str]:
    """Load nudge texts keyed by ``(trigger, tier)``. The table has at most one row for each of the six triggers."""
    nudges_df = read_table(spark, data_dir, "trigger_nudge_texts")
    rows = nudges_df.filter(col("trigger_name").isin(*CRITERIA.values())).collect()
    texts = {
        (row.trigger_name, tier): row[f"{tier.lower()}_nudge"]
        for row in rows
        for tier in TIER_NAMES
    }
    return {key: text for key, text in texts.items() if text is not None}
