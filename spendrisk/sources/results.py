"""Lossless CSV readers and writers for the scores and profiles that a scoring run passes to the dashboard."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendrisk.schemas import PROFILES_SCHEMA, SCORES_SCHEMA
from spendrisk.sources.folders import IncompleteOutputError, Location, VersionStore

SCORES_NAME = "transaction_scores"
PROFILES_NAME = "cardholder_risk_profiles"

# If charToEscapeQuoteEscaping is unset, it defaults to NUL, and a NUL next to a quote is dropped.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted values may span lines, so part files are not splittable on read and must stay small.
_ROWS_PER_PART = 2_000_000

# Save mode when the path exists: raise an error, or publish a new version under the same path.
Mode = Literal["error", "overwrite"]


def write_scores(scores_df: DataFrame, path: str, mode: Mode = "error") -> None:
    _write(scores_df, SCORES_SCHEMA, path, mode)


def write_profiles(profiles_df: DataFrame, path: str, mode: Mode = "error") -> None:
    _write(profiles_df, PROFILES_SCHEMA, path, mode)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, SCORES_SCHEMA, path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, PROFILES_SCHEMA, path)


def _write(df: DataFrame, schema: StructType, path: str, mode: Mode) -> None:
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be error or overwrite, not {mode}")
    writer = df.select(*schema.names).write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_PART
    )
    writer = writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if mode == "overwrite" and Location(df.sparkSession, path).exists():
        with VersionStore(df.sparkSession, path).publish() as version:
            writer.csv(version.path)
    else:
        writer.csv(path)


def _read(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read the latest version of a committed output directory, or an external CSV file with one record per line.

    The read fails if the header does not match the schema or a value cannot be parsed.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    if not Location(spark, path).is_file():
        if latest_version := VersionStore(spark, path).newest():
            path = latest_version.path
        if not Location(spark, f"{path}/_SUCCESS").exists():
            raise IncompleteOutputError(
                f"{path} is missing or was only partly written."
            )
        reader = reader.options(multiLine=True, lineSep="\n")
    # Spark reads empty strings as null. String columns in both outputs are never null, so filling is safe.
    return reader.csv(path).fillna("")
