"""Build a training mix from raw documents: two quality filters, deduplication, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage returns rows of ``docs`` with all
columns preserved regardless of their names, processes text of any length without truncation, and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.llm.decontamination import drop_contaminated
from spendrisk.llm.mixing import apply_mix
from spendrisk.llm.near_duplicates import drop_near_duplicates
from spendrisk.llm.quality_rules import filter_by_policy
from spendrisk.llm.queries import MIXTURE, quality_model
from spendrisk.runtime import stage
from spendrisk.sources.datasets import read_table


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows rejected by the quality classifier. Uses only each row's text; null is treated as empty."""
    return quality_model(spark, sf_dir).drop_rejected(docs)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy. Uses only each row's text; null or empty text is too short."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster. Rows with no words or no ID are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows containing a benchmark item, including duplicates and null IDs. Null or empty text is kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the mixture. Duplicates are treated identically; rows with no words are dropped."""
    return apply_mix(docs, MIXTURE)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix. Each stage's output is materialized in the shared directory for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
