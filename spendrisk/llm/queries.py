"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from spendrisk.functions.numeric import flag
from spendrisk.llm.decontamination import contamination_report
from spendrisk.llm.expressions import DOC_ID
from spendrisk.llm.language import fit_language_model
from spendrisk.llm.learning import join_labels
from spendrisk.llm.licenses import scan_licenses
from spendrisk.llm.mixing import MixConfig, round_robin_weights, plan_mix
from spendrisk.llm.near_duplicates import near_duplicate_groups
from spendrisk.llm.quality_classifier import MIN_SCORE, QualityModel, fit_quality_model
from spendrisk.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    FAILURE_BITS,
    RuleResults,
)
from spendrisk.llm.token_counts import UnigramVocabulary, count_tokens
from spendrisk.llm.toxicity import (
    SEED_WORDS,
    fit_classifier_chain,
    with_category_labels,
)
from spendrisk.runtime import scratch_path
from spendrisk.sources.datasets import read_table

MIXTURE = MixConfig(round_robin_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching license and all detected licenses for each document."""
    matches = scan_licenses(_read_documents(spark, data_dir))
    return matches.select(
        DOC_ID, "license", "dice", array_join("licenses", ",").alias("licenses")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, with overall and per-category probabilities."""
    docs = _read_documents(spark, data_dir)
    examples = with_category_labels(
        join_labels(docs, read_table(spark, data_dir, "labels"), "toxic"), "toxic"
    )
    scores = fit_classifier_chain(examples, [*SEED_WORDS, "toxic"]).score(docs)
    category_cols = (f"{category}_score" for category in SEED_WORDS)
    return scores.select(
        DOC_ID, (col("toxic_score") > 0.5).alias("toxic"), "toxic_score", *category_cols
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier, holding out one fifth of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return fit_quality_model(_read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    scores = quality_model(spark, data_dir).assess(_read_documents(spark, data_dir))
    held_out = _is_in_fold(0, of=5).alias("held_out")
    predicted = flag(col("score") >= MIN_SCORE).alias("predicted")
    return scores.select(
        DOC_ID, held_out, "score", predicted, "n_passages", "key_passage"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, either verbatim or with substituted values."""
    return contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one third of the documents out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(DOC_ID, held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    return plan_mix(_read_documents(spark, data_dir), MIXTURE)


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count unigram tokens per document, using the 32k vocabulary in ``TOKENIZER_DIR`` by default."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return count_tokens(
        _read_documents(spark, data_dir),
        UnigramVocabulary.from_sentencepiece(model_file),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules, and outcomes under the base and current policies."""
    results = _materialize_rule_results(spark, data_dir)
    return results.entries.select(
        DOC_ID,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~results.accepted(BASE_POLICY)).alias("base_failed"),
        results.accepted(CURRENT_POLICY).alias("kept"),
        FAILURE_BITS,
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each rule, and those the current policy rejects only because of that rule."""
    return _materialize_rule_results(spark, data_dir).ablations()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> RuleResults:
    return RuleResults.of(_read_documents(spark, data_dir)).save(
        scratch_path(spark, "ledger")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC32 modulo ``of`` equals ``fold``. Null ids evaluate to false."""
    return (crc32(col(DOC_ID).cast("string").cast("binary")) % of).eqNullSafe(fold)
