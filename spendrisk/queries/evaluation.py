"""Evaluation metrics for a previous model, computed from its archived holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.ml import evaluation
from spendrisk.sources.datasets import read_archived_predictions


def holdout_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return evaluation.class_metrics(read_archived_predictions(spark, data_dir))


def holdout_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve (AUC)."""
    return evaluation.roc_area(read_archived_predictions(spark, data_dir))


def holdout_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant points."""
    return evaluation.roc_points(read_archived_predictions(spark, data_dir))


def approx_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC curve with 101 points for charts and monitoring."""
    return evaluation.approx_roc_points(read_archived_predictions(spark, data_dir))


def score_calibration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed impulse rates in ten calibration bins."""
    return evaluation.calibration_bands(read_archived_predictions(spark, data_dir))
