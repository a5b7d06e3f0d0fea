import pytest

from spendrisk.ml.evaluation import class_metrics, roc_area, roc_points
from tests.support import assert_same_rows


def pairwise_roc_auc(predictions):
    positive_scores, negative_scores = (
        [probability for label, probability in predictions if label == target_label]
        for target_label in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return concordant_pairs / (len(positive_scores) * len(negative_scores))


def test_metrics_match_hand_computed_values(spark):
    values = (
        "(1, 0.9D), (1, 0.8D), (0, 0.8D), (1, 0.4D), (0, 0.3D), (0, 0.2D), (0, 0.1D)"
    )
    predictions_df = spark.sql(
        f"SELECT * FROM VALUES {values} AS cases(impulse_label, probability)"
    )
    assert roc_area(predictions_df).collect() == [(3, 4, 0.875)]
    expected_points = [(0, 0, None), (0, 1, 0.9), (1, 2, 0.8), (1, 3, 0.4), (4, 3, 0.1)]
    assert_same_rows(
        roc_points(predictions_df).select("fp", "tp", "threshold"), expected_points
    )
    assert_same_rows(
        class_metrics(predictions_df),
        [
            ("Normal", 3 / 4, 3 / 4, 3 / 4, 4),
            ("Impulse", 2 / 3, 2 / 3, 2 / 3, 3),
            ("accuracy", None, None, 5 / 7, 7),
            ("macro avg", 17 / 24, 17 / 24, 17 / 24, 7),
            ("weighted avg", 5 / 7, 5 / 7, 5 / 7, 7),
        ],
    )
