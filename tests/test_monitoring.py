"""Test explanations, the fairness audit and drift metrics against row-level reference calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import randn
from spendrisk.ml.drift import compute_feature_drift
from spendrisk.plans.training import train
from spendrisk.sources.datasets import transactions


def compute_ks_statistic(sample_a, sample_b):
    sample_a = np.sort(np.round(sample_a, 5))
    sample_b = np.sort(np.round(sample_b, 5))
    pooled = np.concatenate([sample_a, sample_b])
    return np.abs(
        sample_a.searchsorted(pooled, "right") / len(sample_a)
        - sample_b.searchsorted(pooled, "right") / len(sample_b)
    ).max()


def test_approximate_ks_statistic_is_accurate_on_large_inputs(spark):
    history_df = spark.range(300_000, numPartitions=30).select(randn(1).alias("amt"))
    feed_df = spark.range(100_000, numPartitions=7).select(
        F.round(randn(2) + 0.05, 1).alias("amt")
    )
    exact_ks = compute_ks_statistic(
        *(df.toArrow()["amt"].to_numpy() for df in (history_df, feed_df))
    )
    assert compute_feature_drift(
        history_df, feed_df, ["amt"]
    ).first().max_gap == pytest.approx(exact_ks, abs=0.001)


def test_ks_statistic_is_null_for_empty_feed(spark):
    history_df = spark.range(3).toDF("amt")
    assert compute_feature_drift(
        history_df, history_df.limit(0), ["amt"]
    ).collect() == [("amt", 3, 0, 1.0, None, None, False, False)]
