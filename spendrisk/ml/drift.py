"""Detect feature drift between the forest's training data and the incoming feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from spendrisk.columns import MODEL_INPUTS
from spendrisk.functions.numeric import finite_or_zero
from spendrisk.scaling.limits import limit_sketch_partitions

# Each approximate CDF is off by at most half a quantile step, plus the sketch error.
_NUM_QUANTILES = 2_000
_SKETCH_ACCURACY = 4_000
_DECIMALS = 5


def compute_feature_drift(
    history_df: DataFrame,
    feed_df: DataFrame,
    feature_cols: Sequence[str] = MODEL_INPUTS,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return row counts, means and the Kolmogorov-Smirnov distance (``max_gap``, within 0.001) per feature.

    Each dataset is scanned once into quantile sketches, and only the quantiles are sorted. A feature is
    ``drifted`` if its distance exceeds ``tolerance``. If a dataset is empty, its mean and the distance are null.
    """
    steps_df = _quantile_steps(history_df, feature_cols, 1).union(
        _quantile_steps(feed_df, feature_cols, -1)
    )
    summary_aggs = (
        F.max(when(col("sign") == sign, col(stat))).alias(template.format(dataset))
        for stat, template in (("rows", "n_{}"), ("mean", "{}_mean"))
        for dataset, sign in (("history", 1), ("feed", -1))
    )
    ks_distance = when(F.min("rows") > 0, F.max(F.abs("lead")) / _NUM_QUANTILES)
    has_drifted = coalesce(col("max_gap") > tolerance, lit(False))
    return (
        steps_df.withColumn(
            "lead",
            F.sum("sign").over(
                Window.partitionBy("feature").orderBy(F.round("at", _DECIMALS))
            ),
        )
        .groupBy("feature")
        .agg(*summary_aggs, ks_distance.alias("max_gap"))
        .withColumns(
            {
                "drifted": has_drifted,
                "refit_advised": bool_or(has_drifted).over(Window.partitionBy()),
            }
        )
    )


def _quantile_steps(
    features_df: DataFrame, feature_cols: Sequence[str], sign: int
) -> DataFrame:
    """Return one row per feature and quantile, where ``at`` is the value at which the approximate CDF steps up."""
    percentiles = expr(
        f"array({', '.join(f'{(step + 0.5) / _NUM_QUANTILES}D' for step in range(_NUM_QUANTILES))})"
    )
    summaries = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("rows"),
            avg(name).alias("mean"),
            percentile_approx(name, percentiles, _SKETCH_ACCURACY).alias("quantiles"),
        )
        for name in feature_cols
    )
    values_df = limit_sketch_partitions(
        features_df.select(
            *(finite_or_zero(col(name)).alias(name) for name in feature_cols)
        )
    )
    summary_df = values_df.agg(array(*summaries).alias("inputs")).select(
        inline("inputs")
    )
    return summary_df.select(
        "*", lit(sign).alias("sign"), explode_outer("quantiles").alias("at")
    ).drop("quantiles")
