"""Evaluation metrics for any DataFrame with ``impulse_label`` and a positive-class ``probability``."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from spendrisk.columns import LABEL, PROBABILITY
from spendrisk.functions.numeric import ratio_or_zero, sum_struct_field, zero_if_null
from spendrisk.functions.risk import predicted_label
from spendrisk.runtime import checkpoint
from spendrisk.scaling.limits import limit_sketch_partitions
from spendrisk.scaling.slices import with_boundary_index
from spendrisk.scaling.windows import (
    Lag,
    TotalAggregate,
    with_window_measures,
    running_sum,
)

# The product of two row counts overflows a bigint at a few billion rows.
_PAIR_COUNT_TYPE = "decimal(18, 0)"
_QUANTILE_ACCURACY = 10_000


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("impulse"),
        count_if(col(LABEL) == 0).alias("normal"),
    ]


def _confusion_counts() -> list[Column]:
    """Return confusion matrix aggregates over ``_class_counts`` grouped by ``flagged`` or at a finer grain."""
    is_flagged = col("flagged") == 1
    cells = {
        "tp": when(is_flagged, col("impulse")),
        "fp": when(is_flagged, col("normal")),
        "fn": when(~is_flagged, col("impulse")),
        "tn": when(~is_flagged, col("normal")),
    }
    return [zero_if_null(F.sum(count)).alias(name) for name, count in cells.items()]


def _precision_recall_f1(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _accuracy() -> Column:
    n_correct = col("tp") + col("tn")
    return ratio_or_zero(n_correct, n_correct + col("fp") + col("fn"))


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by accuracy and macro and weighted averages."""
    normal = _precision_recall_f1("tn", "fn", "fp")
    impulse = _precision_recall_f1("tp", "fp", "fn")
    n_normal = col("tn") + col("fp")
    n_impulse = col("tp") + col("fn")
    n_total = n_normal + n_impulse
    weighted_avg = {
        name: ratio_or_zero(
            normal[name] * n_normal + impulse[name] * n_impulse, n_total
        )
        for name in normal
    }
    report_rows = {
        "Normal": (normal, n_normal),
        "Impulse": (impulse, n_impulse),
        "accuracy": (
            dict.fromkeys(normal, lit(None).cast("double")) | {"f1": _accuracy()},
            n_total,
        ),
        "macro avg": (
            {name: (normal[name] + impulse[name]) / 2 for name in normal},
            n_total,
        ),
        "weighted avg": (weighted_avg, n_total),
    }
    structs = (
        struct(
            lit(row_name).alias("row_name"),
            *(value.alias(name) for name, value in metrics.items()),
            support.alias("support"),
        )
        for row_name, (metrics, support) in report_rows.items()
    )
    counts_df = predictions.groupBy(
        predicted_label(col(PROBABILITY)).alias("flagged")
    ).agg(*_class_counts())
    return counts_df.agg(*_confusion_counts()).select(inline(array(*structs)))


def _class_counts_by_threshold(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count each class per distinct probability, collapsing any number of ties into one row."""
    return checkpoint(
        predictions.groupBy(*group_cols, PROBABILITY).agg(*_class_counts())
    )


def classification_summary(predictions: DataFrame, by: str | None = None) -> DataFrame:
    """Return class counts, confusion counts, impulse-class metrics and exact ROC AUC, per ``by`` group or overall.

    AUC is the fraction of correctly ranked impulse-normal pairs, with ties counting as half. Pairs
    are counted with a running sum ordered by probability and are never materialized.
    """
    group_cols = [by] if by else []
    measures = {"normal_so_far": running_sum(col("normal"))}
    ranked_df = with_window_measures(
        _class_counts_by_threshold(predictions, *group_cols),
        by,
        [PROBABILITY],
        measures,
    )
    doubled_concordant_pairs = col("impulse").cast(_PAIR_COUNT_TYPE) * (
        2 * col("normal_so_far") - col("normal")
    ).cast(_PAIR_COUNT_TYPE)
    n_pairs = col("n_impulse").cast("double") * col("n_normal")
    return (
        ranked_df.withColumn("flagged", predicted_label(col(PROBABILITY)))
        .groupBy(*group_cols)
        .agg(
            zero_if_null(F.sum("impulse")).alias("n_impulse"),
            zero_if_null(F.sum("normal")).alias("n_normal"),
            *_confusion_counts(),
            F.sum(doubled_concordant_pairs).cast("double").alias("half_wins"),
        )
        .withColumns(
            {
                f"impulse_{name}": value
                for name, value in _precision_recall_f1("tp", "fp", "fn").items()
            }
        )
        .withColumns(
            {"accuracy": _accuracy(), "roc_area": try_divide("half_wins", 2 * n_pairs)}
        )
        .drop("half_wins")
    )


def roc_area(predictions: DataFrame) -> DataFrame:
    """Return the exact ROC AUC, which is null if either class is absent."""
    return classification_summary(predictions).select(
        "n_impulse", "n_normal", "roc_area"
    )


def roc_points(predictions: DataFrame) -> DataFrame:
    """Return the exact ROC curve, including the origin and dropping points midway between their neighbors."""
    thresholds_df = _class_counts_by_threshold(predictions)
    measures = {}
    for name in ("impulse", "normal"):
        measures[f"{name}_so_far"] = running_sum(col(name))
        measures[f"{name}_all"] = TotalAggregate(F.sum(name))
        measures[f"{name}_next"] = Lag(col(name))

    def count_predicted_positive(name: str) -> Column:
        return col(f"{name}_all") - col(f"{name}_so_far") + col(name)

    is_max_threshold = (col("tp") == col("impulse")) & (col("fp") == col("normal"))
    is_midpoint = expr("impulse <=> impulse_next AND normal <=> normal_next")
    points_df = (
        with_window_measures(thresholds_df, None, [PROBABILITY], measures)
        .withColumns(
            {
                "tp": count_predicted_positive("impulse"),
                "fp": count_predicted_positive("normal"),
            }
        )
        .filter(is_max_threshold | ~is_midpoint)
    )
    origin_df = thresholds_df.agg(
        F.sum("impulse").alias("impulse_all"),
        F.sum("normal").alias("normal_all"),
        lit(0).alias("tp"),
        lit(0).alias("fp"),
    )
    return points_df.unionByName(origin_df, allowMissingColumns=True).select(
        "fp",
        "tp",
        col(PROBABILITY).alias("threshold"),
        try_divide("fp", "normal_all").alias("fpr"),
        try_divide("tp", "impulse_all").alias("tpr"),
    )


def approx_roc_points(predictions: DataFrame) -> DataFrame:
    """Approximate the true positive rate at each 1% step of false positive rate, using two scans and no sort.

    A quantile sketch of the normal class provides 100 thresholds, each with a rank error of at most
    0.01%. Impulse rows are then counted exactly between consecutive thresholds.
    """
    # Negate the probability so that ascending order matches the order in which rows are flagged.
    scores_df = predictions.select(LABEL, (-col(PROBABILITY)).alias("doubt"))
    quantiles = percentile_approx(
        "doubt", [percent / 100 for percent in range(100)], _QUANTILE_ACCURACY
    )
    (bounds,) = (
        limit_sketch_partitions(scores_df.filter(col(LABEL) == 0))
        .agg(quantiles)
        .first()
    )
    json_bounds = [json.dumps({"doubt": bound}) for bound in bounds or ()]

    true_positives = sum_struct_field(
        F.filter("tally", lambda entry: entry.from_pct <= col("fpr_pct")), "count"
    )
    tpr = try_divide(true_positives, sum_struct_field(col("tally"), "count"))
    return (
        with_boundary_index(
            scores_df.filter(col(LABEL) == 1), "from_pct", json_bounds, "doubt"
        )
        .groupBy("from_pct")
        .count()
        .agg(collect_list(struct("*")).alias("tally"))
        .withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
        .select("fpr_pct", when(lit(bool(json_bounds)), tpr).alias("approx_tpr"))
    )


def calibration_bands(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed impulse rate per equal-width bin, including empty bins."""
    bin_index = least(floor(col(PROBABILITY) * num_bins), lit(num_bins - 1))
    all_bins_df = predictions.sparkSession.range(num_bins, numPartitions=1).toDF("band")
    return (
        predictions.select(bin_index.alias("band"), LABEL, PROBABILITY)
        .unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(col("band").cast("int").alias("band"))
        .agg(
            F.count(LABEL).alias("n_cases"),
            count_if(col(LABEL) == 1).alias("n_impulse"),
            avg(PROBABILITY).alias("mean_probability"),
            avg(LABEL).alias("observed_rate"),
        )
    )
