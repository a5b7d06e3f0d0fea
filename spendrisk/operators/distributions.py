"""Distribution statistics for scores, amounts and active cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    rint,
    sequence,
    struct,
    when,
)

from spendrisk.columns import AMOUNT, CARD, CATEGORY, LABEL, SCORE, TIME
from spendrisk.functions.clock import month_number, format_month
from spendrisk.functions.numeric import ratio_or_zero, sum_struct_field
from spendrisk.scaling.limits import limit_sketch_partitions

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def _aggregate_score_counts(scores_df: DataFrame) -> DataFrame:
    """Return one row with the min and max score in tenths and an array of per-score counts (at most 1,001)."""
    return (
        scores_df.groupBy(rint(col(SCORE) * 10).cast("int").alias("tenths"))
        .agg(count("*").alias("rows"), count_if(col(LABEL) == 1).alias("hits"))
        .agg(
            F.min("tenths").alias("low"),
            F.max("tenths").alias("high"),
            collect_list(struct("*")).alias("tally"),
        )
    )


def score_histogram(scores_df: DataFrame, num_bins: int = 50) -> DataFrame:
    """Build an equal-width histogram from the minimum to the maximum score, including empty bins.

    Binning uses integer tenths, so a score on a bin edge always falls in the upper bin; only the last
    bin includes its upper edge. If all scores are equal, the range is one point centred on that score.
    """
    padding = when(col("low") == col("high"), 5).otherwise(0)
    lower_bound = col("low") - padding
    score_range = col("high") + padding - lower_bound
    bin_number = col("bin")

    def is_in_bin(score: Column) -> Column:
        return (
            least(
                floor((score.tenths - lower_bound) * num_bins / score_range) + 1,
                lit(num_bins),
            )
            == bin_number
        )

    return (
        _aggregate_score_counts(scores_df)
        .filter(col("low").isNotNull())
        .withColumn("bin", explode(sequence(lit(1), lit(num_bins))))
        .select(
            "bin",
            (
                (lower_bound * num_bins + score_range * (bin_number - 1))
                / (10 * num_bins)
            ).alias("lo"),
            (
                (lower_bound * num_bins + score_range * bin_number) / (10 * num_bins)
            ).alias("hi"),
            sum_struct_field(F.filter("tally", is_in_bin), "rows").alias("n"),
        )
    )


def threshold_sweep(scores_df: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall at each integer score threshold from 0 to 100."""
    alerts = F.filter("tally", lambda score: score.tenths >= col("cutoff") * 10)
    return (
        _aggregate_score_counts(scores_df)
        .withColumn("cutoff", explode(sequence(lit(0), lit(100))))
        .withColumns(
            {
                "n_alerts": sum_struct_field(alerts, "rows"),
                "n_hits": sum_struct_field(alerts, "hits"),
            }
        )
        .select(
            "cutoff",
            "n_alerts",
            "n_hits",
            ratio_or_zero("n_hits", "n_alerts").alias("alert_precision"),
            ratio_or_zero("n_hits", sum_struct_field(col("tally"), "hits")).alias(
                "alert_recall"
            ),
        )
    )


def approx_active_cards(txns_df: DataFrame) -> DataFrame:
    """Return exact transaction counts and approximate distinct card counts overall, per month and per category.

    Each row updates a single HyperLogLog sketch, keyed by month and category. The three scopes are
    rolled up by merging those sketches.
    """
    scope_keys = {
        "all": lit("all"),
        "month": format_month(col("month")),
        "category": col(CATEGORY),
    }
    scopes = array(
        *(
            struct(lit(scope).alias("scope"), key.alias("item"))
            for scope, key in scope_keys.items()
        )
    )
    return (
        limit_sketch_partitions(txns_df)
        .groupBy(month_number(col(TIME)).alias("month"), CATEGORY)
        .agg(
            count("*").alias("n_txns"),
            hll_sketch_agg(CARD, _SKETCH_BITS).alias("cards"),
        )
        .select(inline(scopes), "n_txns", "cards")
        .groupBy("scope", "item")
        .agg(
            F.sum("n_txns").alias("n_txns"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("approx_cards"),
        )
    )


def approx_amount_quantiles(
    scores_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate amount percentiles per category and label, with a rank error of at most 0.01%."""
    amounts = percentile_approx(
        AMOUNT, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    quantiles = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        limit_sketch_partitions(scores_df)
        .groupBy(CATEGORY, LABEL)
        .agg(count("*").alias("n_txns"), amounts.alias("amounts"))
        .select("*", explode(quantiles).alias("pct", "approx_amt"))
        .select(CATEGORY, LABEL, "pct", "n_txns", "approx_amt")
    )
