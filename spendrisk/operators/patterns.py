"""Reports on labelled transactions: impulse purchases by time, category, merchant and age band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    desc,
    hour,
    lit,
    row_number,
    when,
)

from spendrisk.columns import AMOUNT, CARD, CATEGORY, LABEL, TIME
from spendrisk.functions.clock import age_in_years
from spendrisk.functions.numeric import money_mean, money_sum, zero_if_null
from spendrisk.operators.ordering import with_rank
from spendrisk.operators.tallies import ImpulseAggregates

AGE_BANDS = ((0, 24), (25, 34), (35, 49), (50, 64), (65, 110))


def _impulse_pct() -> Column:
    return (avg(LABEL) * 100).alias("impulse_pct")


def label_prevalence(labelled: DataFrame) -> DataFrame:
    """Return the total transaction count and the count and percentage of impulse purchases."""
    return (
        ImpulseAggregates.of(labelled)
        .totals()
        .select(col("txn_count").alias("n_txns"), "impulse_count", "impulse_pct")
    )


def ranked_category_rates(labelled: DataFrame) -> DataFrame:
    """Rank categories by descending impulse percentage (rounded to one decimal), breaking ties by name."""
    rates = ImpulseAggregates.of(labelled).category_rates(rounded=True)
    ranked = with_rank(rates, [-col("impulse_pct"), col(CATEGORY)], "rate_rank")
    return ranked.withColumn("rate_rank", col("rate_rank").cast("int"))


def hourly_spend(labelled: DataFrame) -> DataFrame:
    """Return the mean normal and impulse purchase amounts by hour of day, or 0 where a class has no rows."""
    means = (
        zero_if_null(money_mean(col(AMOUNT), where=col(LABEL) == label)).alias(name)
        for label, name in enumerate(("normal", "impulse"))
    )
    return labelled.groupBy(hour(TIME).alias("hour")).agg(*means)


def day_of_month_surge(labelled: DataFrame) -> DataFrame:
    """Return the mean amount and impulse percentage by day of month, across all months."""
    by_day = labelled.groupBy(dayofmonth(TIME).alias("day"))
    return by_day.agg(money_mean(col(AMOUNT)).alias("avg_amt"), _impulse_pct())


def with_age_band(txns: DataFrame, birth_date_col: str = "dob") -> DataFrame:
    """Add ``age_band`` based on the cardholder's age on the purchase date."""
    bands = (
        when(col("_age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    )
    txns_with_age = txns.withColumn(
        "_age", age_in_years(col(birth_date_col), col(TIME))
    )
    return txns_with_age.withColumn("age_band", coalesce(*bands, lit("unknown"))).drop(
        "_age"
    )


def age_band_rates(labelled: DataFrame, birth_date_col: str = "dob") -> DataFrame:
    """Aggregate card count, transaction count, impulse percentage and impulse spend by age band at purchase."""
    return (
        with_age_band(labelled, birth_date_col)
        .groupBy("age_band")
        .agg(
            count_distinct(CARD).alias("n_cards"),
            count("*").alias("txn_count"),
            _impulse_pct(),
            money_sum(col(AMOUNT), where=col(LABEL) == 1).alias("impulse_spend"),
        )
    )


def top_impulse_merchants(labelled: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` merchants in each category by impulse purchase count.

    Spark applies the rank limit within each partition before shuffling by category.
    """
    rank_window = Window.partitionBy(CATEGORY).orderBy(
        desc("impulse_count"), "merchant"
    )
    return (
        labelled.filter((col(LABEL) == 1) & col("merchant").isNotNull())
        .groupBy(CATEGORY, "merchant")
        .agg(count("*").alias("impulse_count"), count_distinct(CARD).alias("n_cards"))
        .withColumn("merchant_rank", row_number().over(rank_window))
        .filter(col("merchant_rank") <= k)
        .select(CATEGORY, "merchant_rank", "merchant", "impulse_count", "n_cards")
    )
