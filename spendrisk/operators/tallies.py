"""Counts and spend by month and category, from which the rate reports are rolled up."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from spendrisk.columns import AMOUNT, CATEGORY, LABEL, TIME
from spendrisk.functions.clock import month_number, format_month
from spendrisk.functions.numeric import money_sum, round_half_even, zero_if_null
from spendrisk.runtime import checkpoint


@dataclass(frozen=True)
class ImpulseAggregates:
    """Additive count and spend measures for labelled transactions, batch or streaming."""

    rows: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame) -> ImpulseAggregates:
        return cls(
            labelled.select(
                month_number(col(TIME)).alias("month"),
                CATEGORY,
                lit(1).alias("txn_count"),
                col(LABEL).alias("impulse_count"),
                col(AMOUNT).alias("total_spend"),
                when(col(LABEL) == 1, col(AMOUNT)).alias("impulse_spend"),
            )
        )

    def summed(self) -> ImpulseAggregates:
        """Checkpoint the totals by month and category so that several reports share one scan of the transactions."""
        return ImpulseAggregates(checkpoint(self.totals("month", CATEGORY)))

    def totals(self, *group_cols: str) -> DataFrame:
        """Sum total and impulse counts and spend by ``group_cols``, and add the unrounded impulse percentage."""
        counts = (
            zero_if_null(F.sum(name)).alias(name)
            for name in ("txn_count", "impulse_count")
        )
        spend = (
            money_sum(col(name)).alias(name)
            for name in ("total_spend", "impulse_spend")
        )
        percentage = try_divide("impulse_count", "txn_count") * 100
        return (
            self.rows.groupBy(*group_cols)
            .agg(*counts, *spend)
            .withColumn("impulse_pct", percentage)
        )

    def category_rates(self, rounded: bool = False) -> DataFrame:
        """Return purchase counts and impulse percentage per category, to one decimal if ``rounded``."""
        rates = self.totals(CATEGORY).select(
            CATEGORY, "txn_count", "impulse_count", "impulse_pct"
        )
        return _round_impulse_pct(rates) if rounded else rates

    def monthly_trend(self) -> DataFrame:
        """Return counts and impulse percentage (to one decimal) for each calendar month with purchases."""
        return self._by_month().select(
            "month", "impulse_count", "total_count", "impulse_pct"
        )

    def monthly_category_trend(self) -> DataFrame:
        """Return ``monthly_trend`` per category, including impulse spend."""
        trend = self._by_month(CATEGORY)
        return trend.select(
            "month",
            CATEGORY,
            "total_count",
            "impulse_count",
            "impulse_spend",
            "impulse_pct",
        )

    def _by_month(self, *extra_group_cols: str) -> DataFrame:
        dated = ImpulseAggregates(self.rows.filter(col("month").isNotNull()))
        monthly_totals = _round_impulse_pct(
            dated.totals("month", *extra_group_cols)
        ).withColumnRenamed("txn_count", "total_count")
        return monthly_totals.withColumn("month", format_month(col("month")))


def _round_impulse_pct(rates: DataFrame) -> DataFrame:
    return rates.withColumn("impulse_pct", round_half_even(col("impulse_pct"), 1))
