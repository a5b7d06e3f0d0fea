"""Detect resends (duplicate transactions with different IDs) and measure their impact on labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from spendrisk.columns import CARD, LABEL, TIME, TRANSACTION_COLUMNS, TXN_ID
from spendrisk.config import Rule
from spendrisk.operators.labels import label_transactions
from spendrisk.runtime import checkpoint, stage
from spendrisk.scaling.joins import KeyDistribution, Lookup


def measure_resend_impact(
    txns: DataFrame, reference_col: str = "trans_num", rule: Rule = Rule()
) -> DataFrame:
    """Compare labels before and after deduplication for each card with a resend.

    Rows with the same card, time and ``reference_col`` are duplicates, and all but the lowest ID
    are resends. Null references never match. Only cards that have a resend are labelled.
    """
    histories = _histories_with_resends(txns, reference_col)

    def compute_labels(df: DataFrame, struct_name: str) -> DataFrame:
        flags = struct(LABEL, "rapid_repeat", "high_velocity").alias(struct_name)
        return label_transactions(df, rule).select(TXN_ID, CARD, flags)

    before, after = col("before"), col("after")
    joined = compute_labels(histories, "before").join(
        compute_labels(histories.filter("NOT is_resend"), "after"),
        [TXN_ID, CARD],
        "left",
    )
    return joined.groupBy(CARD).agg(
        count_if(after.isNull()).alias("n_resent"),
        count_if(after.isNull() & (before[LABEL] == 1)).alias("resent_impulse"),
        F.sum(before[LABEL]).alias("impulse_before"),
        F.sum(after[LABEL]).alias("impulse_after"),
        count_if(before[LABEL] > after[LABEL]).alias("labels_lost"),
        count_if(before[LABEL] < after[LABEL]).alias("labels_gained"),
        (F.sum(before.rapid_repeat) - F.sum(after.rapid_repeat)).alias(
            "extra_rapid_repeats"
        ),
        (F.sum(before.high_velocity) - F.sum(after.high_velocity)).alias(
            "extra_high_velocity"
        ),
    )


def _histories_with_resends(txns: DataFrame, reference_col: str) -> DataFrame:
    dedup_keys = (CARD, TIME, reference_col)
    id_bounds = (F.min(TXN_ID).alias("original"), F.max(TXN_ID).alias("latest"))
    purchases = txns.dropna(subset=reference_col).groupBy(*dedup_keys).agg(*id_bounds)
    duplicates = checkpoint(purchases.filter("original < latest").drop("latest"))
    affected_cards = Lookup(checkpoint(duplicates.select(CARD).distinct()), CARD)
    histories = affected_cards.join(
        txns.select(*TRANSACTION_COLUMNS, reference_col),
        "semi",
        KeyDistribution(txns, CARD),
    )
    joined = Lookup(duplicates, *dedup_keys).join(
        histories, "left", KeyDistribution(txns, *dedup_keys)
    )
    is_resend = coalesce(col(TXN_ID) != col("original"), lit(False))
    return stage(
        joined.select(*TRANSACTION_COLUMNS, is_resend.alias("is_resend")), "resends"
    )
