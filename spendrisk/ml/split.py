"""Seeded random splits with exact sizes. Assignment is based on ids, independent of partitioning and row order."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from spendrisk.columns import CARD, LABEL, TXN_ID
from spendrisk.config import Forest
from spendrisk.functions.numeric import flag
from spendrisk.runtime import checkpoint, create_literal_df
from spendrisk.scaling.ranks import bottom_k_filters

IS_TEST = "is_test"


@dataclass(frozen=True)
class SplitSizes:
    """Train and test row counts, each indexed by label."""

    train: tuple[int, int]
    test: tuple[int, int]

    @classmethod
    def of(
        cls, labelled_df: DataFrame, test_fraction: float = Forest.test_fraction
    ) -> SplitSizes:
        """Compute stratified split sizes, rounding the test size up and matching class proportions to the nearest row."""
        n_rows, n_impulse = labelled_df.agg(
            F.count("*"), count_if(col(LABEL) == 1)
        ).first()
        n_test = math.ceil(n_rows * Fraction(str(test_fraction)))
        n_test_impulse = math.floor(
            Fraction(n_impulse * n_test, max(n_rows, 1)) + Fraction(1, 2)
        )
        n_test_normal = n_test - n_test_impulse
        return cls(
            (n_rows - n_impulse - n_test_normal, n_impulse - n_test_impulse),
            (n_test_normal, n_test_impulse),
        )


def balanced_class_weights(class_counts: tuple[int, int]) -> dict[int, float]:
    """Return the sample weight per label that gives every non-empty class the same total weight."""
    nonzero_counts = {label: count for label, count in enumerate(class_counts) if count}
    return {
        label: sum(class_counts) / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def class_weight_table(
    labelled_df: DataFrame, test_fraction: float = Forest.test_fraction
) -> DataFrame:
    """Return the training row count and balanced class weight for each label."""
    train_counts = SplitSizes.of(labelled_df, test_fraction).train
    weights = balanced_class_weights(train_counts)
    rows = (
        {LABEL: label, "n_train": train_counts[label], "weight": weight}
        for label, weight in weights.items()
    )
    return create_literal_df(
        labelled_df.sparkSession, rows, f"{LABEL} int, n_train long, weight double"
    )


def random_sort_key(id_col: str, seed: int) -> Column:
    """Hash a bigint column into a seeded sort key. xxHash64 is collision-free on one bigint, so distinct ids never tie."""
    return xxhash64(lit(seed), col(id_col))


def with_test_flag(
    labelled_df: DataFrame,
    sizes: SplitSizes,
    seed: int = Forest.seed,
    id_col: str = TXN_ID,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``sizes.test`` rows of each label. Scans ``labelled_df`` several times."""
    quotas = [(col(LABEL) == label, count) for label, count in enumerate(sizes.test)]
    is_test_normal, is_test_impulse = bottom_k_filters(
        labelled_df, random_sort_key(id_col, seed), quotas
    )
    return labelled_df.withColumn(IS_TEST, is_test_normal | is_test_impulse)


def stratified_sample(
    labelled_df: DataFrame,
    class_counts: tuple[int, int],
    max_rows: int,
    seed: int = Forest.seed,
    id_col: str = TXN_ID,
) -> tuple[DataFrame, tuple[int, int]]:
    """Return a stratified random sample of at most ``max_rows`` rows, along with its class counts.

    The sample is a filter on ``labelled_df``, so excluded rows are never shuffled.
    """
    if sum(class_counts) <= max_rows:
        return labelled_df, class_counts
    n_impulse = min(
        max(round(Fraction(class_counts[1] * max_rows, sum(class_counts))), 1),
        max_rows - 1,
    )
    sample_counts = (max_rows - n_impulse, n_impulse)
    quotas = [(col(LABEL) == label, count) for label, count in enumerate(sample_counts)]
    is_sampled_normal, is_sampled_impulse = bottom_k_filters(
        labelled_df, random_sort_key(id_col, seed + 1), quotas
    )
    return labelled_df.filter(is_sampled_normal | is_sampled_impulse), sample_counts


def with_card_fold(
    df: DataFrame, num_folds: int = 3, seed: int = Forest.seed
) -> DataFrame:
    """Add ``fold``, assigning all rows of a card to one fold. Card counts per fold differ by at most one."""
    cards_df = checkpoint(df.select(CARD).distinct())
    n_cards = cards_df.count()
    quotas = [(lit(True), n_cards * fold // num_folds) for fold in range(1, num_folds)]
    boundary_filters = bottom_k_filters(cards_df, random_sort_key(CARD, seed), quotas)
    return df.withColumn(
        "fold",
        sum(
            (flag(~is_below_boundary) for is_below_boundary in boundary_filters), lit(0)
        ),
    )
