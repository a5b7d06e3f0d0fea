import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from spendrisk.ml.split import (
    SplitSizes,
    balanced_class_weights,
    class_weight_table,
    with_card_fold,
    with_test_flag,
)
from tests.support import assert_same_rows


def make_labelled_df(spark, num_rows, num_impulse):
    return spark.range(num_rows).selectExpr(
        "id AS txn_id", f"int(id < {num_impulse}) AS impulse_label"
    )


def held_out(df, seed=42):
    return {
        row.txn_id
        for row in with_test_flag(df, SplitSizes.of(df), seed)
        .filter("is_test")
        .collect()
    }


@pytest.mark.parametrize(
    ("rows", "impulse"), [(0, 0), (1, 1), (10, 0), (15, 7), (4, 2), (1_001, 137)]
)
def test_split_sizes_and_class_weights_are_exact(spark, rows, impulse):
    labelled_df = make_labelled_df(spark, rows, impulse)
    test_ids = held_out(labelled_df)
    test_size = math.ceil(rows / 5)
    assert len(test_ids) == test_size
    assert sum(txn_id < impulse for txn_id in test_ids) == (
        math.floor(impulse * test_size / rows + 0.5) if rows else 0
    )

    train_counts = SplitSizes.of(labelled_df).train
    expected = [
        (label, train_counts[label], weight)
        for label, weight in balanced_class_weights(train_counts).items()
    ]
    assert_same_rows(class_weight_table(labelled_df), expected)


def test_minority_class_gets_higher_weight():
    assert balanced_class_weights((8, 2)) == {0: 0.625, 1: 2.5}


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    labelled_df = make_labelled_df(spark, 5_000, 1_000)
    test_ids = held_out(labelled_df)
    assert (
        held_out(labelled_df.repartition(13).sortWithinPartitions(desc("txn_id")))
        == test_ids
    )
    assert len(held_out(labelled_df, seed=7) & test_ids) < 0.3 * len(test_ids)
    assert all(
        60 < count < 140
        for count in Counter(txn_id // 500 for txn_id in test_ids).values()
    )


@pytest.mark.parametrize("cards", [2, 3, 100, 101])
def test_folds_are_grouped_by_card_and_evenly_sized(spark, cards):
    txns_df = spark.range(cards * 4).select((col("id") % cards).alias("cc_num"))
    assignments = with_card_fold(txns_df).distinct().collect()
    fold_sizes = [sum(row.fold == fold for row in assignments) for fold in range(3)]
    assert len(assignments) == sum(fold_sizes) == cards
    assert max(fold_sizes) - min(fold_sizes) <= 1
