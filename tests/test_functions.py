from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, struct

from spendrisk.config import Tiers
from spendrisk.functions import clock
from spendrisk.functions.numeric import finite_or_zero, money_sum, round_half_even
from spendrisk.functions.risk import mask_card, predicted_label, risk_tier
from tests.support import override_spark_conf


def apply_to_literals(spark, function, values):
    return list(
        spark.range(1).select(*(function(lit(value)) for value in values)).first()
    )


def test_round_half_even_matches_numpy_on_small_ratios(spark):
    ratios = spark.range(1, 401).select(
        (explode(sequence(lit(0), "id"))).alias("part"), "id"
    )
    rows = ratios.select(
        col("part") / col("id"), round_half_even(col("part") / col("id"), 3)
    ).collect()
    unrounded, rounded = np.array(rows).T
    assert (np.round(unrounded, 3) == rounded).all()


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    amounts = spark.range(30_000).select(
        lit([0.1, 0.2, -0.3])[col("id") % 3].alias("amt")
    )
    assert [
        amounts.repartition(num_partitions).agg(money_sum(col("amt"))).first()[0]
        for num_partitions in (1, 7)
    ] == [0.0, 0.0]


def test_money_sum_preserves_sub_cent_precision(spark):
    assert spark.range(4).agg(money_sum(lit(0.00125))).first()[0] == pytest.approx(
        0.005
    )


def test_invalid_amounts_default_to_zero(spark):
    values = ["12.5", "-3", "abc", None, float("nan"), float("-inf")]
    assert apply_to_literals(spark, finite_or_zero, values) == [
        12.5,
        -3.0,
        0.0,
        0.0,
        0.0,
        0.0,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    def extract_time_fields(text):
        timestamp = text.cast("timestamp_ntz")
        return struct(
            clock.epoch_seconds(timestamp),
            clock.truncate_to_hour(timestamp),
            clock.from_epoch_micros(clock.epoch_micros(timestamp)),
            clock.format_month(clock.month_number(timestamp)),
        )

    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        dst_gap, pre_epoch = apply_to_literals(
            spark,
            extract_time_fields,
            ["2024-03-10 02:30:00.999999", "1969-12-31 23:59:58.5"],
        )
    assert dst_gap == (
        1_710_037_800,
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        "2024-03",
    )
    assert pre_epoch == (
        -2,
        datetime(1969, 12, 31, 23),
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
        "1969-12",
    )


def test_age_increments_on_birthday(spark):
    days = [date(2000, 2, 28), date(2025, 2, 28), date(2025, 3, 1), date(2028, 2, 29)]
    assert apply_to_literals(
        spark, lambda day: clock.age_in_years(lit(date(2000, 2, 29)), day), days
    ) == [-1, 24, 25, 28]


def test_risk_tier_thresholds_are_inclusive(spark):
    means = [34.99, 35.0, 59.5, 60.0]
    assert apply_to_literals(spark, risk_tier, means) == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]
    assert apply_to_literals(
        spark, lambda mean: risk_tier(mean, Tiers(high=35, medium=10)), means[:2]
    ) == ["MEDIUM", "HIGH"]


def test_probability_at_threshold_is_predicted_normal(spark):
    assert apply_to_literals(spark, predicted_label, [0.5, 0.500001]) == [0, 1]


def test_mask_card_truncates_card_numbers(spark):
    # Both card numbers are synthetic test data.
    assert apply_to_literals(spark, mask_card, [1234567890123456, 1001]) == [
        "12345678901234...",
        "1001...",
    ]
