from datetime import datetime

import pytest

from spendrisk.columns import TRANSACTION_COLUMNS
from spendrisk.config import Rule, SourceColumns
from spendrisk.operators.cleaning import to_transaction_schema, clean_transactions
from spendrisk.operators.encoding import fit_category_codes
from spendrisk.operators.features import with_features
from spendrisk.operators.labels import with_label
from spendrisk.sources.table import Table

CUSTOM_RULE = Rule(
    impulse_categories=("travel",),
    essential_categories=(),
    weekend_days=(4, 5),
    night_hours=(23, 0),
    month_end_from_day=20,
    short_frame_rows=1,
    long_frame_rows=12,
    drift_frame_rows=15,
    velocity_seconds=3_000,
    rapid_repeat_seconds=40,
    zscore_above=0.9,
    spike_factor=2.0,
    min_velocity=5,
    min_criteria=2,
)


def build_labelled_features(raw_df, rule=Rule()):
    txns = clean_transactions(raw_df)
    return with_label(with_features(txns, fit_category_codes(txns), rule), rule)


def test_maps_custom_column_names_and_time_format_to_schema(spark):
    source_df = spark.sql(
        "SELECT 1 AS n, '10/03/2024 02:30' AS at, '42' AS who, 7 AS kind, 'n/a' AS paid"
    )
    columns = SourceColumns(
        "n", "at", "who", "kind", "paid", gender=None, time_format="dd/MM/yyyy HH:mm"
    )
    mapped_df = clean_transactions(to_transaction_schema(source_df, columns)).select(
        *TRANSACTION_COLUMNS
    )
    assert mapped_df.collect() == [
        (1, datetime(2024, 3, 10, 2, 30), 42, "7", 0.0, "nan")
    ]
