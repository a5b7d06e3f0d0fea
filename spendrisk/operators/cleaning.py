"""Map source data to the transaction schema and clean it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, to_timestamp_ntz
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampNTZType

from spendrisk.columns import AMOUNT, CARD, CATEGORY, GENDER, TIME, TXN_ID
from spendrisk.config import SourceColumns
from spendrisk.functions.numeric import finite_or_zero, is_finite, zero_if_null
from spendrisk.scaling.ranks import bottom_k_filters

MISSING_TEXT = "nan"

_REQUIRED_COLUMN_TYPES = {
    TXN_ID: (IntegralType, "a whole number"),
    TIME: (TimestampNTZType, "a timestamp_ntz"),
    CARD: (IntegralType, "a whole number"),
    CATEGORY: (StringType, "text"),
    AMOUNT: (NumericType, "a number"),
    GENDER: (StringType, "text"),
}


def to_transaction_schema(source_df: DataFrame, columns: SourceColumns) -> DataFrame:
    """Add the standard transaction columns by mapping and casting the source columns.

    An unparseable amount becomes 0. An unparseable timestamp is an error, since the row cannot be ordered.
    """
    time_format = lit(columns.time_format) if columns.time_format else None
    return source_df.withColumns(
        {
            TXN_ID: col(columns.txn_id).cast("long"),
            TIME: to_timestamp_ntz(col(columns.time), time_format),
            CARD: col(columns.card).cast("long"),
            CATEGORY: col(columns.category).cast("string"),
            AMOUNT: finite_or_zero(col(columns.amount)),
            GENDER: (col(columns.gender) if columns.gender else lit(None)).cast(
                "string"
            ),
        }
    )


def validate_transaction_schema(df: DataFrame) -> None:
    """Raise ``ValueError`` listing every required column that is missing or has the wrong type."""
    errors = []
    for name, (expected_type, type_description) in _REQUIRED_COLUMN_TYPES.items():
        if name not in df.columns:
            errors.append(f"{name} is missing")
        elif not isinstance(df.schema[name].dataType, expected_type):
            errors.append(
                f"{name} must be {type_description}, not {df.schema[name].dataType.simpleString()}"
            )
    if errors:
        raise ValueError(f"Not a transaction table: {'; '.join(errors)}.")


def has_card_and_time() -> Column:
    return col(CARD).isNotNull() & col(TIME).isNotNull()


def clean_transactions(df: DataFrame) -> DataFrame:
    """Drop rows with a null card or timestamp and fill other missing values. Extra columns pass through."""
    validate_transaction_schema(df)
    return df.filter(has_card_and_time()).withColumns(
        {
            TXN_ID: col(TXN_ID).cast("long"),
            CARD: col(CARD).cast("long"),
            CATEGORY: coalesce(CATEGORY, lit(MISSING_TEXT)),
            AMOUNT: finite_or_zero(col(AMOUNT)),
            GENDER: coalesce(GENDER, lit(MISSING_TEXT)),
        }
    )


def cleaning_summary(df: DataFrame) -> DataFrame:
    """Return a single-row summary of how many rows ``clean_transactions`` keeps, drops and fills."""
    validate_transaction_schema(df)
    is_valid = has_card_and_time()
    conditions = {
        "n_rows": is_valid,
        "n_dropped": ~is_valid,
        "n_amounts_zeroed": is_valid & (col(AMOUNT).isNull() | ~is_finite(col(AMOUNT))),
        "n_categories_filled": is_valid & col(CATEGORY).isNull(),
    }
    card_counts_df = df.groupBy(CARD).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    n_rows, *other_counts = (
        zero_if_null(F.sum(name)).alias(name) for name in conditions
    )
    return card_counts_df.agg(
        n_rows, count_if(col("n_rows") > 0).alias("n_cards"), *other_counts
    )


def limit_by_id(df: DataFrame, limit: int = 300_000) -> DataFrame:
    """Return the rows with the ``limit`` smallest ids, for a trial run. Ties at the cutoff id are included.

    The result is an id filter that is pushed down to the scan, whereas ``orderBy().limit()`` would
    send every selected row through a single task.
    """
    (is_within_limit,) = bottom_k_filters(
        df, col(TXN_ID).cast("long"), [(lit(True), limit)]
    )
    return df.filter(is_within_limit)
