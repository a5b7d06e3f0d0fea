"""Encode category and gender as numeric model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spendrisk.columns import CATEGORY, GENDER
from spendrisk.functions.numeric import flag
from spendrisk.operators.ordering import with_rank
from spendrisk.runtime import checkpoint
from spendrisk.scaling.joins import KeyDistribution, Lookup

CATEGORY_CODE = "category_enc"


def fit_category_codes(txns_df: DataFrame) -> Lookup:
    """Assign each distinct category a zero-based index in code-point order.

    Categories are free text, so cardinality may be high. ``StringIndexer`` is avoided for that
    reason, and because its metadata makes a random forest treat the code as unordered.
    """
    ranked_df = with_rank(txns_df.select(CATEGORY).distinct(), [col(CATEGORY)], "rank")
    return Lookup(
        checkpoint(
            ranked_df.select(
                CATEGORY, (col("rank") - 1).cast("int").alias(CATEGORY_CODE)
            )
        ),
        CATEGORY,
    )


def encode_categoricals(
    txns_df: DataFrame, category_codes: Lookup, category_distribution: KeyDistribution
) -> DataFrame:
    """Add ``gender_enc`` and ``category_enc``. Unseen categories all map to the next unused code."""
    return category_codes.join(txns_df, census=category_distribution).withColumns(
        {
            "gender_enc": flag(col(GENDER) == "M"),
            CATEGORY_CODE: coalesce(CATEGORY_CODE, lit(category_codes.row_count)),
        }
    )
