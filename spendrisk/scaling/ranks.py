"""Order statistics and top-k lists without a global sort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

_BUCKET_BITS = 11


@dataclass
class _RankSearch:
    """Search state for the ``rank``-th smallest value in ``[low, high]`` over rows matching ``among``."""

    among: Column
    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def bucket(self, value: Column) -> Column:
        """Return the value's histogram bucket in the current range, or null if it is not a candidate."""
        shift = max((self.high - self.low).bit_length() - _BUCKET_BITS, 0)
        return when(
            self.among & value.between(self.low, self.high), shiftright(value, shift)
        )

    def narrow(self, buckets: list[Row]) -> None:
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            if self.rank <= bucket.size:
                self.low, self.high = bucket.low, bucket.high
                return
            self.rank -= bucket.size
        self.low = self.high


def bottom_k_filters(
    df: DataFrame, value: Column, quotas: Sequence[tuple[Column, int]]
) -> list[Column]:
    """For each ``(condition, k)``, return a filter for the k matching rows with the smallest ``value``.

    ``value`` must be a unique bigint. Each pass builds a histogram of the remaining candidates with
    about two thousand buckets and narrows to the one containing the k-th value. This finds the exact
    cutoff in at most six passes, without shuffling the input rows.
    """
    searches = [_RankSearch(condition, k) for condition, k in quotas]
    while active_searches := [
        search for search in searches if search.rank > 0 and search.low < search.high
    ]:
        lower_bound = min(search.low for search in active_searches)
        upper_bound = max(search.high for search in active_searches)
        buckets = posexplode(
            array(*(search.bucket(value) for search in active_searches))
        )
        histogram = (
            df.filter(value.between(lower_bound, upper_bound))
            .select(value.alias("value"), buckets.alias("search", "bucket"))
            .filter(col("bucket").isNotNull())
            .groupBy("search", "bucket")
            .agg(
                count("*").alias("size"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
            .collect()
        )
        for index, search in enumerate(active_searches):
            search.narrow([bucket for bucket in histogram if bucket.search == index])
    return [
        search.among & (value <= search.high) if search.rank > 0 else lit(False)
        for search in searches
    ]


def top_ranked(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows sorted ascending by ``order_by``, with a 1-based rank as the first column."""
    sort_fields = [
        column.alias(f"by_{position}") for position, column in enumerate(order_by)
    ]
    sorted_rows = sort_array(
        collect_list(struct(*sort_fields, struct("*").alias("row")))
    )
    return (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sorted_rows.alias("entries"))
        .select(posexplode("entries"))
        .select((col("pos") + 1).alias(rank_col), "col.row.*")
    )
