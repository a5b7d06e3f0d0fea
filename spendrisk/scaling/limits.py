"""Size limits for tasks, broadcasts and micro-batches. They affect query plans, never exact results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer limit that can be overridden per session through the Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


MIN_SLICE_ROWS = Limit("spark.spendrisk.minSliceRows", 25_000)
MAX_SLICE_ROWS = Limit("spark.spendrisk.maxSliceRows", 2_000_000)
MAX_SLICES = Limit("spark.spendrisk.maxSlices", 100_000)
MAX_ARRAY_ROWS = Limit("spark.spendrisk.maxArrayRows", 500_000)
MAX_SKETCHES = Limit("spark.spendrisk.maxSketches", 20_000)
MAX_BROADCAST_BYTES = Limit("spark.spendrisk.maxBroadcastBytes", 64 * 1024 * 1024)
BATCH_BYTES_PER_CORE = Limit("spark.spendrisk.batchBytesPerCore", 128 * 1024 * 1024)

_SLICES_PER_PARTITION = 4
_MIN_PARTITION_ROWS = 10_000


def target_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per slice: a quarter of an average shuffle partition, within the configured limits.

    The target exceeds ``maxSliceRows`` only when there would otherwise be more than ``maxSlices``
    slices. This bounds the size of every table that has one row per slice.
    """
    capped_rows = min(
        total_rows // (_SLICES_PER_PARTITION * _shuffle_partitions(spark)),
        MAX_SLICE_ROWS.of(spark),
    )
    return max(
        capped_rows,
        MIN_SLICE_ROWS.of(spark),
        math.ceil(total_rows / MAX_SLICES.of(spark)),
    )


def window_partition_count(spark: SparkSession, total_rows: int) -> int:
    """Return the shuffle partition count for a window, scaled down for small tables and up for very large ones.

    Window cost depends on row count, so AQE, which coalesces partitions by byte size, leaves too few.
    """
    required_partitions = total_rows // (
        _SLICES_PER_PARTITION * target_slice_rows(spark, total_rows)
    )
    return min(
        max(_shuffle_partitions(spark), required_partitions),
        2 + total_rows // _MIN_PARTITION_ROWS,
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges a group's sketches from every partition."""
    return df.coalesce(MAX_SKETCHES.of(df.sparkSession))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
