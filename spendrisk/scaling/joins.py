"""Many-to-one joins that check table size before broadcasting and salt hot keys to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from spendrisk.columns import TXN_ID
from spendrisk.functions.numeric import zero_if_null
from spendrisk.runtime import checkpoint
from spendrisk.scaling.limits import MAX_BROADCAST_BYTES, target_slice_rows
from spendrisk.scaling.slices import SAMPLES_PER_SLICE

_HASH_ENTRY_BYTES = 32
_FIELD_BYTES = 8


class KeyDistribution:
    """Join key statistics for a stored table, used to detect skew.

    Statistics are computed at most once, and only if a join has to shuffle. They are reused for every
    join of that table, or of rows derived from it, so no join computes its input twice. ``spread_by``
    names the columns hashed into the salt, which should distinguish rows that share a key.
    """

    def __init__(self, df: DataFrame, *keys: str, spread_by: Sequence[str] = (TXN_ID,)):
        self.hashes = df.select(xxhash64(*keys).alias("_key_hash"))
        self.spread_by = list(spread_by)

    @cached_property
    def row_count(self) -> int:
        return self.hashes.count()

    @cached_property
    def hot_keys(self) -> DataFrame:
        """Hashes of the keys estimated to exceed one slice, with the number of salt buckets for each.

        There is at most one row per slice. Checkpointing ensures both sides of a join see the same hot keys.
        """
        slice_rows = target_slice_rows(self.hashes.sparkSession, self.row_count)
        samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        return checkpoint(
            self.hashes.sample(fraction=samples_per_slice / slice_rows, seed=0)
            .groupBy("_key_hash")
            .agg(ceil(count("*") / samples_per_slice).alias("_copies"))
            .filter(col("_copies") > 1)
        )


class Lookup:
    """A stored or checkpointed lookup table with one row per key. Its size is computed once and cached."""

    def __init__(self, table: DataFrame, *keys: str):
        self.table = table
        self.keys = list(keys)

    @cached_property
    def _size(self) -> tuple[int, int]:
        row_bytes = sum(
            map(_estimate_field_bytes, self.table.schema), lit(_HASH_ENTRY_BYTES)
        )
        return tuple(self.table.agg(count("*"), zero_if_null(F.sum(row_bytes))).first())

    @property
    def row_count(self) -> int:
        return self._size[0]

    @property
    def byte_count(self) -> int:
        return self._size[1]

    @property
    def fits_broadcast(self) -> bool:
        return self.byte_count <= MAX_BROADCAST_BYTES.of(self.table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "left", census: KeyDistribution | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, semi or anti join.

        A table within the broadcast limit is broadcast. Otherwise both sides are shuffled once.
        Pass key statistics as ``census`` unless the join key is unique in ``df``. Hot keys are then
        salted and, if the input is small, the lookup table is prefiltered with a semi join.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        lookup_df = self.table.withColumns(
            {key: col(key).cast(df.schema[key].dataType) for key in self.keys}
        )
        # Without the merge hints, Spark could underestimate the table's size and still broadcast it.
        if census is None:
            return df.join(lookup_df.hint("merge"), self.keys, how)

        hash_matches = xxhash64(*self.keys) == col("_key_hash")
        if census.row_count * (
            _HASH_ENTRY_BYTES + _FIELD_BYTES
        ) <= MAX_BROADCAST_BYTES.of(df.sparkSession):
            lookup_df = lookup_df.join(
                broadcast(census.hashes.distinct()), hash_matches, "semi"
            )
        hot_keys_df = broadcast(census.hot_keys)
        num_salts = coalesce("_copies", lit(1))
        salted_df = df.join(hot_keys_df, hash_matches, "left").withColumn(
            "_salt", pmod(xxhash64(*census.spread_by), num_salts)
        )
        lookup_df = lookup_df.join(hot_keys_df, hash_matches, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        lookup_df = lookup_df.drop(*hot_keys_df.columns).hint("merge")
        return (
            salted_df.drop(*hot_keys_df.columns)
            .join(lookup_df, [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes. Nested types are estimated from their JSON length."""
    if isinstance(field.dataType, StringType | BinaryType):
        return _FIELD_BYTES + zero_if_null(octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return lit(_FIELD_BYTES)
    return _FIELD_BYTES + zero_if_null(octet_length(to_json(field.name)))
