"""Group near-duplicate documents using MinHash LSH with tensored banding over word shingles.

Each document gets two small collections of half-keys, and each (left, right) pair of half-keys is
the key for one hash table. With the defaults, 144 minhashes fill 576 tables, where standard banding
would need 3,456, and the false negative rate for a pair exactly at the threshold is four in a
million. Candidates are then verified against their full sets of 64-bit shingle hashes.

The pairs within a bucket are never materialized. Identical shingle sets are deduplicated first.
Buckets with the same pivot (most central document) are merged into a group, which is compared in
blocks of bounded size, and each block emits only the edges that connect two components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from spendrisk.llm.expressions import DOC_ID, TEXT, transform_by_key
from spendrisk.llm.graph import connected_components, skew_join
from spendrisk.llm.tasks import combine_hashes, map_text, hash_windows, hash_words
from spendrisk.runtime import stage
from spendrisk.scaling.joins import Lookup

SHINGLE_COUNT = "n_shingles"

_SHINGLE_BATCH_SIZE = 1024
# Added to each document's shingle count when sizing blocks, which also bounds the documents per block.
_DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    half_keys_per_side: int = 24
    hashes_per_half_key: int = 3
    block_shingles: int = 250_000
    seed: int = 0

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any hash table."""
        return (
            1
            - (1 - (1 - jaccard**self.hashes_per_half_key) ** self.half_keys_per_side)
            ** 2
        )

    def is_enough(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of the set sizes."""
        return (
            intersection_size * (100 + self.min_percent) >= size_sum * self.min_percent
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` per id.

    Text shorter than the shingle size counts as one shingle. Null or blank text has no shingles and
    matches nothing. Long text is not truncated. Rows with the same id are treated as one document,
    using the text that sorts first, and rows with a null id are omitted. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _assign_components(_deduplicate_by_id(docs.select(DOC_ID, TEXT)), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group in ``near_duplicate_groups``, preserving all columns. Rows with a null id are kept."""
    docs = _deduplicate_by_id(docs)
    duplicates = (
        _assign_components(docs.select(DOC_ID, TEXT), config)
        .filter(~col("kept"))
        .select(col(DOC_ID).alias("key"))
    )
    return transform_by_key(
        docs,
        col(DOC_ID),
        partial(Lookup(stage(duplicates, "copies"), "key").join, how="anti"),
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null id, shuffling only the rows with duplicate ids."""
    id_counts = docs.groupBy(col(DOC_ID).alias("key")).count().dropna()
    duplicate_ids = Lookup(
        stage(id_counts.filter(col("count") > 1).select("key"), "repeated-ids"), "key"
    )
    if duplicate_ids.row_count == 0:
        return docs

    def deduplicate(df: DataFrame) -> DataFrame:
        first_row = min_by("row", struct(col("row")[TEXT], to_json("row"))).alias("row")
        return duplicate_ids.join(df, "anti").union(
            duplicate_ids.join(df, "semi").groupBy("key").agg(first_row)
        )

    return transform_by_key(docs, col(DOC_ID), deduplicate)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with_signature = docs.dropna(subset=DOC_ID).select(
        DOC_ID, _compute_signature(config).alias("signature")
    )
    signatures = stage(with_signature.select(DOC_ID, "signature.*"), "signatures")
    unique_sets = stage(
        signatures.filter(col(SHINGLE_COUNT) > 0)
        .groupBy("fingerprint")
        .agg(F.min(DOC_ID).alias(DOC_ID)),
        "sets",
    )

    members = _find_candidate_groups(
        signatures.join(unique_sets.hint("merge"), DOC_ID, "semi"), config
    )
    shingles = map_text(
        lambda text: _hash_shingles(text, config).view(np.int64), "array<bigint>"
    ).alias("shingles")
    components = _verify_candidates(
        members,
        stage(_semi_join_members(docs, members).select(DOC_ID, shingles), "shingles"),
        config,
    )

    fingerprint_labels = _with_component_label(unique_sets, components).select(
        "fingerprint", "label"
    )
    component_id = coalesce("label", DOC_ID)
    return skew_join(signatures, fingerprint_labels, "fingerprint", "left").select(
        DOC_ID,
        SHINGLE_COUNT,
        component_id.alias("component_id"),
        (component_id == col(DOC_ID)).alias("kept"),
    )


def _hash_shingles(text: str, config: SimilarityConfig) -> np.ndarray:
    sorted_hashes = np.sort(hash_windows(hash_words(text), config.shingle_words))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _compute_signature(config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's size, 128-bit fingerprint and half-keys (left, then right)."""
    shape = (config.hashes_per_half_key, 2 * config.half_keys_per_side)
    permutations = np.random.default_rng(config.seed).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)

    def compute_text_signature(text: str) -> tuple:
        shingles = _hash_shingles(text, config)
        minhashes = np.full(shape, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                permutations[..., None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            minhashes = np.minimum(minhashes, permuted.min(axis=-1))
        half_keys = np.arange(shape[1], dtype=np.uint64)
        for minhash in minhashes:
            half_keys = combine_hashes(half_keys, minhash)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            half_keys.view(np.int64),
        )

    return map_text(
        compute_text_signature,
        f"{SHINGLE_COUNT} bigint, fingerprint binary, half_keys array<bigint>",
    )


def _assign_lsh_buckets(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each shingle set's ``bucket`` in every hash table where it could collide with another set.

    A half-key unique to one set cannot contribute to a collision, and half-keys shared by exactly
    the same sets produce equivalent buckets. Pairs are therefore built only from shared half-keys,
    each identified by a hash of the document ids that share it.
    """
    half_keys = signatures.select(
        DOC_ID, SHINGLE_COUNT, posexplode("half_keys").alias("place", "half_key")
    )
    shared_keys = (
        half_keys.groupBy("half_key")
        .agg(F.count("*").alias("sharers"), bit_xor(xxhash64(DOC_ID)).alias("holders"))
        .filter(col("sharers") > 1)
    )
    is_left = col("place") < config.half_keys_per_side
    keys_by_doc = (
        skew_join(half_keys, shared_keys, "half_key")
        .groupBy(DOC_ID, SHINGLE_COUNT)
        .agg(
            collect_set(when(is_left, col("holders"))).alias("left"),
            collect_set(when(~is_left, col("holders"))).alias("right"),
            F.sum("sharers").alias("centrality"),
        )
    )
    buckets = flatten(
        transform(
            "left", lambda left: transform("right", lambda right: xxhash64(left, right))
        )
    )
    return stage(keys_by_doc, "half-keys").select(
        DOC_ID, SHINGLE_COUNT, "centrality", explode(buckets).alias("bucket")
    )


def _find_candidate_groups(
    signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of each ``pivot``'s group, including the pivot. Sets that share a bucket share a group."""
    bucket_entries = _assign_lsh_buckets(signatures, config)
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.count("*").alias("sets"),
            F.max(struct("centrality", DOC_ID))[DOC_ID].alias("pivot"),
        )
        .filter(col("sets") > 1)
    )
    return stage(
        skew_join(bucket_entries, pivots, "bucket")
        .select("pivot", DOC_ID, SHINGLE_COUNT)
        .distinct(),
        "groups",
    )


def _verify_candidates(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components formed by the verified matches within candidate groups.

    Each block is first compared with itself and the pivot, which resolves small groups and most of
    a large group of duplicates. Only the unresolved pairs are then compared across blocks.
    """
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(lit(True), config).alias("blocks")
    )
    members = skew_join(members, block_counts, "pivot")
    assigned_block = array(pmod(xxhash64(DOC_ID), col("blocks")))
    tiles = when(col(DOC_ID) == col("pivot"), _index_range(col("blocks"))).otherwise(
        assigned_block
    )
    components = connected_components(
        _find_edges(members.withColumn("label", col(DOC_ID)), tiles, shingles, config)
    )

    large_groups = stage(
        _with_component_label(members.filter(col("blocks") > 1), components),
        "large-groups",
    )
    if large_groups.isEmpty():
        return components
    return connected_components(
        components.union(
            _find_cross_block_edges(
                large_groups, _semi_join_members(shingles, large_groups), config
            )
        )
    )


def _find_cross_block_edges(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the members outside their pivot's component with each other, and with those inside it."""
    group_stats = members.groupBy("pivot").agg(
        F.max(when(col(DOC_ID) == col("pivot"), col("label"))).alias("pivot_label"),
        F.min(SHINGLE_COUNT).alias("least_size"),
    )
    members = stage(
        _prune_candidates(skew_join(members, group_stats, "pivot"), shingles, config),
        "open-members",
    )
    is_outside = col("label") != col("pivot_label")
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(is_outside, config).alias("outer"),
        _required_block_count(~is_outside, config).alias("inner"),
    )

    num_outer = col("outer")
    num_inner = col("inner")
    id_hash = xxhash64(DOC_ID)
    block = when(is_outside, pmod(id_hash, num_outer)).otherwise(
        num_outer + pmod(id_hash, num_inner)
    )
    paired_blocks = _index_range(
        when(is_outside, num_outer + num_inner).otherwise(num_outer)
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block, other) * (num_outer + num_inner)
        + greatest(block, other),
    )
    return _find_edges(
        skew_join(members, block_counts.filter(num_outer > 0), "pivot"),
        tiles,
        shingles,
        config,
    )


def _prune_candidates(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unique shingles to reach the threshold with any other member of the group.

    Pruning never loses a match, and it keeps the work linear for pages that only share a template.
    """
    unique_counts = (
        members.join(shingles, DOC_ID)
        .select("pivot", DOC_ID, explode("shingles").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.count("*").alias("holders"), F.min(DOC_ID).alias(DOC_ID))
        .filter(col("holders") == 1)
        .groupBy("pivot", DOC_ID)
        .count()
    )
    shared_count = col(SHINGLE_COUNT) - coalesce("count", lit(0))
    can_match = config.is_enough(
        shared_count, col(SHINGLE_COUNT) + greatest("least_size", shared_count)
    )
    return (
        members.join(unique_counts, ["pivot", DOC_ID], "left")
        .filter(can_match)
        .drop("count")
    )


def _semi_join_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return Lookup(stage(members.select(DOC_ID).distinct(), "member-ids"), DOC_ID).join(
        df, "semi"
    )


def _required_block_count(condition: Column, config: SimilarityConfig) -> Column:
    return ceil(
        F.sum(when(condition, col(SHINGLE_COUNT) + _DOCUMENT_OVERHEAD).otherwise(0))
        / config.block_shingles
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.select(col("high").alias(DOC_ID), col("low").alias("label"))
    return df.join(labels.hint("merge"), DOC_ID, "left").withColumn(
        "label", coalesce("label", DOC_ID)
    )


def _find_edges(
    members: DataFrame, tiles: Column, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each member's shingles to its ``tiles`` (at most two blocks each) and find edges between labels per tile."""
    return (
        members.select("pivot", DOC_ID, "label", tiles.alias("tiles"))
        .join(shingles, DOC_ID)
        .select("pivot", explode("tiles").alias("tile"), "label", "shingles")
        .groupBy("pivot", "tile")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, config), "high bigint, low bigint"
        )
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return an edge from each label to the smallest label in its connected component within the tile."""
    labels = tile["label"].to_numpy().astype(np.int64)
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = np.diff(shingle_sets.offsets.to_numpy()).astype(np.int64)
    _, codes, doc_freqs = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    shared_codes = [
        doc_codes[doc_freqs[doc_codes] > 1]
        for doc_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    shared_sizes = np.array([len(doc_codes) for doc_codes in shared_codes])

    component_ids = labels.copy()
    for probe in range(1, len(labels)):
        size_sums = sizes[:probe] + sizes[probe]
        can_match = config.is_enough(
            np.minimum(shared_sizes[:probe], shared_sizes[probe]), size_sums
        )
        candidates = np.flatnonzero(
            can_match & (component_ids[:probe] != component_ids[probe])
        )
        if len(candidates) == 0:
            continue
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[shared_codes[probe]] = True
        offsets = np.cumsum(shared_sizes[candidates]) - shared_sizes[candidates]
        intersection_sizes = np.add.reduceat(
            in_probe[np.concatenate([shared_codes[i] for i in candidates])],
            offsets,
            dtype=np.int64,
        )
        ids_to_merge = component_ids[
            np.append(
                candidates[config.is_enough(intersection_sizes, size_sums[candidates])],
                probe,
            )
        ]
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        {
            "high": labels[component_ids != labels],
            "low": component_ids[component_ids != labels],
        }
    )
