"""Array representation of a fitted forest for vectorized batch inference, one tree at a time.

The rows at a node are stored as a bitset, so one word operation routes 64 rows through a split. A forest
has few distinct comparisons (at most one per feature and bin), and each is evaluated once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get

from spendrisk.columns import PROBABILITY
from spendrisk.runtime import scratch_path
from spendrisk.sources.folders import Location

LEAF_MEANS = "leaf_means"

# Beyond this depth, a level can have so many nodes that per-row traversal is cheaper than a bitset per node.
_SET_LEVELS = 12


class ForestNodes:
    """Globally indexed node arrays for all trees. Their size depends on the forest, not the row count.

    ``normal`` and ``impulse`` are each node's weighted training counts. Both ``children`` of a leaf point to itself.
    """

    def __init__(self, spark: SparkSession, trees: RandomForestClassificationModel):
        node_data = _extract_nodes(spark, trees)
        node_ids = np.arange(len(node_data["id"]))
        root_ids = node_ids - node_data["id"]
        is_leaf = node_data["left"] < 0
        self.normal = node_data["normal"]
        self.impulse = node_data["impulse"]
        self.feature = np.where(is_leaf, 0, node_data["feature"]).astype(np.intp)
        self.children = np.column_stack(
            [
                np.where(is_leaf, node_ids, root_ids + node_data[side])
                for side in ("left", "right")
            ]
        )
        weight = self.normal + self.impulse
        # Exclude trees with an empty bootstrap sample from voting.
        self.roots = np.flatnonzero((node_ids == root_ids) & (weight > 0))
        votes = (
            np.column_stack([self.normal, self.impulse])
            / np.where(weight > 0, weight, 1)[:, None]
        )
        splits = np.column_stack([self.feature, node_data["threshold"]])[~is_leaf]
        unique_splits, inverse_indices = np.unique(splits, axis=0, return_inverse=True)
        comparison_ids = np.zeros_like(node_ids)
        comparison_ids[~is_leaf] = inverse_indices.ravel()
        thresholds = {
            int(feature): unique_splits[unique_splits[:, 0] == feature, 1:]
            for feature in np.unique(self.feature)
        }
        traversal_plans = [
            self._top_of_tree(root, comparison_ids) for root in self.roots
        ]
        self._context = spark.sparkContext
        self._shared = self._context.broadcast(
            (thresholds, traversal_plans, comparison_ids, self.children, votes)
        )

    def _top_of_tree(
        self, root: int, comparison_ids: np.ndarray
    ) -> tuple[list, np.ndarray, bool]:
        """Return a tree's top levels, the end node of each path through them, and whether deeper levels exist.

        Each level holds the comparison IDs of its splits and the indices of their non-leaf children, with
        all left children ordered before the right ones. Bit n of a path is set if it branches right at level n.
        """
        levels = []
        candidates = np.array([root])
        end_nodes = np.array([root])
        splits = candidates[self.children[candidates, 0] != candidates]
        while len(splits) and len(levels) < _SET_LEVELS:
            candidates = self.children[splits].T.ravel()
            end_nodes = self.children[end_nodes].T.ravel()
            non_leaf_indices = np.flatnonzero(
                self.children[candidates, 0] != candidates
            )
            levels.append((comparison_ids[splits], non_leaf_indices))
            splits = candidates[non_leaf_indices]
        return levels, end_nodes, len(splits) > 0

    def splits_by_level(self) -> Iterator[np.ndarray]:
        """Yield the non-leaf nodes at each level, starting from the roots."""
        level = self.roots
        while len(splits := level[self.children[level, 0] != level]):
            yield splits
            level = self.children[splits].ravel()

    def vote(
        self, inputs: Sequence[Column], node_values: np.ndarray | None = None
    ) -> Column:
        """Return a struct whose ``probability`` matches MLlib bit for bit. ``inputs`` must be finite doubles.

        If ``node_values`` (one vector per node) is given, also include ``leaf_means``, their mean over the row's leaves.
        """
        broadcast_nodes = self._shared
        broadcast_values = (
            None if node_values is None else self._context.broadcast(node_values)
        )

        # Nested so that it is serialized with the job and executors don't need this package installed.
        def predict_batch(*columns: pa.Array) -> pa.Array:
            thresholds, traversal_plans, comparison_ids, children, votes = (
                broadcast_nodes.value
            )
            values = broadcast_values.value if broadcast_values else None
            n_rows = len(columns[0])
            feature_masks = [
                np.packbits(columns[i].to_numpy() > cutoffs, axis=1)
                for i, cutoffs in thresholds.items()
            ]
            mask_bytes = np.pad(
                np.concatenate(feature_masks), [(0, 0), (0, -n_rows % 64 // 8)]
            )
            mask_words = mask_bytes.view(np.uint64)

            def compute_paths(levels: list) -> np.ndarray:
                node_masks = np.full((1, mask_words.shape[1]), ~np.uint64(0))
                branch_masks = np.empty((len(levels), mask_words.shape[1]), np.uint64)
                for branch_mask, (level_comparisons, non_leaf_indices) in zip(
                    branch_masks, levels
                ):
                    child_masks = np.empty(
                        (2 * len(level_comparisons), mask_words.shape[1]), np.uint64
                    )
                    left = child_masks[: len(level_comparisons)]
                    right = child_masks[len(level_comparisons) :]
                    # Indices are always in range; mode="clip" just lets NumPy write in place.
                    mask_words.take(level_comparisons, axis=0, out=right, mode="clip")
                    right &= node_masks
                    np.bitwise_xor(node_masks, right, out=left)
                    np.bitwise_or.reduce(right, axis=0, out=branch_mask)
                    node_masks = child_masks.take(non_leaf_indices, axis=0)
                # After unpacking, each word covers eight rows at one byte per row, and each byte fits eight levels.
                bits = np.unpackbits(branch_masks.view(np.uint8), axis=1).view(
                    np.uint64
                )
                bits <<= np.arange(len(levels), dtype=np.uint64)[:, None] % 8
                low, high = (
                    np.bitwise_or.reduce(part, axis=0).view(np.uint8)[:n_rows]
                    for part in (bits[:8], bits[8:])
                )
                return high.astype(np.uint16) << 8 | low

            def traverse_to_leaves(node_ids: np.ndarray) -> None:
                rows = np.arange(n_rows)
                while len(rows := rows[children[node_ids[rows], 0] != node_ids[rows]]):
                    node_ids[rows] = children[
                        node_ids[rows],
                        (
                            mask_bytes[comparison_ids[node_ids[rows]], rows // 8]
                            >> (7 - rows % 8)
                        )
                        & 1,
                    ]

            vote_sums, value_sums = 0.0, 0.0
            for levels, end_nodes, has_deeper_levels in traversal_plans:
                node_ids = end_nodes.take(compute_paths(levels))
                if has_deeper_levels:
                    traverse_to_leaves(node_ids)
                vote_sums += votes.take(node_ids, axis=0)
                if values is not None:
                    value_sums += values.take(node_ids, axis=0)
            fields = {PROBABILITY: vote_sums[:, 1] / vote_sums.sum(axis=1)}
            if values is not None:
                offsets = np.arange(n_rows + 1) * values.shape[1]
                fields[LEAF_MEANS] = pa.ListArray.from_arrays(
                    offsets, value_sums.ravel() / len(traversal_plans)
                )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        leaf_means_ddl = f", {LEAF_MEANS} array<double>" if broadcast_values else ""
        return arrow_udf(
            predict_batch, f"struct<{PROBABILITY} double{leaf_means_ddl}>"
        )(*inputs)


def _extract_nodes(
    spark: SparkSession, trees: RandomForestClassificationModel
) -> dict[str, np.ndarray]:
    """Return all nodes sorted by tree and node ID. MLlib only exposes them to Python through the saved model."""
    path = scratch_path(spark, "trees")
    trees.save(path)
    Location(spark, path).remove_at_exit()
    node = col("nodeData")
    fields = {
        "id": node.id,
        "normal": node.impurityStats[0],
        "impulse": node.impurityStats[1],
        "feature": node.split.featureIndex,
        "threshold": get(node.split.leftCategoriesOrThreshold, 0),
        "left": node.leftChild,
        "right": node.rightChild,
    }
    nodes = (
        spark.read.parquet(f"{path}/data")
        .withColumns(fields)
        .select("treeID", *fields)
        .toArrow()
    )
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return {name: nodes[name].to_numpy() for name in fields}
