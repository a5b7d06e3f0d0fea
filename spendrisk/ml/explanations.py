"""Explain scores using decision-path feature contributions.

A node's value is its weighted percentage of impulse purchases. Each split on the path to a leaf
attributes the change in value to its feature, so every leaf has a fixed contribution vector.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from spendrisk.columns import SCORE, TXN_ID
from spendrisk.ml.forest import ImpulseForest
from spendrisk.ml.nodes import LEAF_MEANS


def explain_scores(
    forest: ImpulseForest, features_df: DataFrame, keep: Sequence[str] = (TXN_ID,)
) -> DataFrame:
    """Decompose each row's score into a ``base_score`` and per-feature ``contributions``, and add the ``top_feature``.

    Columns in ``keep`` are passed through. Leaf contributions are averaged during scoring,
    so no shuffle is required.
    """
    base_score, contributions = _compute_path_contributions(forest)
    top_position = array_position("contributions", array_max("contributions")).cast(
        "int"
    )
    return (
        forest.score(features_df, contributions)
        .select(
            *keep,
            SCORE,
            lit(base_score).alias("base_score"),
            col(LEAF_MEANS).alias("contributions"),
        )
        .withColumn("top_feature", element_at(lit(list(forest.inputs)), top_position))
    )


def _compute_path_contributions(forest: ImpulseForest) -> tuple[float, np.ndarray]:
    """Return the mean root value and the feature contributions accumulated along the path to each node."""
    nodes = forest.nodes
    weight = nodes.normal + nodes.impulse

    def node_value(node_ids: np.ndarray) -> np.ndarray:
        return 100 * nodes.impulse[node_ids] / weight[node_ids]

    contributions = np.zeros((len(weight), len(forest.inputs)))
    for splits in nodes.splits_by_level():
        for children in nodes.children[splits].T:
            contributions[children] = contributions[splits]
            contributions[children, nodes.feature[splits]] += node_value(
                children
            ) - node_value(splits)
    return float(node_value(nodes.roots).mean()), contributions
