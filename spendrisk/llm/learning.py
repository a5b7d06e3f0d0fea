"""Training utilities shared by the classifiers: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftrightunsigned, xxhash64

from spendrisk.llm.expressions import DOC_ID, TEXT, text_or_empty
from spendrisk.runtime import stage
from spendrisk.scaling.joins import Lookup


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size of a training sample."""

    max_rows: int = 20_000
    max_bytes: int = 64 * 2**20


def join_labels(docs: DataFrame, labels: DataFrame, *label_cols: str) -> DataFrame:
    """Join texts to their 0/1 labels, dropping rows with a null id or label. Duplicate labels resolve to the maximum."""
    valid_labels = labels.select(DOC_ID, *label_cols).dropna()
    doc_labels = valid_labels.groupBy(DOC_ID).agg(
        *(F.max(col(name).cast("int")).alias(name) for name in label_cols)
    )
    return (
        Lookup(stage(doc_labels, "labels"), DOC_ID)
        .join(docs.select(DOC_ID, TEXT), "inner")
        .drop(DOC_ID)
    )


def collect_sample(
    examples: DataFrame,
    features: Column,
    limits: SampleLimits,
    weight: Column | None = None,
) -> pa.Table:
    """Collect ``features`` and labels for as many distinct examples as ``limits`` allows, in random order.

    Texts are never truncated. Sampling is based on a content hash, so it is independent of ids,
    partitioning and row order. A row's sampling probability is proportional to its ``weight``.
    """
    uniform = (shiftrightunsigned(xxhash64(*examples.columns), 11) + 1) / 2.0**53
    size = octet_length(text_or_empty())
    candidates = examples.filter(size <= limits.max_bytes).withColumn(
        "_draw", uniform if weight is None else uniform / weight
    )
    lowest_draws = (
        candidates.select("_draw", size.alias("size"))
        .distinct()
        .orderBy("_draw")
        .limit(limits.max_rows)
        .toArrow()
    )
    accepted_draws = lowest_draws["_draw"].to_numpy()[
        np.cumsum(lowest_draws["size"].to_numpy()) <= limits.max_bytes
    ]
    sample = candidates.filter(
        col("_draw") <= float(accepted_draws.max(initial=0))
    ).distinct()
    return (
        sample.withColumn("features", features)
        .drop(TEXT)
        .toArrow()
        .sort_by("_draw")
        .drop_columns("_draw")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a dict of named arrays in place."""

    def __init__(
        self, weights: dict[str, np.ndarray], l1: Mapping[str, np.ndarray] | None = None
    ):
        self.weights = weights
        self.l1 = l1 or {}
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update, then soft-threshold the arrays that have an L1 penalty."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            step_size = learning_rate / (
                np.sqrt(self.squares[name] / (1 - 0.99**self.steps)) + 1e-8
            )
            updated = self.weights[name] - step_size * self.means[name] / (
                1 - 0.9**self.steps
            )
            self.weights[name] = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * self.l1.get(name, 0.0), 0
            )
