"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents. The fractional
parts are rounded in pairs: mass, measured in words, is randomly transferred between two documents
until one has an integer count. This preserves each document's expectation and, unlike independent
Bernoulli sampling, keeps the source's total from drifting. Rounding runs as a tree reduction: each
node processes a bounded number of documents and passes the one unresolved document to its parent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from spendrisk.llm.expressions import (
    DOC_ID,
    TEXT,
    WORD_PATTERN,
    transform_by_key,
    nested_literal,
    row_key,
    text_or_empty,
)
from spendrisk.llm.graph import skew_join
from spendrisk.operators.ordering import with_rank
from spendrisk.runtime import stage
from spendrisk.scaling.joins import KeyDistribution, Lookup

SOURCE = "source"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def add_weight(sources: DataFrame) -> DataFrame:
        configured_weight = try_element_at(
            nested_literal(dict(weights), "map<string, double>"), SOURCE
        )
        return sources.withColumn("weight", coalesce(configured_weight, lit(default)))

    return add_weight


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code-point order, with the null source last."""

    def add_weight(sources: DataFrame) -> DataFrame:
        ranked = with_rank(
            sources, [col(SOURCE).isNull(), coalesce(SOURCE, lit(""))], "rank"
        )
        weight_index = pmod(col("rank") - 1, len(weights)).cast("int")
        return ranked.withColumn(
            "weight", nested_literal(list(weights), "array<double>")[weight_index]
        ).drop("rank")

    return add_weight


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, with at most ``max_repeats`` copies per document."""

    weighting: Weighting
    budget: float = 1.0
    max_repeats: int = 2
    fan_in: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {self.fan_in}")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size`` in words, its source's size and ``target``, its ``copies`` and the words ``taken``.

    Each source deviates from its target by at most half a document. Null is treated as a regular
    source. Null or empty text has size 0 and no copies, and long text is not truncated. Duplicate
    rows are rounded together, and rows with a null id are handled like any other. Sampling depends
    on the seed and the data, not on partitioning or row order. Other columns are ignored, and
    empty input produces an empty plan.
    """
    plan = _build_plan(docs, config).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        DOC_ID, "size", "source_size", "target", sampled_words, SOURCE, "copies"
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row according to its ``copies`` in ``plan_mix``, preserving all columns.

    The plan has one row per document, so it needs a shuffle join, which also interleaves the sources.
    """
    copy_counts = (
        _build_plan(docs, config).filter(col("copies") > 0).select("key", "copies")
    )

    def replicate_rows(df: DataFrame) -> DataFrame:
        return skew_join(df, copy_counts, "key").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )

    return transform_by_key(docs, row_key(SOURCE, TEXT), replicate_rows)


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build a plan with one row per distinct document, where ``rows`` is its number of input rows."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    source_key = coalesce(concat(lit("="), SOURCE), lit("")).alias("source_key")
    doc_sizes = docs.select(
        row_key(SOURCE, TEXT).alias("key"), DOC_ID, SOURCE, source_key, size
    )
    units = stage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )
    units = units.withColumn("words", col("size") * col("rows"))

    sources = units.groupBy(SOURCE, "source_key").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("nodes")
    )
    targets = Lookup(
        _allocate_budget(stage(config.weighting(sources), "sources"), config).drop(
            SOURCE
        ),
        "source_key",
    )
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    units = targets.join(
        units, "inner", KeyDistribution(units, "source_key", spread_by=["key"])
    ).withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
        }
    )

    max_source_docs = targets.table.agg(F.max("nodes")).first()[0] or 0
    rounded_up = _select_rounded_up_keys(
        units.filter(col("chance") > 0), max_source_docs, config
    ).withColumn("extra", lit(1))
    return units.join(rounded_up, "key", "left").withColumn(
        "copies", col("copies") + coalesce("extra", lit(0))
    )


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * config.max_repeats).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum(size) * config.budget - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _select_rounded_up_keys(
    units: DataFrame, max_source_docs: int, config: MixConfig
) -> DataFrame:
    """Return the keys whose ``chance`` rounds to 1. Each tree level divides a source's ``nodes`` count by ``fan_in``."""
    selected_by_level = []
    for level in count(1):
        num_nodes = ceil(col("nodes") / config.fan_in)
        key_hash = xxhash64(lit(config.seed), lit(level), "key")
        entries = units.select(
            "key",
            "source_key",
            "words",
            "chance",
            num_nodes.alias("nodes"),
            pmod(key_hash, num_nodes).alias("node"),
            (shiftrightunsigned(xxhash64(key_hash), 11) / 2.0**53).alias("draw"),
        )
        rounded = entries.groupBy("source_key", "node").applyInArrow(
            _round_node_probabilities, entries.schema.toNullable()
        )
        rounded = stage(
            rounded.filter(col("chance") > 0).drop("node", "draw"), "rounding"
        )
        selected_by_level.append(rounded.filter(col("chance") == 1).select("key"))
        if config.fan_in**level >= max_source_docs:
            return reduce(DataFrame.union, selected_by_level)
        units = rounded.filter(col("chance") < 1)


def _round_node_probabilities(node: pa.Table) -> pa.Table:
    """Round a node's probabilities, largest documents first so that the unresolved one tends to be small."""
    node = node.sort_by([("words", "descending"), ("key", "ascending")])
    probabilities = pivotal_rounding(
        *(node[name].to_numpy().tolist() for name in ("chance", "words", "draw"))
    )
    if node["nodes"][0].as_py() == 1:
        probabilities = [float(round(probability)) for probability in probabilities]
    return node.set_column(
        node.column_names.index("chance"), "chance", pa.array(probabilities)
    )


def pivotal_rounding(
    probabilities: Sequence[float], weights: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but one of the probabilities to 0 or 1, preserving their weighted sum and each expectation."""
    masses = [
        probability * weight for probability, weight in zip(probabilities, weights)
    ]
    pivot = 0
    for i in range(1, len(masses)):
        total = masses[pivot] + masses[i]
        upper = min(total, weights[pivot])
        lower = max(total - weights[i], 0.0)
        receiver, donor = (
            (pivot, i)
            if draws[i] * (upper - lower) < masses[pivot] - lower
            else (i, pivot)
        )
        masses[receiver] = min(total, weights[receiver])
        masses[donor] = min(total - masses[receiver], weights[donor])
        pivot = donor if masses[receiver] == weights[receiver] else receiver
    return [mass / weight for mass, weight in zip(masses, weights)]
