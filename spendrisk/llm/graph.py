"""Connected components for graphs with arbitrarily skewed component sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, struct, when

from spendrisk.llm.expressions import expand_struct
from spendrisk.runtime import stage


def skew_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables many-to-one, splitting each hot key across several tasks.

    Adaptive query execution splits skewed partitions only when both sides come directly from a shuffle.
    ``right`` is usually already aggregated on the join key, so its columns are regenerated to force
    another shuffle.
    """
    return left.join(right.select(expand_struct(struct("*"))).hint("merge"), key, how)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest id in its component, given edges from a ``high`` to a ``low`` id.

    A component's smallest node has no row of its own. Alternating small-star and large-star steps
    (Kiveris et al., 2014) converges in few iterations even on long chains, and never collects adjacency lists.
    """
    edges = stage(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_large_star(_small_star(edges).distinct()).distinct(), "edges")
    return edges


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return skew_join(edges, _find_parents(edges), "high").select(
        child.alias("high"), col("parent").alias("low")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour."""
    joined = skew_join(
        edges, _find_parents(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0
