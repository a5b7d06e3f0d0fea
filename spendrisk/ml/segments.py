"""Behavioural segmentation of cards, used to tailor advice beyond the three tiers."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    struct,
)

from spendrisk.columns import CARD, LABEL, SCORE
from spendrisk.config import Rule
from spendrisk.functions.numeric import to_minor_units
from spendrisk.operators.cleaning import has_card_and_time
from spendrisk.operators.features import calendar_columns
from spendrisk.runtime import checkpoint, run_concurrently

SEGMENT_FEATURES = ("risk_share", "impulse_share", "night_share", "weekend_share")

_TOLERANCE = 1e-4
_ROUNDING_ERROR = 1e-9

Point = list[float]


def spender_segments(
    scores_df: DataFrame,
    num_segments: int = 4,
    rule: Rule = Rule(),
    seed: int = 42,
    num_inits: int = 4,
) -> DataFrame:
    """Return each card's four share features, k-means segment and distance to the segment mean.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_inits`` runs is used.
    """
    calendar = calendar_columns(rule)
    risk_share = avg(to_minor_units(col(SCORE), 10)) / 1000
    shares = (
        risk_share,
        avg(LABEL),
        avg(calendar["is_night"]),
        avg(calendar["is_weekend"]),
    )
    by_card = scores_df.filter(has_card_and_time()).groupBy(CARD)
    cards_df = checkpoint(
        by_card.agg(
            *(share.alias(name) for name, share in zip(SEGMENT_FEATURES, shares))
        )
    )
    if cards_df.isEmpty():
        return cards_df.withColumns({"segment": lit(0), "distance": lit(0.0)})

    vectors_df = cards_df.withColumn(
        "features", array_to_vector(array(*SEGMENT_FEATURES))
    )

    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            predictionCol="segment",
            seed=seed + run,
            maxIter=100,
            tol=_TOLERANCE,
        ).fit(vectors_df)

    best_model = min(
        run_concurrently(scores_df.sparkSession, fit_kmeans, range(num_inits)),
        key=lambda model: model.summary.trainingCost,
    )
    centroids, means = _fill_empty_clusters(
        cards_df,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_segments,
    )
    segment = _nearest_centroid(centroids)
    return cards_df.withColumns(
        {"segment": segment, "distance": _centroid_distances(means)[segment]}
    )


def _fill_empty_clusters(
    cards_df: DataFrame, centroids: list[Point], num_segments: int
) -> tuple[list[Point], list[Point]]:
    """Reseed empty clusters while enough distinct points remain, and return the centroids and cluster means.

    MLlib can return too few non-empty clusters. In that case, the card farthest from its nearest mean
    seeds a new cluster, and Lloyd's algorithm continues until the means converge.
    """
    while True:
        by_segment = cards_df.groupBy(_nearest_centroid(centroids).alias("segment"))
        means = [
            mean
            for _, mean in sorted(
                by_segment.agg(array(*map(avg, SEGMENT_FEATURES))).collect()
            )
        ]
        if len(means) < num_segments:
            max_distance, farthest_point = cards_df.agg(
                F.max(
                    struct(
                        array_min(_centroid_distances(means)), array(*SEGMENT_FEATURES)
                    )
                )
            ).first()[0]
            if max_distance > _ROUNDING_ERROR:
                centroids = [*means, farthest_point]
                continue
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= _TOLERANCE
        ):
            return centroids, means
        centroids = means


def _centroid_distances(centroids: list[Point]) -> Column:
    squared_diffs = (
        [(col(name) - value) ** 2 for name, value in zip(SEGMENT_FEATURES, centroid)]
        for centroid in centroids
    )
    return array(*(sqrt(sum(terms)) for terms in squared_diffs))


def _nearest_centroid(centroids: list[Point]) -> Column:
    return (
        array_position(
            _centroid_distances(centroids), array_min(_centroid_distances(centroids))
        ).cast("int")
        - 1
    )
