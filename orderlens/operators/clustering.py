"""Deterministic k-means with no empty clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, expr, lit

Centre = tuple[float, ...]

_ROWS_PER_PARTITION = 250_000
_TOLERANCE = 1e-3
_ROUGH_STEPS = 100


def find_centres(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    weight: str | None = None,
    seed: int = 7,
) -> list[Centre]:
    """Return ``k`` sorted cluster centres, or fewer if there are fewer distinct points.

    Every cluster is non-empty, and its centre is within 0.001 of the weighted mean of its points.
    ``points`` is read several times, so it should be staged.
    """
    row_count = points.count()
    if row_count == 0:
        return []
    points = points.select(
        key,
        *features,
        (col(weight) if weight else lit(1)).cast("double").alias("_weight"),
    )
    # MLlib's initial centres depend on partitioning and row order, so make both deterministic.
    partitioned = points.repartition(
        math.ceil(row_count / _ROWS_PER_PARTITION), key
    ).sortWithinPartitions(key)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        partitioned
    )
    model = KMeans(
        k=max(k, 2), seed=seed, weightCol="_weight", maxIter=_ROUGH_STEPS
    ).fit(vectors)
    centres = sorted(
        tuple(round(float(value), 6) for value in centre)
        for centre in model.clusterCenters()
    )
    return _settled(points, features, centres[:k], k)


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the 1-based index of each row's nearest centre, breaking ties by lowest index."""
    squared_distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centre)
        )
        for centre in centres
    )
    distances = expr(f"array({', '.join(squared_distance_exprs)})").cast(
        "array<double>"
    )
    return array_position(distances, array_min(distances))


def _settled(
    points: DataFrame, features: Sequence[str], centres: list[Centre], k: int
) -> list[Centre]:
    """Run exact Lloyd iterations until the centres converge, with no iteration limit.

    An empty cluster is replaced by splitting the widest cluster.
    """
    coordinates = array(*features)
    weighted_sums = (
        F.sum((col(name) * col("_weight")).cast("decimal(38,9)")).cast("double")
        for name in features
    )
    cluster_aggs = [
        array(*(total / F.sum("_weight") for total in weighted_sums)).alias("mean"),
        F.min(coordinates).alias("low"),
        F.max(coordinates).alias("high"),
    ]
    while True:
        clusters = sorted(
            points.groupBy(nearest_centre(features, centres).alias("number"))
            .agg(*cluster_aggs)
            .collect()
        )
        means = [
            tuple(row.low if row.low == row.high else row.mean) for row in clusters
        ]
        widest = max(clusters, key=lambda row: math.dist(row.low, row.high))
        if len(means) < k and widest.low != widest.high:
            means[clusters.index(widest)] = tuple(widest.low)
            means.append(tuple(widest.high))
        elif (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= _TOLERANCE
        ):
            return centres
        centres = sorted(means)
