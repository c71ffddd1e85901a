"""k-means clustering for large, low-dimensional datasets."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    stddev_pop,
    when,
)

from tiffin.operators.concurrency import map_concurrently
from tiffin.sources.scratch import Scratch

_N_STARTS = 4
_MAX_STEPS = 200

# A run has converged when no centre moves by more than this many standard deviations.
_TOLERANCE = 5e-4

log = logging.getLogger(__name__)


def standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Return a z-score expression for each feature, or 0 if the feature is constant."""
    stats = df.agg(
        *(
            array(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
            for value in features
        )
    ).first()
    return [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(features, stats)
    ]


def nearest_centre(
    df: DataFrame, features: Sequence[Column], n_clusters: int
) -> Column:
    """Cluster standardized features and return an expression for the index of the nearest centre.

    k-means runs with several seeds on the distinct feature vectors, each weighted by its row count.
    Centres are indexed in order of their first coordinate.
    """
    squared_distances = array(
        [
            sum(
                (value - coordinate) ** 2 for value, coordinate in zip(features, centre)
            )
            for centre in _find_centres(df, features, n_clusters)
        ]
    )
    return (
        array_position(squared_distances, array_min(squared_distances)).cast("int") - 1
    )


def _find_centres(
    df: DataFrame, features: Sequence[Column], n_clusters: int
) -> list[list[float]]:
    with Scratch(df.sparkSession) as scratch:
        points = scratch.keep(
            df.groupBy(array(*features).alias("position"))
            .agg(count("*").alias("weight"))
            .select("weight", array_to_vector("position").alias("features"))
        )
        if points.isEmpty():
            return [[0.0] * len(features)]

        def fit_kmeans(seed: int) -> tuple[float, int, list[list[float]]]:
            params = {"initSteps": 3, "maxIter": _MAX_STEPS, "tol": _TOLERANCE}
            model = KMeans(k=n_clusters, weightCol="weight", seed=seed, **params).fit(
                points
            )
            centres = sorted(centre.tolist() for centre in model.clusterCenters())
            return model.summary.trainingCost, model.summary.numIter, centres

        _, n_iterations, centres = min(
            map_concurrently(df.sparkSession, fit_kmeans, range(_N_STARTS)).values()
        )
    if n_iterations >= _MAX_STEPS:
        log.warning("the centres had not settled after %d steps", _MAX_STEPS)
    return centres
