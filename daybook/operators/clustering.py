"""K-means with restarts and support for inputs with fewer distinct points than clusters."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from daybook.session import run_in_parallel

_SEED = 7


def cluster(
    points_df: DataFrame,
    num_clusters: int,
    starts: int = 1,
    **kmeans_params: float | str,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Cluster on ``features`` and return ``points_df`` with a zero-based ``cluster`` column, plus the centroids.

    K-means converges to a local optimum, so it runs ``starts`` times and the lowest-cost model is used.
    ``kmeans_params`` are passed to MLlib's ``KMeans``, which fails with fewer than two distinct points.
    """
    if not points_df.selectExpr(
        "min(xxhash64(features)) < max(xxhash64(features))"
    ).first()[0]:
        return points_df.selectExpr("*", "0 AS cluster"), [
            row.features.toArray() for row in points_df.take(1)
        ]
    make_estimator = partial(
        KMeans, k=num_clusters, predictionCol="cluster", **kmeans_params
    )
    fit_tasks = [
        partial(make_estimator(seed=_SEED + run).fit, points_df)
        for run in range(starts)
    ]
    models = run_in_parallel(points_df.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points_df), best_model.clusterCenters()
