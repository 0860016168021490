"""K-means segmentation of users by their share of listening in each daypart."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.features.context import DAYPART_COUNTS, build_daypart_profile
from earshot.functions.clock import DAYPARTS
from earshot.model.classifier import SEED
from earshot.schemas import USER
from earshot.session import run_concurrently
from earshot.storage.workspace import stage

NUM_SEGMENTS = 4
NUM_RESTARTS = 4
SHARE_COLUMNS = tuple(f"share_{daypart}" for daypart in DAYPARTS)

Point = tuple[float, ...]


def segment_listeners(
    plays: DataFrame, k: int = NUM_SEGMENTS, num_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Return each user's `SHARE_COLUMNS`, `segment` and `distance` to the segment mean.

    Produces `k` non-empty segments, or one per distinct point if there are fewer than `k`. The
    lowest-cost fit out of `num_restarts` is used.
    """
    total_sql = " + ".join(DAYPART_COUNTS)
    share_exprs = [
        f"{count} / ({total_sql}) AS {share}"
        for count, share in zip(DAYPART_COUNTS, SHARE_COLUMNS)
    ]
    users_df = stage(build_daypart_profile(plays).selectExpr(USER, *share_exprs))
    points = stage(users_df.groupBy(*SHARE_COLUMNS).count())

    centroids = sorted(tuple(row) for row in points.select(*SHARE_COLUMNS).take(k + 1))
    if not centroids:
        return users_df.selectExpr("*", "0 AS segment", "0D AS distance")
    if len(centroids) > k:
        tasks = [
            partial(_fit_kmeans, points, k, SEED + restart)
            for restart in range(num_restarts)
        ]
        _, centroids = min(run_concurrently(plays.sparkSession, tasks))
        centroids = _reseed_empty_clusters(points, centroids, k)

    segmented_df = users_df.withColumn("segment", _nearest_centroid(centroids))
    segment_means = (
        segmented_df.groupBy("segment").agg(*map(F.avg, SHARE_COLUMNS)).collect()
    )
    squared_distances = _squared_distances(
        [tuple(row[1:]) for row in sorted(segment_means)]
    )
    return segmented_df.withColumn(
        "distance", F.sqrt(F.get(squared_distances, "segment"))
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> tuple[float, list[Point]]:
    vectors_df = points.select(
        "count", array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
    )
    model = KMeans(k=k, weightCol="count", maxIter=50, tol=1e-3, seed=seed).fit(
        vectors_df
    )
    return model.summary.trainingCost, sorted(
        tuple(c.tolist()) for c in model.clusterCenters()
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Replace each empty cluster's centroid with the point farthest from its nearest centroid."""
    while True:
        non_empty_indices = sorted(
            row[0]
            for row in points.select(_nearest_centroid(centroids)).distinct().collect()
        )
        centroids = [centroids[index] for index in non_empty_indices]
        if len(centroids) == k:
            return centroids
        farthest_first_df = points.orderBy(
            F.array_min(_squared_distances(centroids)).desc(), *SHARE_COLUMNS
        )
        centroids.append(tuple(farthest_first_df.select(*SHARE_COLUMNS).first()))


def _squared_distances(centroids: list[Point]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
