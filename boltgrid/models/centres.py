"""Find centres of lightning activity using k-means clustering over all strikes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.grid import map_cell
from boltgrid.sources.scratch import scratch_scope, stage

Position = tuple[float, float]

_SEED_CELL_SIZE = 0.125


def find_centres(
    strikes: DataFrame, count: int, tolerance: float = 0.04, seed: int = 1
) -> DataFrame:
    """Find ``count`` centres (at most one per distinct position), each within ``tolerance`` of its cluster's mean.

    Most k-means iterations run on weighted grid cells. Iterations over the raw strikes only verify or refine the
    result, which usually takes one or two. Each reduces the total squared distance, so the loop terminates.
    """
    positions = strikes.select(
        F.col("longitude").cast("double"), F.col("latitude").cast("double")
    ).toDF("x", "y")
    centres = _fit_kmeans_on_cells(strikes, count, seed)
    while True:
        centres = sorted({(round(x, 6), round(y, 6)) for x, y in centres})
        assignments = _with_nearest_centre(positions, centres)
        cluster_stats = stage(
            assignments.groupBy("centre_no").agg(
                F.avg("x").alias("mean_x"),
                F.avg("y").alias("mean_y"),
                F.count("*").alias("total_strikes"),
                F.sum("squared_distance").alias("sum_squared_distance"),
            )
        )
        clusters = cluster_stats.collect()
        means = {
            cluster.centre_no: (cluster.mean_x, cluster.mean_y) for cluster in clusters
        }
        if len(clusters) < count and any(
            cluster.sum_squared_distance > 0 for cluster in clusters
        ):
            farthest = assignments.orderBy(F.desc("squared_distance"), "x", "y").first()
            centres = [*means.values(), (farthest.x, farthest.y)]
        elif 0 < len(clusters) < len(centres) or any(
            math.dist(centres[n - 1], means[n]) > tolerance for n in means
        ):
            centres = list(means.values())
        else:
            x, y = (
                F.element_at(F.lit(list(axis)), F.col("centre_no"))
                for axis in zip(*centres)
            )
            return cluster_stats.select(
                "centre_no",
                x.alias("centre_x"),
                y.alias("centre_y"),
                "total_strikes",
                "sum_squared_distance",
            )


def _fit_kmeans_on_cells(strikes: DataFrame, count: int, seed: int) -> list[Position]:
    centroid = F.array(
        *(
            (F.sum(axis).cast("double") / F.count("*"))
            for axis in ("longitude", "latitude")
        )
    )
    by_cell = strikes.groupBy(*map_cell(_SEED_CELL_SIZE))
    with scratch_scope():
        cells = stage(
            by_cell.agg(centroid.alias("middle"), F.count("*").alias("weight"))
        )
        if count < 2 or cells.isEmpty():
            return [(0.0, 0.0)]
        kmeans = KMeans(k=count, weightCol="weight", seed=seed, maxIter=60, tol=0.01)
        model = kmeans.fit(
            cells.select(array_to_vector("middle").alias("features"), "weight")
        )
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _with_nearest_centre(positions: DataFrame, centres: list[Position]) -> DataFrame:
    """Add the nearest centre's ``centre_no`` and the ``squared_distance`` to it. Ties go to the lowest number."""
    x, y = F.col("x"), F.col("y")
    distances = F.array(
        *((x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centres)
    )
    min_dist = F.array_min("distances")
    return positions.withColumn("distances", distances).select(
        x,
        y,
        F.array_position("distances", min_dist).cast("int").alias("centre_no"),
        min_dist.alias("squared_distance"),
    )
