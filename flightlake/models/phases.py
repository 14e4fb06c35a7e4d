"""Cluster states into flight phases, such as climb, cruise and descent, using k-means."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    stddev_pop,
    when,
)

from flightlake.errors import LakeError
from flightlake.functions.numbers import finite_or_null, is_finite
from flightlake.sources.storage import materialize

MEASURES = ("velocity", "baro_altitude", "vertical_rate")
_ALTITUDE_INDEX = MEASURES.index("baro_altitude")

# Grid cell width and convergence tolerance (centroid to cluster mean), in standard deviations.
_CELL_SIZE = 0.1
_TOLERANCE = 0.02
# A cost above this fraction of the total sum of squares may be a local optimum, so try other seeds.
_GOOD_FIT_THRESHOLD = 0.25
_MAX_STARTS = 6
_MAX_ITERATIONS = 100
_OVERFLOW_SCALE = 2.0**600

Point = tuple[float, ...]


class _Cluster(NamedTuple):
    centre: Point
    mean: Point
    n_rows: int


def cluster_flight_phases(states: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return up to ``k`` centroids of the airborne states, numbered by altitude, with row counts.

    Each measure is scaled by its standard deviation. Most k-means iterations run on the non-empty
    cells of a fine grid, so the states are scanned only a few times: to compute the standard
    deviations, build the grid and refine the centroids.
    """
    all_finite = reduce(and_, map(is_finite, MEASURES))
    points = states.filter(~col("on_ground") & all_finite).select(*MEASURES)
    n_points, *stddevs = points.agg(F.count("*"), *map(_safe_stddev, MEASURES)).first()
    scale = tuple(stddev or 1.0 for stddev in stddevs)
    total_ss = n_points * sum(map(bool, stddevs))
    clusters = _refine_centroids(
        points, _fit_grid_centroids(points, scale, total_ss, k, seed), scale, k
    )

    rows = lit([[*cluster.centre, cluster.n_rows] for cluster in clusters])
    return (
        states.sparkSession.range(1, numPartitions=1)
        .select(posexplode(rows.cast("array<array<double>>")).alias("index", "row"))
        .selectExpr(
            "index + 1 AS cluster_no",
            *[f"row[{position}] AS {name}" for position, name in enumerate(MEASURES)],
            f"bigint(row[{len(MEASURES)}]) AS n_rows",
        )
    )


def _safe_stddev(measure: str) -> Column:
    """Compute the standard deviation, even for values whose squares overflow a double."""
    scaled_stddev = stddev_pop(col(measure) / _OVERFLOW_SCALE)
    stddev = coalesce(
        finite_or_null(stddev_pop(measure)), scaled_stddev * _OVERFLOW_SCALE
    )
    # Rounding error can give a constant column a non-zero standard deviation.
    return when(F.min(measure) < F.max(measure), stddev).otherwise(0.0)


def _fit_grid_centroids(
    points: DataFrame, scale: Point, total_ss: int, k: int, seed: int
) -> list[Point]:
    """Fit weighted k-means on grid cells, each represented by the mean of its points.

    ``total_ss`` is the total sum of squared distances from the scaled points to their overall mean.
    """
    scaled = [col(name) / stddev for name, stddev in zip(MEASURES, scale)]
    cells = materialize(
        points.groupBy(*[rint(value / _CELL_SIZE) for value in scaled])
        .agg(array(*map(avg, scaled)).alias("mean"), F.count("*").alias("rows"))
        .select(array_to_vector(col("mean")).alias("features"), "rows")
    )
    # Spark's k-means fails if it starts with fewer than k centroids. Each init step adds candidates.
    k = min(k, cells.count())
    if k < 2:
        return [tuple(point) for point in points.head(1)]
    estimator = KMeans(
        k=k, initSteps=k, weightCol="rows", tol=_TOLERANCE / 2, maxIter=100
    )
    models = []
    for attempt in range(_MAX_STARTS):
        models.append(estimator.setSeed(seed + attempt).fit(cells))
        if models[-1].summary.trainingCost <= _GOOD_FIT_THRESHOLD * total_ss:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [
        tuple(map(float, centroid * scale)) for centroid in best_model.clusterCenters()
    ]


def _refine_centroids(
    points: DataFrame, centroids: list[Point], scale: Point, k: int
) -> list[_Cluster]:
    """Run Lloyd's algorithm on all points until the centroids converge with no empty clusters.

    This takes one or two passes when initialized from the grid centroids.
    """
    if not centroids:
        return []
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_clusters(
            points, sorted(centroids, key=lambda c: (c[_ALTITUDE_INDEX], c)), scale
        )
        centroids = [cluster.mean for cluster in clusters]
        outlier = (
            _farthest_point(points, centroids, scale) if len(clusters) < k else None
        )
        if outlier:
            centroids = [
                cluster.mean
                for cluster in _assign_clusters(points, [*centroids, outlier], scale)
            ]
        elif all(_distance(c.centre, c.mean, scale) <= _TOLERANCE for c in clusters):
            return clusters
    raise LakeError(f"the flight phases did not settle within {_MAX_ITERATIONS} passes")


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Point], scale: Point
) -> list[_Cluster]:
    """Assign points to the nearest centroid (the first on ties) and return non-empty clusters."""
    # Clamp to [min, max]: rounding error could make the mean of equal values look like a new point.
    means = [
        least(greatest(avg(col(name) / stddev) * stddev, F.min(name)), F.max(name))
        for name, stddev in zip(MEASURES, scale)
    ]
    summaries = (
        points.withColumn("distances", _squared_distances(centroids, scale))
        .groupBy(expr("array_position(distances, array_min(distances)) - 1"))
        .agg(F.count("*"), *means)
        .collect()
    )
    return [
        _Cluster(centroids[index], tuple(mean), count)
        for index, count, *mean in sorted(summaries)
    ]


def _farthest_point(
    points: DataFrame, centroids: Sequence[Point], scale: Point
) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if all points are centroids."""
    distance = array_min(_squared_distances(centroids, scale))
    farthest = points.filter(distance > 0).orderBy(distance.desc(), *MEASURES).first()
    return farthest and tuple(farthest)


def _squared_distances(centroids: Sequence[Point], scale: Point) -> Column:
    def squared_distance(centroid: Point) -> Column:
        deltas = [
            (col(name) - coord) / stddev
            for name, coord, stddev in zip(MEASURES, centroid, scale)
        ]
        return reduce(add, [delta * delta for delta in deltas])

    return array(*map(squared_distance, centroids))


def _distance(first: Point, second: Point, scale: Point) -> float:
    return math.hypot(*[(a - b) / stddev for a, b, stddev in zip(first, second, scale)])
