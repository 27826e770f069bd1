"""Decay fitting and clustering of each track's weekly streams.

The models take ``points``: one ``(uri, end_date, streams)`` row per track and week, from :func:`get_weekly_track_streams`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions.weeks import days_to_week_end, weeks_between
from chartwright.schemas import Table
from chartwright.sources.scratch import materialise
from chartwright.sources.warehouse import Warehouse

CURVE_COLUMNS = tuple(f"week_{week}" for week in range(8))
TRAJECTORY_CLUSTERS = Table(
    "trajectory_clusters",
    {"cluster": "int", "tracks": "bigint", "mean_curve": "array<double>"},
)
Centroids = dict[int, list[float]]


def get_weekly_track_streams(staging: DataFrame) -> DataFrame:
    """Return the latest positive stream count per uri and week, for weeks that end on the calendar's weekday."""
    valid_df = staging.filter(
        F.isnotnull("uri")
        & (days_to_week_end("end_date") == 0)
        & (F.col("streams") > 0)
    )
    return valid_df.groupBy("uri", "end_date").agg(
        F.max_by("streams", "id").alias("streams")
    )


def fit_decay_rates(points: DataFrame, min_points: int = 4) -> DataFrame:
    """Fit the exponential decay ``fitted_peak * weekly_factor ** weeks`` to each track's streams from its peak week."""
    peak_week = F.first("end_date").over(
        Window.partitionBy("uri").orderBy(F.desc("streams"), "end_date")
    )
    decay_points = points.withColumn("peak_end_date", peak_week).filter(
        F.col("end_date") >= F.col("peak_end_date")
    )
    log_streams = F.log("streams")
    weeks_since_peak = weeks_between("peak_end_date", "end_date")
    fits = decay_points.groupBy("uri", "peak_end_date").agg(
        F.count("*").alias("points"),
        F.exp(F.regr_slope(log_streams, weeks_since_peak)).alias("weekly_factor"),
        F.exp(F.regr_intercept(log_streams, weeks_since_peak)).alias("fitted_peak"),
    )
    return fits.filter(F.col("points") >= min_points)


def build_opening_curves(points: DataFrame) -> DataFrame:
    """Return ``(uri, first_end_date, *CURVE_COLUMNS)`` for tracks present in all their first eight weeks, scaled to peak at 1."""
    age = weeks_between("first_end_date", "end_date")
    with_debut = points.withColumn(
        "first_end_date", F.min("end_date").over(Window.partitionBy("uri"))
    )
    curve_exprs = [
        (F.max(F.when(age == week, F.col("streams"))) / F.max("streams")).alias(name)
        for week, name in enumerate(CURVE_COLUMNS)
    ]
    return (
        with_debut.filter(age < len(CURVE_COLUMNS))
        .groupBy("uri", "first_end_date")
        .agg(*curve_exprs)
        .dropna()
    )


def cluster_trajectories(
    points: DataFrame,
    warehouse: Warehouse,
    n_clusters: int = 4,
    tolerance: float = 0.002,
    max_iterations: int = 30,
) -> DataFrame:
    """Cluster the opening curves with k-means, and store each cluster's centroid in ``trajectory_clusters``.

    Clusters are initialised from quantiles of each curve's stream-weighted mean week. Unlike random initialisation,
    this does not depend on partitioning, and it orders the cluster ids roughly from fast decay to slow growth.
    Each iteration is one aggregation that returns a centroid per cluster.
    """
    curves = materialise(build_opening_curves(points))
    cluster_expr = _assign_initial_clusters(curves, n_clusters)
    centroids = _compute_centroids(curves, cluster_expr)
    for _ in range(max_iterations if centroids else 0):
        old_centroids = _reseed_empty_clusters(curves, centroids, n_clusters)
        cluster_expr = _nearest_centroid(old_centroids)["cluster"]
        centroids = _compute_centroids(curves, cluster_expr)
        if (
            centroids.keys() == old_centroids.keys()
            and _max_centroid_shift(old_centroids, centroids) < tolerance
        ):
            break

    assignments = curves.withColumn("cluster", cluster_expr)
    transaction = warehouse.open()
    summary = assignments.groupBy("cluster").agg(
        F.count("*").alias("tracks"), _mean_curve().alias("mean_curve")
    )
    transaction.replace(TRAJECTORY_CLUSTERS, summary)
    transaction.commit()
    distances = [
        F.when(F.col("cluster") == cluster_id, _squared_distance(centroid))
        for cluster_id, centroid in centroids.items()
    ]
    return assignments.select(
        "uri",
        "first_end_date",
        "cluster",
        F.coalesce(*distances, F.lit(0.0)).alias("distance"),
    )


def _assign_initial_clusters(curves: DataFrame, n_clusters: int) -> Column:
    mean_week = sum(
        week * F.col(name) for week, name in enumerate(CURVE_COLUMNS)
    ) / sum(map(F.col, CURVE_COLUMNS))
    mean_week_bin = F.floor(100 * mean_week)
    quantiles = [i / n_clusters for i in range(1, n_clusters + 1)]
    # An exact percentile is cheap here because there are at most 700 distinct bins.
    boundaries = curves.agg(F.percentile(mean_week_bin, quantiles)).first()[0] or []
    return sum(
        ((mean_week_bin > boundary).cast("int") for boundary in boundaries[:-1]),
        F.lit(0),
    )


def _mean_curve() -> Column:
    """Average the curves, rounding to 12 decimals so that summation order across tasks does not affect the result."""
    return F.array(*(F.round(F.avg(name), 12) for name in CURVE_COLUMNS))


def _compute_centroids(curves: DataFrame, cluster_expr: Column) -> Centroids:
    return dict(
        sorted(
            curves.withColumn("cluster", cluster_expr)
            .groupBy("cluster")
            .agg(_mean_curve())
            .collect()
        )
    )


def _squared_distance(centroid: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(CURVE_COLUMNS, centroid)
        )
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    curves: DataFrame, centroids: Centroids, n_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the curve farthest from its nearest centroid, unless all curves match a centroid."""
    new_centroids = dict(centroids)
    for cluster_id in sorted(set(range(n_clusters)) - centroids.keys()):
        distance, *curve = curves.agg(
            F.max(
                F.struct(_nearest_centroid(new_centroids)["distance"], *CURVE_COLUMNS)
            )
        ).first()[0]
        if distance < 1e-18:
            break
        new_centroids[cluster_id] = curve
    return new_centroids


def _max_centroid_shift(before: Centroids, after: Centroids) -> float:
    return max(
        abs(old - new)
        for cluster_id in before
        for old, new in zip(before[cluster_id], after[cluster_id])
    )
