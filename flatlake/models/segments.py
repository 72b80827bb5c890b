"""Market segments: k-means clusters of sales by price level, size and age."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_leases
from flatlake.frames import sum_of, compute_num_partitions
from flatlake.storage import cached

FEATURE_COLUMNS = ("level", "size", "age")

# The fit has converged when this fraction of sales stays in the same cluster after a centroid update.
SETTLED_SHARE = 0.98

# Convergence is first checked once no centroid moves by more than this many standard deviations.
COARSE_FIT_TOLERANCE = 0.02

# Points take far more space during training than on disk, so input splits are a poor guide to task size.
POINTS_PER_TASK = 250_000


def segment_sales(sales: DataFrame, n_segments: int = 8, seed: int = 1) -> DataFrame:
    """Assign each sale to a ``segment``. No segment is empty if there are at least ``n_segments`` distinct points."""
    points = _standardize_features(sales)
    with cached(_limit_partition_size(points).select(*FEATURE_COLUMNS)) as train_df:
        centroids = (
            [] if train_df.isEmpty() else _fit_centres(train_df, n_segments, seed)
        )
    if not centroids:
        return points.select("record_id", F.lit(0).alias("segment"))
    return points.select(
        "record_id", _find_nearest_centroid(centroids).segment.alias("segment")
    )


def _standardize_features(sales: DataFrame) -> DataFrame:
    """Return z-scores of log price per square metre, log area and lease year. Constant features become 0."""
    log_area = F.log("floor_area_sqm")
    features = (
        F.log("resale_price") - log_area,
        log_area,
        F.col("lease_commence_date").cast("double"),
    )
    points = (
        filter_valid_leases(sales)
        .select("record_id", *features)
        .toDF("record_id", *FEATURE_COLUMNS)
    )
    stat_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURE_COLUMNS
    ]
    stats = points.agg(*stat_exprs).first()
    return points.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                FEATURE_COLUMNS, stats, strict=True
            )
        }
    )


def _limit_partition_size(points: DataFrame) -> DataFrame:
    """Repartition ``points`` if any partition has more than ``POINTS_PER_TASK`` rows."""
    partition_sizes_df = points.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_size = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (max_partition_size or 0) <= POINTS_PER_TASK:
        return points
    return points.repartition(
        compute_num_partitions(points.sparkSession, n_rows, POINTS_PER_TASK),
        "record_id",
        *FEATURE_COLUMNS,
    )


def _fit_centres(points: DataFrame, count: int, seed: int) -> list[list[float]]:
    """Fit a coarse k-means model, then refine the centroids until ``SETTLED_SHARE`` of assignments are stable.

    Every iteration that reassigns a sale lowers the error, so the loop terminates without an iteration limit.
    """
    features_df = points.select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
    )
    coarse_model = KMeans(
        k=count, seed=seed, maxIter=2**31 - 1, tol=COARSE_FIT_TOLERANCE
    ).fit(features_df)
    centroids = [centroid.tolist() for centroid in coarse_model.clusterCenters()]
    clusters = _summarize_clusters(points, centroids, centroids)
    while True:
        if len(clusters) < count:
            # Too few non-empty clusters: seed a new one with the point farthest from its nearest centroid.
            centroids = [row.mean for row in clusters]
            farthest = (
                points.withColumn("gap", _find_nearest_centroid(centroids).gap)
                .orderBy(F.desc("gap"), *FEATURE_COLUMNS)
                .first()
            )
            if farthest.gap == 0:
                return centroids
            centroids.append([farthest[name] for name in FEATURE_COLUMNS])
            clusters = _summarize_clusters(points, centroids, centroids)
            continue
        new_centroids = [row.mean for row in clusters]
        clusters = _summarize_clusters(points, new_centroids, centroids)
        if sum(row.n_stayed for row in clusters) >= SETTLED_SHARE * sum(
            row.n for row in clusters
        ):
            return centroids
        centroids = new_centroids


def _summarize_clusters(
    points: DataFrame, centroids: list[list[float]], prev_centroids: list[list[float]]
) -> list[Row]:
    """Return each non-empty cluster's mean, size and count of points also assigned to it by ``prev_centroids``."""
    is_unchanged = _find_nearest_centroid(prev_centroids).segment == F.col("segment")
    clusters = points.withColumn(
        "segment", _find_nearest_centroid(centroids).segment
    ).groupBy("segment")
    # Clamp to [min, max] so that the mean of identical values is exact despite floating-point rounding.
    mean = F.array(
        *(
            F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))
            for name in FEATURE_COLUMNS
        )
    )
    summary_df = clusters.agg(
        mean.alias("mean"),
        F.count("*").alias("n"),
        F.count_if(is_unchanged).alias("n_stayed"),
    )
    return sorted(summary_df.collect())


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared distance to the nearest centroid (``gap``) and its index (``segment``)."""

    def squared_distance(centroid: list[float]) -> Column:
        offsets = [
            F.col(name) - coordinate
            for name, coordinate in zip(FEATURE_COLUMNS, centroid, strict=True)
        ]
        return sum_of(offset * offset for offset in offsets).alias("gap")

    candidates = [
        F.struct(squared_distance(centroid), F.lit(index).alias("segment"))
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))
