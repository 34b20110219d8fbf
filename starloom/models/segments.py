"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import eager_checkpoint, written

MEASURES = ("recency_days", "frequency", "monetary")


def assign_segments(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add ``segment`` using k-means on the standardised log :data:`MEASURES`. Segment 0 has the lowest mean spend."""
    rfm_df = written(rfm_df)
    features = _standardise_features(rfm_df)
    centroids = _fit_centroids(rfm_df, features, num_segments)
    distances = F.array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    cluster = F.array_position(distances, F.array_min(distances))
    cluster_spend = (
        rfm_df.groupBy(cluster.alias("place"))
        .agg(F.avg("monetary").alias("spend"))
        .collect()
    )
    ranking = [
        row.place
        for row in sorted(cluster_spend, key=lambda row: (row.spend, row.place))
    ]
    return rfm_df.withColumn(
        "segment",
        F.array_position(F.lit(ranking).cast("array<long>"), cluster).cast("int") - 1,
    )


def _standardise_features(rfm_df: DataFrame) -> list[Column]:
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(F.log1p(name)))
        for name in MEASURES
    ]
    means, stddevs = rfm_df.agg(
        F.array(*(F.avg(F.log1p(name)) for name in MEASURES)), F.array(*stddevs)
    ).first()
    stats = zip(MEASURES, means, stddevs)
    return [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in stats
    ]


def _fit_centroids(
    rfm_df: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Fit k-means on the distinct feature vectors, weighted by customer count, and return the centroids."""
    point_counts = rfm_df.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("buyers")
    )
    points = eager_checkpoint(
        point_counts.select(array_to_vector(F.col("point")).alias("features"), "buyers")
    )
    if len(first_rows := points.take(k + 1)) <= k:
        return [row.features.toArray().tolist() for row in first_rows] or [
            [0.0] * len(features)
        ]
    # Each initialisation step almost certainly finds a new point, so even tiny inputs populate every cluster.
    k_means = KMeans(
        k=k, weightCol="buyers", initSteps=k, tol=0.01, maxIter=100, seed=1
    )
    return [centroid.tolist() for centroid in k_means.fit(points).clusterCenters()]
