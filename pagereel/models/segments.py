"""Audience segmentation with k-means over popularity, vote count and rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.functions.numbers import is_valid_popularity, is_valid_rating
from pagereel.scratch import materialize


def segment_movies(catalog: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return ``id`` and ``segment`` for each movie with a valid popularity, vote count and rating.

    Popularity and vote count are log-transformed, and all three features are standardised. K-means is fitted
    on the distinct points, weighted by movie count. Each movie is then assigned to the nearest centroid.
    """
    is_valid = (
        is_valid_popularity(F.col("popularity"))
        & (F.col("vote_count") >= 0)
        & is_valid_rating(F.col("vote_average"))
    )
    movies = catalog.filter(is_valid)
    features = [F.log1p("popularity"), F.log1p("vote_count"), F.col("vote_average")]
    stats = movies.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_features:
        return movies.select("id", F.lit(0).alias("segment"))

    point_counts = movies.groupBy(F.array(*scaled_features).alias("point")).agg(
        F.count("*").alias("movies")
    )
    # K-means samples its initial centroids per partition, so sort the rows for reproducible results.
    sorted_points = point_counts.sortWithinPartitions("point")
    points = materialize(
        sorted_points.select(array_to_vector("point").alias("features"), "movies")
    )
    model = KMeans(
        k=num_segments, weightCol="movies", maxIter=100, tol=0.005, seed=1
    ).fit(points)

    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        ]
    )
    nearest_idx = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    return movies.withColumn("distances", distances).select(
        "id", nearest_idx.alias("segment")
    )
