"""Cluster advertisers into segments by the hourly distribution of their product views."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from shelfrank.learning.model_folder import ModelFolder
from shelfrank.plans.branches import run_for_each
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import filter_active

HOURS = range(24)
NUM_SEGMENTS = 4
MIN_VIEWS = 50
NUM_KMEANS_RUNS = 3


def build_hourly_profiles(
    views_df: DataFrame, advertisers_df: DataFrame, min_views: int
) -> DataFrame:
    """Build a ``profile`` of hourly view shares per active advertiser reaching ``min_views``."""
    hourly_shares = [count_if(col("hour") == hour) / count("*") for hour in HOURS]
    profiles_df = (
        views_df.withColumn("hour", F.hour("logged_at"))
        .groupBy("advertiser_id")
        .agg(count("*").alias("views"), array(*hourly_shares).alias("profile"))
    )
    return filter_active(profiles_df.filter(col("views") >= min_views), advertisers_df)


def segment_advertisers(
    views_df: DataFrame,
    advertisers_df: DataFrame,
    folder: ModelFolder,
    num_segments: int = NUM_SEGMENTS,
    min_views: int = MIN_VIEWS,
) -> DataFrame:
    """Assign each advertiser a ``segment`` and its Euclidean ``distance`` from the centroid.

    The centroids, which show when a segment's rankings need to be fresh, are saved in ``folder``.
    """
    clustered_df = _assign_segments(
        materialize(build_hourly_profiles(views_df, advertisers_df, min_views)),
        num_segments,
    )
    centroid = array(*(avg(col("profile")[hour]) for hour in HOURS))
    centroids_df = folder.save(
        "mean_profiles", clustered_df.groupBy("segment").agg(centroid.alias("mean"))
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(centroids_df, "segment").select(
        "advertiser_id", "views", "segment", distance.alias("distance")
    )


def _assign_segments(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    """Assign segments from the best of several k-means runs, as one can hit a local optimum."""
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    models_by_seed = run_for_each(
        profiles_df.sparkSession,
        range(NUM_KMEANS_RUNS),
        lambda seed: KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-9).fit(
            features_df
        ),
    )
    best_model = min(
        models_by_seed.values(), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(features_df).select(
        *profiles_df.columns, col("prediction").alias("segment")
    )
