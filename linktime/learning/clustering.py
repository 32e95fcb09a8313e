"""K-means clustering of links by their daily profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    desc,
    lit,
    sqrt,
    when,
    zip_with,
)

from linktime.operators.split import SEED
from linktime.sources.scratch import materialize

DEFAULT_NUM_CLUSTERS = 8

_MAX_ITERATIONS = 40


def cluster_profiles(
    profiles: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster links by ``profile``, adding ``cluster_id`` and the ``distance`` to the centroid.

    Produces ``k`` clusters, or one per distinct profile if there are fewer than ``k``.
    """
    profiles = materialize(profiles, "profiles")
    distinct_profiles = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    if len(distinct_profiles) <= k:
        sorted_profiles = lit(sorted(distinct_profiles)).cast("array<array<double>>")
        position = array_position(sorted_profiles, col("profile")).cast("int")
        return profiles.withColumns({"cluster_id": position - 1, "distance": lit(0.0)})

    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id")
    model = kmeans.fit(features_df)
    clustered_df = model.transform(features_df).drop("features")
    cluster_sizes = dict(enumerate(model.summary.clusterSizes))
    for cluster_id in range(k):
        if not cluster_sizes.get(cluster_id):
            clustered_df = _fill_empty_cluster(clustered_df, cluster_id)
    return _with_centroid_distances(clustered_df)


def _fill_empty_cluster(df: DataFrame, cluster_id: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to a cluster that k-means left empty."""
    clusters_df = df.groupBy("cluster_id").agg(
        (F.min("profile") < F.max("profile")).alias("mixed")
    )
    candidates_df = _with_centroid_distances(df).join(
        clusters_df.filter("mixed"), "cluster_id", "left_semi"
    )
    farthest_profile = (
        candidates_df.orderBy(desc("distance"), "profile").first().profile
    )
    assignment = when(col("profile") == lit(farthest_profile), cluster_id).otherwise(
        col("cluster_id")
    )
    return df.withColumn("cluster_id", assignment)


def _with_centroid_distances(df: DataFrame) -> DataFrame:
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of links.
    centroids_df = broadcast(df.groupBy("cluster_id").agg(centroid.alias("centre")))
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return df.join(centroids_df, "cluster_id").select(
        *df.columns, distance.alias("distance")
    )
