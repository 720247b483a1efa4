"""Museum segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.skew import skew_join
from vitrina.schema.domains import ISO_WEEKDAYS, TICKET_TYPES
from vitrina.schema.tables import TICKETS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.scratch import checkpoint, checkpoint_with_count

_FEATURE_CONDITIONS = [
    *(f"weekday(fecha_hora_ticket) + 1 = {day}" for day in ISO_WEEKDAYS),
    *(f"tipo_ticket = '{ticket_type}'" for ticket_type in TICKET_TYPES),
]
_NUM_RESTARTS = 4


def segment_museums(
    spark: SparkSession, source: Source, n_clusters: int = 4
) -> DataFrame:
    """Cluster museums by their share of tickets per weekday and per ticket type.

    Uses the lowest-cost result of several k-means runs. ``segment`` is the lowest museum id in a
    cluster, and ``distance`` is the Euclidean distance from a museum to its cluster's centroid.
    """
    shares_sql = ", ".join(
        f"count_if({condition}) / count(*)" for condition in _FEATURE_CONDITIONS
    )
    tickets = Dataset(spark, source).stored(TICKETS)
    museums = checkpoint(
        tickets.groupBy("id_museo").agg(
            F.count("*").alias("n_tickets"), F.expr(f"array({shares_sql}) AS profile")
        )
    )
    profiles, n_profiles = checkpoint_with_count(
        museums.groupBy("profile").agg(
            F.count("*").alias("weight"), F.min("id_museo").alias("id")
        )
    )
    if n_profiles > n_clusters:
        clustered = _cluster_profiles(profiles, n_clusters)
    else:
        clustered = _measured(profiles.withColumn("cluster", F.col("id")))
    segments = clustered.select("profile", "segment", "distance")
    return skew_join(museums, segments, ["profile"], "inner").drop("profile")


def _cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int):
        return KMeans(
            k=n_clusters, seed=seed, weightCol="weight", predictionCol="cluster"
        ).fit(features)

    models = map_concurrently(profiles.sparkSession, fit_kmeans, range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered, n_nonempty = checkpoint_with_count(
        _measured(best_model.transform(features)), "id = segment"
    )

    # K-means can leave clusters empty. Fill each with the profile farthest from its centroid.
    for new_cluster_id in range(n_nonempty - n_clusters, 0):
        outlier_id = clustered.agg(F.max_by("id", F.struct("distance", "id"))).scalar()
        cluster = F.when(F.col("id") == outlier_id, new_cluster_id).otherwise(
            F.col("cluster")
        )
        clustered = checkpoint(_measured(clustered.withColumn("cluster", cluster)))
    return clustered


def _measured(profiles: DataFrame) -> DataFrame:
    """Add each clustered profile's ``segment`` and its ``distance`` from the cluster centroid."""
    profiles = profiles.select("profile", "weight", "id", "cluster")
    means_sql = ", ".join(
        f"sum(profile[{i}] * weight) / sum(weight)"
        for i in range(len(_FEATURE_CONDITIONS))
    )
    centroids = profiles.groupBy("cluster").agg(
        F.min("id").alias("segment"), F.expr(f"array({means_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in range(len(_FEATURE_CONDITIONS))
    )
    return skew_join(profiles, centroids, ["cluster"], "inner").selectExpr(
        *profiles.columns, "segment", f"sqrt({squared_distance_sql}) AS distance"
    )
