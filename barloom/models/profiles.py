"""K-means clustering of symbols by intraday volume profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.intraday import NUM_PROFILE_SLOTS, filter_session_bars
from barloom.workspace import materialize, run_concurrently

# K-means finds a local optimum, so keep the best of several initializations. Each runs until assignments converge.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 300


def build_volume_profiles(rows: DataFrame) -> DataFrame:
    """Build a ``profile`` for each symbol with session volume: the fraction of that volume in each 15-minute slot."""
    slot_volumes = [
        F.sum(F.when(F.col("slot") == slot, F.col("volume")).otherwise(0))
        for slot in range(NUM_PROFILE_SLOTS)
    ]
    session_volume = F.col("session_volume")
    return (
        filter_session_bars(rows)
        .groupBy("symbol")
        .agg(
            F.sum("volume").alias("session_volume"),
            F.array(*slot_volumes).alias("volumes"),
        )
        .filter(session_volume > 0)
        .select(
            "symbol",
            session_volume,
            F.transform("volumes", lambda volume: volume / session_volume).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a zero-based ``cluster`` ID. Fewer clusters are returned only if there are too few distinct profiles."""
    points = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if points.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))

    params = dict(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
        predictionCol="cluster",
    )
    fit_jobs = [
        partial(KMeans(seed=seed, **params).fit, points)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(profiles.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size as ``symbols`` and its centroid as ``mean_profile``."""
    centroid = F.array(
        *[F.avg(F.col("profile")[slot]) for slot in range(NUM_PROFILE_SLOTS)]
    )
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("symbols"), centroid.alias("mean_profile")
    )


def distances_to_centroid(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each symbol's cluster and its Euclidean ``distance`` to that cluster's centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    # Safe to broadcast: one row per cluster, regardless of the number of symbols.
    joined = clustered.join(F.broadcast(centroids), "cluster")
    return joined.select(
        "symbol", "session_volume", "cluster", distance.alias("distance")
    )
