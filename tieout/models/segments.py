"""Cluster accounts into segments by reconciliation behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lag,
    lit,
)

from tieout.functions.windows import day_ordered_window
from tieout.rules import Rules
from tieout.sources.workspace import materialize

FEATURES = ["unmatched_share", "flip_share", "coverage"]
_SEEDS = range(1, 6)


def reconciliation_profiles(differences: DataFrame, rules: Rules) -> DataFrame:
    """Compute the unmatched rate, match state transition rate and bank reporting coverage per account number."""
    matched = col("matched")
    row_count = count("*")
    return (
        differences.withColumn(
            "flipped",
            matched != lag(matched).over(day_ordered_window("account_number")),
        )
        .groupBy("account_number")
        .agg(
            (count_if(~matched) / row_count).alias("unmatched_share"),
            (count_if("flipped") / row_count).alias("flip_share"),
            (row_count / rules.period_days).alias("coverage"),
        )
    )


def segment_accounts(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each profile a k-means ``segment``, numbered in ascending order of the centroid's unmatched rate."""
    profiles = materialize(profiles)
    # Features are ratios of day counts, so the number of distinct points is bounded by period length, not account count.
    points = materialize(profiles.groupBy(*FEATURES).count().orderBy(*FEATURES))
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return profiles.withColumn("segment", lit(0))

    training_df = points.withColumn("features", array_to_vector(array(*FEATURES)))
    for seed in _SEEDS:
        model = KMeans(k=num_segments, weightCol="count", seed=seed, maxIter=100).fit(
            training_df
        )
        cluster_id = _nearest_centroid(
            sorted(centroid.tolist() for centroid in model.clusterCenters())
        )
        # K-means occasionally leaves a cluster empty; if so, retry with the next seed.
        if points.select(cluster_id).distinct().count() == num_segments:
            break
    return profiles.withColumn("segment", cluster_id)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2
            for name, value in zip(FEATURES, centroid, strict=True)
        )

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
