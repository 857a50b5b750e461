"""Cluster repos by event type distribution so that trends can be compared across similar repos."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.learning.evaluation import with_feature_vector
from upswell.scratch import materialize
from upswell.settings import DEFAULTS, TrendSettings

SHARE_COLUMNS = {
    "push_share": "pushes",
    "pull_request_share": "pull_requests",
    "issue_share": "issues",
    "star_share": "stars",
    "fork_share": "forks",
}


def cluster_repos(
    activity: DataFrame,
    output_dir: str,
    settings: TrendSettings = DEFAULTS,
    max_clusters: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return the event type shares and k-means cluster of each repo with at least ``min_events`` in total.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is kept. Cluster sizes and centroids
    are written to ``centres`` under ``output_dir``, which must be a new directory.
    """
    events = F.sum("events_total")
    totals = activity.groupBy("repo_name").agg(
        events.alias("events"),
        *[
            (F.sum(count) / events).alias(share)
            for share, count in SHARE_COLUMNS.items()
        ],
    )
    profiles = materialize(totals.filter(F.col("events") >= settings.min_events))
    # Spark's k-means fails unless initialization finds k distinct points. Each initialization step finds at least one.
    k = profiles.select(*SHARE_COLUMNS).distinct().limit(max_clusters).count()
    clustered = profiles.withColumn("cluster", F.lit(0))
    if k > 1:
        features_df = with_feature_vector(
            profiles.withColumn("features", F.array(*SHARE_COLUMNS))
        )
        estimators = [
            KMeans(k=k, initSteps=k - 1, maxIter=100, seed=seed)
            for seed in range(num_runs)
        ]
        best_model = min(
            (kmeans.fit(features_df) for kmeans in estimators),
            key=lambda m: m.summary.trainingCost,
        )
        clustered = (
            best_model.transform(features_df)
            .drop("features")
            .withColumnRenamed("prediction", "cluster")
        )
    centroid = [F.avg(share).alias(share) for share in SHARE_COLUMNS]
    clustered.groupBy("cluster").agg(
        F.count("*").alias("repos"), *centroid
    ).write.parquet(f"{output_dir}/centres")
    return clustered
