"""Cluster folders by their read distribution across lookback windows, so that each cluster can share a policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.times import WINDOW_DAYS, days_before, in_lookback_window
from tierscope.operators.requests import keyed_reads
from tierscope.sources.workspace import materialize

CLUSTERS = 5
SHARE_COLUMNS = tuple(f"share_{days}d" for days in WINDOW_DAYS[:-1])


def build_read_profiles(log: DataFrame, as_of: datetime) -> DataFrame:
    """For each folder read in the longest window, compute the fraction of those reads in each shorter window."""
    shares = [
        F.count_if(in_lookback_window("request_ts", as_of, days)) / F.count("*")
        for days in WINDOW_DAYS[:-1]
    ]
    reads_by_folder = keyed_reads(log, days_before(as_of, WINDOW_DAYS[-1])).groupBy(
        folder()
    )
    return reads_by_folder.agg(
        *[share.alias(name) for share, name in zip(shares, SHARE_COLUMNS)]
    )


def cluster_folder_read_profiles(
    log: DataFrame, as_of: datetime, k: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Assign each read profile a k-means `cluster`, numbered from 0 in order of increasing read recency."""
    profiles = materialize(build_read_profiles(log, as_of))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, solver="row").fit(features)
    recency_scores = [center.sum() for center in model.clusterCenters()]
    sorted_ids = sorted(range(len(recency_scores)), key=recency_scores.__getitem__)
    labels = F.lit(
        [sorted_ids.index(cluster_id) for cluster_id in range(len(sorted_ids))]
    )
    return model.transform(features).select(
        *profiles.columns, F.get(labels, "prediction").alias("cluster")
    )
