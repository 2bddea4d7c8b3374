"""Cluster hosts into segments with similar behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, ln, log1p

from logwake.models.features import host_activity, with_scaled_features
from logwake.sources.scratch import checkpoint


def host_segments(requests: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each host's totals and 0-based ``segment``, from k-means on traffic volume and mix."""
    summary_cols = ["host", "requests", "paths", "bytes", "not_found", "page_views"]
    hosts = checkpoint(host_activity(requests).select(summary_cols))
    if hosts.isEmpty():
        return hosts.withColumn("segment", lit(0))
    features = {
        "requests": ln("requests"),
        "paths": ln("paths"),
        "bytes": log1p("bytes"),
        "not_found_share": col("not_found") / col("requests"),
        "page_view_share": col("page_views") / col("requests"),
    }
    scaled = with_scaled_features(hosts, features)
    vectors = scaled.withColumn("features", array_to_vector(col("features")))
    # Unlike the block solver, the row solver handles fewer distinct hosts than clusters.
    k_means = KMeans(k=segments, seed=seed, tol=0.01, maxIter=40, solver="row")
    clustered = k_means.fit(vectors).transform(vectors)
    return clustered.select(*summary_cols, col("prediction").alias("segment"))
