"""Unsupervised outlier detection for hosts that deviate from normal client behaviour."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    desc,
    expr,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    when,
)

from logwake.models.features import (
    behaviour_features,
    host_activity,
    with_scaled_features,
)
from logwake.primitives.ranking import with_rank
from logwake.sources.scratch import checkpoint

# Added to the covariance diagonal, since a feature may have zero variance among normal hosts.
VARIANCE_FLOOR = 0.05
REFITS = 2
BENIGN_FEATURES = ("reads_robots_txt",)


@dataclass(frozen=True)
class Profile:
    """The mean and covariance of the ``features`` of a set of hosts."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, hosts: DataFrame, dim: int) -> "Profile":
        """Estimate the mean and covariance of ``dim`` features in a single aggregation."""
        value = F.col("value")
        products = array(
            *(avg(value * F.col("features")[index]) for index in range(dim))
        )
        moments = (
            hosts.select("features", posexplode("features").alias("index", "value"))
            .groupBy("index")
            .agg(avg(value), products)
        )
        mean = np.zeros(dim)
        mean_products = np.zeros((dim, dim))
        for index, *row in moments.collect():
            mean[index], mean_products[index] = row
        return cls(
            mean, mean_products - np.outer(mean, mean) + VARIANCE_FLOOR * np.eye(dim)
        )

    def distance(self) -> Column:
        """Return a host's Mahalanobis distance from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        return sqrt(sum(self._centred_dot(weights) ** 2 for weights in whitening))

    def deviations(self) -> list[Column]:
        """Return the z-score of each of a host's features."""
        return [
            self._centred_dot(row) for row in np.diag(np.diag(self.covariance) ** -0.5)
        ]

    def _centred_dot(self, weights: np.ndarray) -> Column:
        terms = [
            f"features[{index}] * {weight}D"
            for index, weight in enumerate(weights)
            if weight
        ]
        return expr(" + ".join(terms)) - float(weights @ self.mean)


def unusual_hosts(requests: DataFrame, normal_share: float = 0.75) -> DataFrame:
    """Rank all hosts by their distance from a baseline profile, most anomalous first.

    The baseline is iteratively refitted on the ``normal_share`` of hosts closest to it, so a large
    group of scanners cannot contaminate it. ``reason`` names the feature with the largest absolute
    z-score. ``reason_rank`` ranks hosts within each reason, so a large number of uptime monitors
    does not hide the worst scanner.
    """
    features = {
        name: col
        for name, col in behaviour_features().items()
        if name not in BENIGN_FEATURES
    }
    activity = checkpoint(host_activity(requests))
    metrics = ["requests", "paths", "not_found", "bytes"]
    hosts = checkpoint(
        with_scaled_features(activity, features).select("host", *metrics, "features")
    )
    profile = Profile.fit(hosts, len(features))
    for _ in range(REFITS):
        cutoff = hosts.agg(percentile_approx(profile.distance(), normal_share)).first()[
            0
        ]
        profile = Profile.fit(
            hosts.filter(profile.distance() <= lit(cutoff)), len(features)
        )
    reasons = (
        struct(
            F.abs(z_score).alias("size"),
            when(z_score > 0, f"high {name}").otherwise(f"low {name}").alias("reason"),
        )
        for name, z_score in zip(features, profile.deviations())
    )
    scored = hosts.select(
        "host",
        profile.distance().alias("score"),
        greatest(*reasons).reason.alias("reason"),
        *metrics,
    )
    order_by = [desc("score"), "host"]
    by_reason = with_rank(scored, ["reason"], order_by).withColumnRenamed(
        "rank", "reason_rank"
    )
    ranked = with_rank(by_reason, [], order_by)
    return ranked.select("rank", "host", "score", "reason", "reason_rank", *metrics)
