"""Cluster funds by return profile, as an alternative to manually assigned sectors."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    from_json,
    get,
    lit,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from monthwise.errors import MonthwiseError
from monthwise.functions.binding import with_pushdown_barrier, let
from monthwise.functions.statistics import share
from monthwise.plans.research.lookalikes import RECENT_MONTHS, fund_profiles
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.tables import Source

MAX_ITERATIONS = 300
MAX_RESTARTS = 10
# A clustering has converged if at most this share of funds is closer to another cluster's centroid
# by more than the tolerance.
MAX_MISPLACED_SHARE = 0.01
DISTANCE_TOLERANCE = 1e-6


def fund_clusters(
    spark: SparkSession,
    source: Source,
    *,
    n_clusters: int = 8,
    n_months: int = RECENT_MONTHS,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on standardised returns and return each fund's cluster and centroid distance.

    Fewer than ``n_clusters`` clusters are produced only if there are fewer distinct return
    profiles. Convergence is verified, and ``MonthwiseError`` is raised if no restart converges.
    """
    standardised = transform("profile", lambda x: x * math.sqrt(n_months - 1)).alias(
        "scores"
    )
    funds = checkpoint_to_scratch(
        fund_profiles(spark, source, n_months).select("ticker", standardised)
    )
    k = min(n_clusters, funds.select(xxhash64("scores")).distinct().count())
    if k == 0:
        return funds.select(
            "ticker", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )

    for restart in range(MAX_RESTARTS):
        distances = _centroid_distances(_fit_centroids(funds, k, seed, restart))
        nearest = let(
            distances, lambda dists: array_position(dists, array_min(dists)) - 1
        )
        assigned = funds.withColumn(
            "cluster_id", with_pushdown_barrier(nearest.cast("int"))
        )
        mean_expr = vector_to_array(Summarizer.mean(array_to_vector("scores")))
        means = [
            mean
            for _, mean in sorted(
                assigned.groupBy("cluster_id").agg(mean_expr).collect()
            )
        ]
        with_distances = assigned.withColumn(
            "distances", with_pushdown_barrier(_centroid_distances(means))
        )
        distance = get("distances", "cluster_id")
        misplaced_share = share(distance > array_min("distances") + DISTANCE_TOLERANCE)
        if (
            len(means) == k
            and with_distances.agg(misplaced_share).first()[0] <= MAX_MISPLACED_SHARE
        ):
            return with_distances.select(
                "ticker", "cluster_id", distance.alias("distance")
            )
    raise MonthwiseError(
        f"k-means reached no fixed point with {k} clusters in {MAX_RESTARTS} starts"
    )


def _fit_centroids(
    funds: DataFrame, k: int, seed: int, restart: int
) -> list[list[float]]:
    """Fit k-means centroids. Each restart uses a new seed and doubles the iteration limit."""
    if k == 1:
        return [funds.first().scores]
    vectors = funds.select(array_to_vector("scores").alias("features"))
    kmeans = KMeans(
        k=k, maxIter=MAX_ITERATIONS << restart, tol=1e-9, initSteps=2 + restart
    )
    model = kmeans.setSeed(seed + restart).fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def _centroid_distances(centres: list[list[float]]) -> Column:
    return transform(
        from_json(lit(json.dumps(centres)), "array<array<double>>"), _distance
    )


def _distance(centre: Column) -> Column:
    squared_diffs = zip_with(
        "scores", centre, lambda score, mean: (score - mean) * (score - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
