"""User segmentation by k-means clustering of factor vectors."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.runtime.staging import cached

_VECTORS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8


def segment_users(users: DataFrame, k: int = 8, *, seed: int = 12345) -> DataFrame:
    """Cluster users with k-means and return `user_id`, `segment` and `distance` to its mean vector.

    Equal vectors share a segment, no segment is empty if there are at least k distinct vectors,
    and the result is independent of the input partitioning.
    """
    n_users, rank = users.agg(F.count("*"), F.max(F.size("features"))).first()
    if not n_users:
        return users.select(
            "user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    centres = _k_means(users, n_users, k, seed)
    while len(means := _segment_means(users, centres, rank)) < k:
        # Reinitialise an empty cluster with the vector farthest from its nearest centre.
        centres = [centres[segment] for segment in means]
        min_distance = F.array_min(_distances(centres)).alias("distance")
        farthest = (
            users.select(min_distance, "features")
            .orderBy(F.desc("distance"), "features")
            .first()
        )
        if farthest.distance == 0:
            means = dict(enumerate(means.values()))
            break
        centres.append(farthest.features)

    assigned = users.withColumn("segment", _nearest_centre(centres))
    distance = F.get(_distances(list(means.values())), "segment")
    return assigned.select("user_id", "segment", distance.alias("distance"))


def _k_means(users: DataFrame, n_users: int, k: int, seed: int) -> list[list[float]]:
    # Initial centres are sampled per partition, so partition and sort deterministically.
    n_partitions = max(math.ceil(n_users / _VECTORS_PER_PARTITION), _MIN_PARTITIONS)
    repartitioned = users.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    with cached(
        repartitioned.select(array_to_vector(F.col("features")).alias("features"))
    ) as points:
        model = KMeans(k=k, seed=seed).fit(points)
    return sorted(centre.round(9).tolist() for centre in model.clusterCenters())


def _distances(centres: list[list[float]]) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        diffs = (f"(features[{i}] - double('{x!r}'))" for i, x in enumerate(centre))
        return "sqrt({})".format(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})")


def _nearest_centre(centres: list[list[float]]) -> Column:
    distances = _distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _segment_means(
    users: DataFrame, centres: list[list[float]], rank: int
) -> dict[int, list]:
    """Return the mean vector of each non-empty segment, ordered by segment."""
    mean_vector = F.array([F.avg(F.col("features")[i]) for i in range(rank)])
    users_by_segment = users.groupBy(_nearest_centre(centres).alias("segment"))
    return dict(sorted(users_by_segment.agg(mean_vector).collect()))
