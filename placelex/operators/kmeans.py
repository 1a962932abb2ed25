"""k-means over sparse unit vectors with any number of features.

MLlib broadcasts dense centroids to every task, which does not scale to a vocabulary that grows with
the data. MLlib is therefore run on fixed-width hashed features. Exact iterations, with centroids
stored in a DataFrame, then correct the errors introduced by hash collisions.
"""

import math
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelex.operators.joins import join_lookup
from placelex.workspace import materialize, materialize_step

NUM_HASHED_FEATURES = 1 << 15
_EPSILON = 1e-12


def _fit_initial_clusters(
    vectors: DataFrame, k: int, width: int, seed: int
) -> DataFrame:
    hash_buckets = (
        vectors.groupBy("id", F.pmod(F.hash("feature"), F.lit(width)).alias("slot"))
        .agg(F.sum("value").alias("value"))
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(slot, value))) AS slots"))
    )
    # JSON is the only way to build a sparse MLlib vector from arrays without leaving the JVM.
    vector_struct = F.expr(f"""named_struct('vector', named_struct(
        'type', 0, 'size', {width}, 'indices', slots.slot, 'values', slots.value))""")
    parsed = F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )
    hashed = materialize(hash_buckets.select("id", parsed["vector"].alias("features")))
    if hashed.isEmpty():
        return hashed.selectExpr("id", "0 AS cluster")
    # The block solver fails if there are fewer distinct vectors than clusters.
    model = KMeans(k=k, seed=seed, solver="row", predictionCol="cluster").fit(hashed)
    return materialize(model.transform(hashed).select("id", "cluster"))


def _compute_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster").agg(F.count("*").alias("size"))
    return (
        join_lookup(
            vectors, assignments.join(F.broadcast(cluster_sizes), "cluster"), "id"
        )
        .groupBy("cluster", "feature")
        .agg(F.expr("sum(value / size) AS mean"))
    )


def _compute_centroid_distances(
    vectors: DataFrame, assignments: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Compute each vector's squared ``distance`` to its centroid and its ``nearest`` cluster."""
    squared_norms = dict(
        centroids.groupBy("cluster").agg(F.expr("sum(mean * mean)")).take(k)
    )

    def squared_distance_to(cluster: int) -> Column:
        dot_product = F.expr(f"sum(if(cluster = {cluster}, value * mean, 0))")
        return F.greatest(
            1 + squared_norms.get(cluster, math.inf) - 2 * dot_product, F.lit(0.0)
        )

    current_distance = F.get("distances", "cluster")
    min_distance = F.array_min("distances")
    closer_cluster = F.when(
        min_distance < current_distance - _EPSILON,
        F.array_position("distances", min_distance) - 1,
    )
    return (
        join_lookup(vectors, centroids, "feature")
        .groupBy("id")
        .agg(F.array(*map(squared_distance_to, range(k))).alias("distances"))
        .join(assignments, "id")
        .withColumns(
            {
                "distance": current_distance,
                "nearest": F.coalesce(closer_cluster.cast("int"), "cluster"),
            }
        )
        .drop("distances")
    )


def cluster_unit_vectors(
    vectors: DataFrame,
    k: int,
    tolerance: float = 0.01,
    width: int = NUM_HASHED_FEATURES,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return assignments ``(id, cluster, distance)`` and centroids ``(cluster, feature, mean)``.

    ``distance`` is squared. At most a ``tolerance`` fraction of vectors is closer to a centroid
    other than its own. All ``k`` clusters are non-empty given at least ``k`` distinct vectors.
    """
    vectors = materialize(vectors)
    assignments = _fit_initial_clusters(vectors, k, width, seed)
    for step in count(1):
        centroids = materialize(_compute_centroids(vectors, assignments))
        distances = materialize_step(
            _compute_centroid_distances(vectors, assignments, centroids, k), step
        )
        agg_exprs = (
            F.expr("count(*) AS size"),
            F.expr("count_if(nearest != cluster) AS leaving"),
        )
        cluster_stats = distances.groupBy("cluster").agg(*agg_exprs).take(k)
        if sum(c.leaving for c in cluster_stats) > tolerance * sum(
            c.size for c in cluster_stats
        ):
            assignments = distances.selectExpr("id", "nearest AS cluster")
            continue

        # Reseed an empty cluster with the vector farthest from its assigned centroid.
        empty_clusters = set(range(k)) - {c.cluster for c in cluster_stats}
        reseed_candidates = distances.filter(F.col("distance") > _EPSILON)
        farthest = (
            reseed_candidates.orderBy(F.desc("distance"), "id").first()
            if empty_clusters
            else None
        )
        if farthest is None:
            return distances.drop("nearest"), centroids
        updated_cluster = F.when(
            F.col("id") == farthest.id, min(empty_clusters)
        ).otherwise(F.col("cluster"))
        assignments = distances.select("id", updated_cluster.alias("cluster"))
