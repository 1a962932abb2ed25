"""K-means clustering of cities by word weights."""

from pyspark.sql import DataFrame, SparkSession

from placelex.operators.kmeans import cluster_unit_vectors
from placelex.operators.vectors import normalize_vectors
from placelex.plans.words import NAME_FIELDS, weigh_city_words
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import resolve_output_folder

NUM_CLUSTERS = 8


def city_interest_clusters(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return each city's k-means cluster and its squared distance to the centroid.

    Features are word weights from the name fields, L2-normalized so that city size has no effect.
    The centroids are written to the ``centres`` table.
    """
    weights = weigh_city_words(*Tables(spark, tables_dir).corpus(), NAME_FIELDS)
    vectors = normalize_vectors(weights.toDF("id", "feature", "value"))
    assignments, centroids = cluster_unit_vectors(vectors, num_clusters)
    centroids = centroids.toDF("cluster", "word", "weight")
    write_table(centroids, resolve_output_folder(spark, output), "centres", ["cluster"])
    return assignments.toDF("city", "cluster", "distance")
