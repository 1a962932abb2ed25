"""Similarity search for cities and groups."""

from pyspark.sql import DataFrame, SparkSession

from placelex.functions.phrases import StopList
from placelex.operators.similar_sets import find_similar_sets
from placelex.operators.vectors import find_cosine_neighbors
from placelex.plans.words import NAME_FIELDS, explode_keywords, weigh_city_words
from placelex.sources.tables import Tables

MIN_GROUP_JACCARD = 0.4


def find_similar_cities(listings_df: DataFrame, stop_list: StopList) -> DataFrame:
    """Return ``(city, rank, other_city, similarity)`` by cosine similarity of name-word weights."""
    city_vectors_df = weigh_city_words(listings_df, stop_list, NAME_FIELDS).toDF(
        "id", "feature", "value"
    )
    return find_cosine_neighbors(city_vectors_df).toDF(
        "city", "rank", "other_city", "similarity"
    )


def find_similar_groups(
    listings_df: DataFrame, stop_list: StopList, threshold: float = MIN_GROUP_JACCARD
) -> DataFrame:
    """Return ``(group_id, other_group_id, jaccard)`` based on event and group name keywords."""
    group_listings_df = listings_df.filter("group_id IS NOT NULL")
    keywords_df = explode_keywords(
        group_listings_df, stop_list, "event_name", "group_name"
    )
    matches_df = find_similar_sets(
        keywords_df.selectExpr("group_id AS id", "word AS item"), threshold
    )
    return matches_df.toDF("group_id", "other_group_id", "jaccard")


def similar_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six most similar cities per city, by cosine similarity of name-word weights."""
    return find_similar_cities(*Tables(spark, tables_dir).corpus())


def approx_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return up to six matches per group with a name-keyword Jaccard similarity of at least 0.4.

    Every returned pair is verified. The false negative rate is a few per thousand for pairs near
    the threshold and negligible for the rest.
    """
    return find_similar_groups(*Tables(spark, tables_dir).corpus())
