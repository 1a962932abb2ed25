"""Disambiguate distant places that share a city name and would otherwise share a ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions import geo
from placelex.functions.phrases import StopList
from placelex.operators.density import assign_proximity_clusters
from placelex.operators.joins import join_lookup
from placelex.operators.ranking import ranking_order, rank_within_groups
from placelex.plans.rankings.weighted import shown_words
from placelex.plans.words import compute_word_weights, with_city_key
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import materialize, resolve_output_folder

SAME_PLACE_METRES = 50_000


def cluster_listings_by_location(
    listings: DataFrame, radius_metres: float = SAME_PLACE_METRES
) -> DataFrame:
    """Return ``(row_id, city, place, longitude, lattitude)`` for each listing that has a city.

    A place is a single-linkage cluster of a city's listings, linked within ``radius_metres``.
    Places are numbered from 1 by descending size. Listings without valid coordinates are assigned
    to the largest place, with null coordinates.
    """
    city_listings = with_city_key(listings).select(
        "row_id", "city", "longitude", "lattitude"
    )
    has_valid_coords = geo.is_valid_coordinate("longitude", "lattitude")
    points = city_listings.filter(has_valid_coords).withColumn(
        "position", geo.to_cartesian("longitude", "lattitude")
    )
    clustered = materialize(
        assign_proximity_clusters(points, radius_metres, "city").drop("position")
    )
    cluster_stats = clustered.groupBy("city", "chain").agg(
        F.expr("count(*) n"), F.expr("min(row_id) first")
    )
    places = rank_within_groups(
        cluster_stats, ["city"], ranking_order("n", "first"), "place"
    )
    with_coords = join_lookup(clustered, places.select("chain", "place"), "chain").drop(
        "chain"
    )
    without_coords = city_listings.filter(~has_valid_coords).selectExpr(
        "row_id", "city", "1 AS place"
    )
    assignments = with_coords.unionByName(without_coords, allowMissingColumns=True)
    return assignments.select("row_id", "city", "place", "longitude", "lattitude")


def rank_place_words(
    listings: DataFrame, places: DataFrame, stops: StopList
) -> DataFrame:
    """Rank all words of each place by weight, returning ``(city, place, rank, word, weight)``."""
    place_listings = listings.join(
        places.selectExpr("row_id", "struct(city, place) AS site"), "row_id"
    )
    weights = compute_word_weights(place_listings, "site", stops).select(
        "site.*", "word", "weight"
    )
    ranked = rank_within_groups(
        weights, ["city", "place"], ranking_order("weight", "word")
    )
    return ranked.select("city", "place", "rank", "word", "weight")


def namesake_city_split(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Split each city name into places over 50 km apart, with their coordinates and top words."""
    listings, stops = Tables(spark, tables_dir).corpus()
    output = resolve_output_folder(spark, output)
    key_cols = ["city", "place"]
    places = write_table(
        cluster_listings_by_location(listings), output, "listing_places"
    )
    rankings = write_table(
        rank_place_words(listings, places, stops), output, "place_words", key_cols
    )
    first_coords_expr = "min(if(longitude IS NULL, NULL, struct(row_id, longitude, lattitude))) AS first"
    place_stats = places.groupBy(*key_cols).agg(
        F.count("*").alias("listings"), F.expr(first_coords_expr)
    )
    summary = place_stats.join(
        rankings.groupBy(*key_cols).agg(shown_words()), key_cols, "left"
    )
    return summary.fillna({"top_words": ""}).select(
        *key_cols, "listings", "first.longitude", "first.lattitude", "top_words"
    )
