"""City name normalization, missing city backfill and fallbacks for sparse cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions import geo
from placelex.functions.text import city_key, legacy_city_key
from placelex.operators.joins import join_lookup
from placelex.operators.nearest import nearest_place
from placelex.operators.ranking import ranking_order, get_most_frequent_values, top_k
from placelex.plans.words import with_city_key
from placelex.sources.tables import Tables
from placelex.workspace import materialize

BACKFILL_RADIUS_METRES = 25_000
FALLBACK_RADIUS_METRES = 50_000
MIN_LISTINGS = 10
MAX_EDIT_DISTANCE = 2
_STATE_CODE_PATTERN = r"[ ,]+[a-z]{2}\z"


def backfill_cities(
    listings: DataFrame, radius_metres: int = BACKFILL_RADIUS_METRES
) -> DataFrame:
    """Infer ``(row_id, city, metres)`` for listings with no city; nulls if no venue is in range."""
    venue_coords = ("longitude", "lattitude")
    group_coords = ("group_lon", "group_lat")
    candidates = with_city_key(
        listings.filter(geo.is_valid_coordinate(*venue_coords))
    ).select(
        geo.to_cartesian(*venue_coords).alias("place"), F.col("city").alias("label")
    )
    missing_city = listings.filter(city_key("city").isNull()).select(
        "row_id",
        F.when(
            geo.is_valid_coordinate(*group_coords), geo.to_cartesian(*group_coords)
        ).alias("origin"),
    )
    nearest = nearest_place(missing_city.dropna(), candidates, radius_metres)
    backfilled = join_lookup(missing_city, nearest, "origin", "left")
    return backfilled.selectExpr("row_id", "label AS city", "metres")


def map_city_spellings(listings: DataFrame) -> DataFrame:
    """Return ``(city_raw, city_key, legacy_key, listings, display_name)`` for each spelling."""
    spellings = (
        listings.filter("city IS NOT NULL")
        .groupBy("city")
        .count()
        .select("city", city_key("city"), legacy_city_key("city"), "count")
        .toDF("city_raw", "city_key", "legacy_key", "listings")
    )
    top_spellings = top_k(
        spellings, ["city_key"], ranking_order("listings", "city_raw"), 1
    )
    display_names = top_spellings.selectExpr("city_key", "city_raw AS display_name")
    mapping = join_lookup(spellings, display_names, "city_key", "left")
    return mapping.select(*spellings.columns, "display_name")


def _count_listings_by_city(city_listings: DataFrame) -> DataFrame:
    return city_listings.groupBy("city").agg(F.count("*").alias("listings"))


def propose_merges(listings: DataFrame) -> DataFrame:
    """Return ``(city, merge_into, reason, listings, support)`` for variants of a larger city's key.

    Name similarity alone is not enough, since distinct cities can have similar names. More than
    half of a key's listings must also come from groups whose most frequent city is the merge
    target. ``support`` is the number of those listings.
    """
    city_listings = materialize(with_city_key(listings).select("city", "group_id"))
    city_counts = _count_listings_by_city(city_listings)
    primary_cities = get_most_frequent_values(
        city_listings, "group_id", "city"
    ).selectExpr("group_id", "city AS merge_into")
    pairs = (
        join_lookup(
            city_listings.groupBy("city", "group_id").count(),
            primary_cities,
            "group_id",
        )
        .groupBy("city", "merge_into")
        .agg(F.sum("count").alias("support"))
    )
    has_state_code = F.regexp_replace("city", _STATE_CODE_PATTERN, "") == F.col(
        "merge_into"
    )
    is_typo = F.levenshtein("city", "merge_into", MAX_EDIT_DISTANCE) > 0
    candidates = pairs.withColumn(
        "reason", F.when(has_state_code, "state_code").when(is_typo, "typo")
    )
    return (
        join_lookup(
            candidates.dropna(),
            city_counts.toDF("merge_into", "listings_there"),
            "merge_into",
        )
        .join(city_counts, "city")
        .filter("listings_there > listings AND 2 * support > listings")
        .select("city", "merge_into", "reason", "listings", "support")
    )


def find_fallback_cities(
    listings: DataFrame,
    enough: int = MIN_LISTINGS,
    radius_metres: int = FALLBACK_RADIUS_METRES,
) -> DataFrame:
    """Return ``(city, listings, fallback_city, metres)`` for cities with under ``enough`` listings.

    The distance between two cities is the minimum distance between their venues. The fallback
    columns are null if no city with enough listings is in range.
    """
    city_listings = with_city_key(listings)
    city_counts = materialize(_count_listings_by_city(city_listings))
    is_sparse = F.col("listings") < enough
    with_coords = city_listings.filter(
        geo.is_valid_coordinate("longitude", "lattitude")
    )
    venues = with_coords.select(
        "city", geo.to_cartesian("longitude", "lattitude").alias("origin")
    ).distinct()
    venues = materialize(join_lookup(venues, city_counts, "city"))

    candidates = venues.filter(~is_sparse).selectExpr(
        "origin AS place", "city AS label"
    )
    nearest = (
        join_lookup(
            venues,
            nearest_place(venues.filter(is_sparse), candidates, radius_metres),
            "origin",
        )
        .groupBy("city")
        .agg(F.min(F.struct("metres", "label")).alias("best"))
    )
    fallbacks = city_counts.filter(is_sparse).join(nearest, "city", "left")
    return fallbacks.selectExpr(
        "city", "listings", "best.label AS fallback_city", "best.metres"
    )


def missing_city_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill missing cities from the nearest venue within 25 km of the group's location."""
    return backfill_cities(Tables(spark, tables_dir).listings())


def city_key_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each city spelling to its key, its legacy key in older stores and its display name.

    The display name is the most frequent spelling for the key.
    """
    return map_city_spellings(Tables(spark, tables_dir).listings())


def city_spelling_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find city keys that split a larger city's ranking because of a typo or state code suffix."""
    return propose_merges(Tables(spark, tables_dir).listings())


def sparse_city_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest fallback city within 50 km for each city with fewer than ten listings."""
    return find_fallback_cities(Tables(spark, tables_dir).listings())
