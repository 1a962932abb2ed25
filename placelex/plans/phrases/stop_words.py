"""Jobs that report stop word usage and suggest additions to the stop list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList
from placelex.functions.text import words
from placelex.plans.words import (
    ALL_FIELDS,
    deduplicate_with_counts,
    unpivot_text_fields,
    explode_keywords,
    with_city_key,
)
from placelex.sources.stop_list import read_stop_lines, build_stop_list
from placelex.sources.tables import Tables, repartition_small_scan
from placelex.workspace import resolve_output_folder

_HIT_COLUMNS = {
    "event_name": "in_names",
    "group_name": "in_groups",
    "description": "in_descriptions",
}


def count_stop_words(listings: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Count the occurrences of each stop word per text field, with zeros for unused words."""
    occurrences = (
        unpivot_text_fields(listings, ALL_FIELDS)
        .select(F.explode(words("text")).alias("word"), "field")
        .filter(build_stop_list(stop_lines).holds("word"))
    )
    all_stop_words = stop_lines.select(
        F.explode(words("word")).alias("word"), F.lit("").alias("field")
    )
    hit_counts = (
        F.count_if(F.col("field") == field).alias(name)
        for field, name in _HIT_COLUMNS.items()
    )
    return occurrences.unionByName(all_stop_words).groupBy("word").agg(*hit_counts)


def find_widespread_words(
    listings: DataFrame,
    stops: StopList,
    listing_divisor: int = 50,
    city_divisor: int = 4,
) -> DataFrame:
    """Find description keywords with a high document frequency.

    A keyword must occur in at least ``1 / listing_divisor`` of listings and ``1 / city_divisor`` of
    cities.
    """
    city_listings = with_city_key(listings)
    total_listings, total_cities = city_listings.agg(
        F.count("*"), F.count_distinct("city")
    ).first()
    doc_frequencies = (
        explode_keywords(
            deduplicate_with_counts(city_listings.select("city", "description")),
            stops,
            "description",
        )
        .groupBy("word")
        .agg(
            F.sum("copies").alias("listings"), F.count_distinct("city").alias("cities")
        )
    )
    return (
        doc_frequencies.filter(F.col("listings") * listing_divisor >= total_listings)
        .filter(F.col("cities") * city_divisor >= total_cities)
        .withColumn("listing_share", F.try_divide("listings", F.lit(total_listings)))
        .withColumn("city_share", F.try_divide("cities", F.lit(total_cities)))
    )


def stop_list_hits(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count each stop word's occurrences in event names, group names and descriptions.

    The stop list is exported in the text format its maintainers edit, then read back from there.
    """
    tables = Tables(spark, tables_dir)
    path = f"{resolve_output_folder(spark, output)}/stop_list"
    tables.read("stop_words").write.mode("overwrite").text(path)
    return count_stop_words(
        repartition_small_scan(tables.listings()), read_stop_lines(spark, path)
    )


def stop_word_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find words too common to be distinctive: in at least 2% of descriptions and 25% of cities."""
    return find_widespread_words(*Tables(spark, tables_dir).corpus())
