"""Key phrase extraction and ranking jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList
from placelex.functions.rake import score_phrases
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.words import (
    ALL_FIELDS,
    TOP_PHRASES,
    combined_text,
    deduplicate_with_counts,
    field_phrases,
    unpivot_text_fields,
    total_weight,
    with_city_key,
)
from placelex.sources.tables import Tables, repartition_small_scan


def score_field_phrases(listings: DataFrame, stops: StopList) -> DataFrame:
    """Compute ``(row_id, field, phrase, score_micro, rank)`` without a shuffle."""
    texts = unpivot_text_fields(listings, ALL_FIELDS, "row_id")
    return texts.select("row_id", "field", F.inline(score_phrases("text", stops)))


def tag_listings(
    listings: DataFrame, stops: StopList, k: int = TOP_PHRASES
) -> DataFrame:
    """Extract the top ``k`` phrases from each listing's combined text without a shuffle."""
    texts = listings.select("row_id", "event_id", combined_text())
    top_phrases = F.inline(score_phrases("text", stops, k))
    tags = texts.select("row_id", "event_id", top_phrases)
    return tags.select("row_id", "event_id", "rank", "phrase", "score_micro")


def compute_phrase_stats(listings: DataFrame, stops: StopList) -> DataFrame:
    """Compute document frequencies, exclusivity and essentiality for each extracted phrase.

    ``referenced`` counts the descriptions containing the phrase, and ``extracted`` counts those in
    which it is a top phrase.
    """
    counts = (
        deduplicate_with_counts(listings.select("description"))
        .select("copies", F.inline(score_phrases("description", stops)))
        .groupBy("phrase")
        .agg(
            F.sum("copies").alias("referenced"),
            F.expr(f"sum(copies) FILTER (WHERE rank <= {TOP_PHRASES}) AS extracted"),
        )
    )
    return counts.filter("extracted > 0").selectExpr(
        "*",
        "extracted / referenced AS exclusivity",
        "extracted / referenced * extracted AS essentiality",
    )


def rank_city_phrases(listings: DataFrame, stops: StopList) -> DataFrame:
    """Return each city's top multi-word phrases by weight.

    Single-word phrases count towards a field's phrase limit but are excluded from the ranking.
    """
    weights = (
        deduplicate_with_counts(
            unpivot_text_fields(with_city_key(listings), ALL_FIELDS, "city")
        )
        .withColumn("phrase", F.explode(field_phrases(stops, ALL_FIELDS)))
        .filter(F.col("phrase").contains(" "))
        .groupBy("city", "phrase")
        .agg(total_weight(ALL_FIELDS).alias("weight"))
    )
    top_phrases = top_k(weights, ["city"], ranking_order("weight", "phrase"))
    return top_phrases.select("city", "rank", "phrase", "weight")


def rake_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank all key phrases in each listing's name, group name and description."""
    listings, stops = Tables(spark, tables_dir).corpus()
    return score_field_phrases(repartition_small_scan(listings), stops)


def event_top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each listing with the top five phrases from its three concatenated text fields."""
    listings, stops = Tables(spark, tables_dir).corpus()
    return tag_listings(repartition_small_scan(listings), stops)


def phrase_essentiality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often each phrase ranks in the top five of the descriptions containing it.

    ``exclusivity`` is that fraction. ``essentiality`` multiplies it by the extraction count, so
    main topics score higher than incidental mentions.
    """
    return compute_phrase_stats(*Tables(spark, tables_dir).corpus())


def city_top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's top six multi-word phrases, weighted by field."""
    return rank_city_phrases(*Tables(spark, tables_dir).corpus())
