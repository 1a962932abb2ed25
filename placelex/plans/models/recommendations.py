"""Recommend new words for a city based on the words of similar cities.

Cities with the same word in their top six form a cohort (the ``circle`` column), and a global
cohort contains all cities. A word's score for a city is the highest smoothed share of cities using
it in any of that city's cohorts. There are no pairwise city comparisons, so the cost is linear in
the number of known (city, word) pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawled_before
from placelex.operators.joins import join_lookup
from placelex.operators.ranking import (
    DISPLAY_LIMIT,
    ranking_order,
    rank_within_groups,
    top_k,
)
from placelex.plans.words import NAME_FIELDS, compute_subset_and_total_weights
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import materialize, resolve_output_folder

# Smoothing pseudo-count that shrinks the scores of small cohorts towards the global share.
PADDING = 10
_GLOBAL_KEY = ""


def recommend_words(city_words: DataFrame, k: int = DISPLAY_LIMIT) -> DataFrame:
    """Return ``(city, rank, word, score)`` for the top ``k`` words each city does not yet use."""
    cities = materialize(city_words.groupBy("city").agg(F.count("*").alias("has")))
    top_words = top_k(city_words, ["city"], ranking_order("weight", "word")).select(
        "city", "word"
    )
    cohorts = top_words.union(cities.select("city", F.lit(_GLOBAL_KEY))).toDF(
        "city", "circle"
    )
    cohorts = materialize(cohorts.join(cities, "city"))

    cohort_sizes = cohorts.groupBy("circle").agg(F.count("*").alias("members"))
    global_shares = city_words.groupBy("word").agg(
        (F.count("*") / max(cities.count(), 1)).alias("share")
    )
    cohort_word_counts = (
        join_lookup(city_words, join_lookup(cohorts, cohort_sizes, "circle"), "city")
        .groupBy("circle", "members", "word")
        .count()
    )
    scored = join_lookup(cohort_word_counts, global_shares, "word").selectExpr(
        "circle",
        "word",
        f"(`count` + {PADDING} * share) / (members + {PADDING}) AS score",
    )
    ranked = rank_within_groups(
        scored, ["circle"], ranking_order("score", "word"), "place"
    )

    # For a city with n known words, a cohort's top k new words must be within its top n + k.
    candidate_ranks = cohorts.withColumn(
        "place", F.expr(f"explode(sequence(1, int(has) + {k}))")
    )
    candidates = (
        join_lookup(candidate_ranks, ranked, ["circle", "place"])
        .join(city_words, ["city", "word"], "left_anti")
        .groupBy("city", "word")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_k(candidates, ["city"], ranking_order("score", "word"), k)
    return recommendations.select("city", "rank", "word", "score")


def count_hits(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Count all recommendations and those that match a ``held_out`` (city, word) pair."""
    ground_truth = held_out.select("city", "word", F.lit(True).alias("hit"))
    return recommendations.join(ground_truth, ["city", "word"], "left").agg(
        F.count("*").alias("recommendations"), F.count("hit").alias("hits")
    )


def city_word_recommendations(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    train_until: str = "2025-03-03",
) -> DataFrame:
    """Recommend six new event words per city, training on listings before ``train_until``.

    The ``hits`` table reports how many recommendations appear in later listings.
    """
    listings, stops = Tables(spark, tables_dir).corpus()
    output = resolve_output_folder(spark, output)
    city_words = materialize(
        compute_subset_and_total_weights(
            listings, crawled_before(train_until), stops, NAME_FIELDS
        )
    )
    recommendations = recommend_words(city_words.filter("weight > 0"))
    recommendations = write_table(
        recommendations, output, "recommendations", ["city", "rank"]
    )
    write_table(
        count_hits(recommendations, city_words.filter("weight = 0")), output, "hits"
    )
    return recommendations
