"""Word co-occurrence analysis of event and group names."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList, distinct_keywords
from placelex.functions.text import fingerprint
from placelex.operators.communities import find_communities
from placelex.operators.itemsets import frequent_pairs_and_triples
from placelex.operators.joins import join_lookup
from placelex.operators.pagerank import basket_pagerank
from placelex.operators.pairs import count_pairs, distinct_baskets
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.words import explode_keywords
from placelex.sources.tables import Tables
from placelex.workspace import materialize

MIN_COOCCURRENCES = 3
MIN_SUPPORT_DIVISOR = 200


def build_keyword_baskets(
    listings_df: DataFrame, stop_list: StopList, *text_cols: str
) -> DataFrame:
    """Return ``(items, n)``: each distinct keyword set in ``text_cols`` and its listing count."""
    return distinct_baskets(
        listings_df.select(distinct_keywords(stop_list, *text_cols).alias("items"))
    )


def find_related_words(
    listings_df: DataFrame,
    stop_list: StopList,
    min_cooccurrences: int = MIN_COOCCURRENCES,
) -> DataFrame:
    """Return each name word's top Jaccard matches sharing at least ``min_cooccurrences`` listings."""
    baskets_df = build_keyword_baskets(
        listings_df, stop_list, "event_name", "group_name"
    )
    baskets_df = materialize(baskets_df.withColumn("basket", fingerprint("items")))
    occurrences_df = baskets_df.select("basket", "n", F.explode("items").alias("word"))

    # Prune words too rare to qualify before pairing, and attach each remaining word's total count.
    word_counts_df = occurrences_df.groupBy("word").agg(F.sum("n").alias("alone"))
    pruned_df = (
        join_lookup(
            occurrences_df,
            word_counts_df.filter(F.col("alone") >= min_cooccurrences),
            "word",
        )
        .groupBy("basket", "n")
        .agg(F.sort_array(F.collect_list(F.struct("word", "alone"))).alias("items"))
    )
    pairs_df = (
        count_pairs(pruned_df)
        .filter(F.col("together") >= min_cooccurrences)
        .selectExpr(
            "stack(2, a.word, b.word, b.word, a.word) AS (word, other_word)",
            "together",
            "together / (a.alone + b.alone - together) AS jaccard",
        )
    )
    top_pairs_df = top_k(pairs_df, ["word"], ranking_order("jaccard", "other_word"))
    return top_pairs_df.select("word", "rank", "other_word", "together", "jaccard")


def find_frequent_word_sets(
    listings_df: DataFrame,
    stop_list: StopList,
    min_support_divisor: int = MIN_SUPPORT_DIVISOR,
) -> DataFrame:
    """Find frequent word pairs and triples in event names, treating each group as one basket.

    Returns ``(words, size, support, share)``.
    """
    group_listings_df = listings_df.filter("group_id IS NOT NULL")
    num_groups = group_listings_df.select("group_id").distinct().count()
    keywords_df = explode_keywords(group_listings_df, stop_list, "event_name").select(
        "group_id", "word"
    )
    min_support = max(MIN_COOCCURRENCES, math.ceil(num_groups / min_support_divisor))
    return frequent_pairs_and_triples(
        keywords_df.toDF("basket", "item"), min_support
    ).select(
        F.array_join("items", " ").alias("words"),
        F.size("items").alias("size"),
        "support",
        F.try_divide("support", F.lit(num_groups)).alias("share"),
    )


def score_word_centrality(listings_df: DataFrame, stop_list: StopList) -> DataFrame:
    """Return ``(word, score)`` from PageRank on the event name co-occurrence graph."""
    return basket_pagerank(
        build_keyword_baskets(listings_df, stop_list, "event_name")
    ).toDF("word", "score")


def detect_word_communities(listings_df: DataFrame, stop_list: StopList) -> DataFrame:
    """Return the community of each word that co-occurs with another in an event name.

    ``links`` is the word's co-occurrence count (weighted degree), ``theme`` is the highest-degree
    word in its community and ``theme_words`` is the size of that community.
    """
    memberships_df = find_communities(
        build_keyword_baskets(listings_df, stop_list, "event_name")
    )
    themes_df = memberships_df.groupBy("label").agg(
        F.expr("min(struct(-degree, item)).item AS theme"),
        F.count("*").alias("theme_words"),
    )
    return join_lookup(memberships_df, themes_df, "label").selectExpr(
        "item AS word", "theme", "theme_words", "degree AS links"
    )


def related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word's top six co-occurring words in event and group names, ranked by Jaccard."""
    return find_related_words(*Tables(spark, tables_dir).corpus())


def frequent_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return event name word pairs and triples used by at least three groups and 0.5% of groups."""
    return find_frequent_word_sets(*Tables(spark, tables_dir).corpus())


def word_graph_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word's PageRank in the event name co-occurrence graph, accurate to 0.1%."""
    return score_word_centrality(*Tables(spark, tables_dir).corpus())


def word_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return themes: word communities that co-occur in event names more than expected by chance."""
    return detect_word_communities(*Tables(spark, tables_dir).corpus())
