"""Multi-word search, spelling suggestions and autocomplete for the dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList, distinct_keywords
from placelex.operators.edit_distance import nearest_within_two_edits
from placelex.operators.joins import join_lookup
from placelex.operators.ranking import DISPLAY_LIMIT, ranking_order, top_k
from placelex.plans.dashboard.lookups import (
    CITIES_OF_WORD,
    DOCUMENT,
    WORDS_OF_CITY,
    requests_per_key,
)
from placelex.plans.words import (
    explode_top_phrase_words,
    explode_keywords,
    weigh_city_words,
    with_city_key,
)
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import materialize, materialize_as_table, resolve_output_folder

MAX_PREFIX_LENGTH = 10
# Initial candidate cities per word for each result slot. Affects performance only, not results.
CANDIDATES_PER_RANK = 4
_SEARCH_COLUMNS = ("terms", "requests", "wanted")


def count_word_searches(requests: DataFrame, stops: StopList) -> DataFrame:
    """Return ``(words, requests)``: the request count for each searched set of keywords."""
    return (
        requests.filter(F.col("route") == CITIES_OF_WORD)
        .groupBy(distinct_keywords(stops, "term").alias("words"))
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def _explode_search_terms(searches: DataFrame) -> DataFrame:
    return searches.withColumn("word", F.explode(F.split("terms", " ")))


def _find_candidate_cities(
    searches: DataFrame, weights: DataFrame, k: int
) -> DataFrame:
    """Return top-``k`` candidates for searches that can be resolved from each word's top cities.

    Uses Fagin's algorithm (1999): scan the ranked lists until ``k`` cities have appeared in all of
    them. Any city not yet seen ranks below those for every word, and therefore in the sum.
    """
    limit = k * CANDIDATES_PER_RANK
    top_cities = top_k(weights, ["word"], ranking_order("weight", "city"), limit)
    broad_searches = searches.filter(F.col("cities") > F.col("wanted") * limit)
    full_match_rank = F.when(F.count("*") == F.col("wanted"), F.max("rank"))
    search_window = (
        Window.partitionBy("terms")
        .orderBy(F.asc_nulls_last("in_all_at"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        join_lookup(_explode_search_terms(broad_searches), top_cities, "word")
        .repartition("terms")
        .groupBy(*_SEARCH_COLUMNS, "city")
        .agg(F.min("rank").alias("in_any_at"), full_match_rank.alias("in_all_at"))
        .withColumn("depth", F.nth_value("in_all_at", k).over(search_window))
        .filter("in_any_at <= depth")
        .select(*_SEARCH_COLUMNS, "city")
    )


def match_all_words(
    searches: DataFrame, weights: DataFrame, k: int | None = None
) -> DataFrame:
    """Sum the word weights for each search and each city that matches all its words.

    Only cities with the search's rarest word are considered. If ``k`` is set, cities that cannot
    rank in the top ``k`` may be pruned, which avoids scoring every city for common words.
    """
    search_words = searches.select(
        F.array_join("words", " ").alias("terms"),
        "requests",
        F.size("words").alias("wanted"),
        F.explode("words").alias("word"),
    )
    weights = materialize(
        join_lookup(weights, search_words.select("word").distinct(), "word")
    )
    rarest_words = materialize(
        join_lookup(
            search_words,
            weights.groupBy("word").agg(F.count("*").alias("cities")),
            "word",
        )
        .groupBy(*_SEARCH_COLUMNS)
        .agg(
            F.min(F.struct("cities", "word")).alias("rarest"),
            F.count("*").alias("known"),
        )
        .filter("known = wanted")
        .select(*_SEARCH_COLUMNS, "rarest.*")
    )

    def lookup_cities(search_subset: DataFrame) -> DataFrame:
        return join_lookup(weights, search_subset, "word").select(
            *_SEARCH_COLUMNS, "city"
        )

    if k is None:
        candidates = lookup_cities(rarest_words)
    else:
        top_cities = materialize(_find_candidate_cities(rarest_words, weights, k))
        unresolved = rarest_words.join(
            top_cities.select("terms").distinct(), "terms", "left_anti"
        )
        candidates = top_cities.union(lookup_cities(materialize_as_table(unresolved)))
    return (
        _explode_search_terms(candidates)
        .join(weights, ["city", "word"])
        .groupBy(*_SEARCH_COLUMNS, "city")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("matched"))
        .filter("matched = wanted")
    )


def answer_word_searches(
    requests: DataFrame, stops: StopList, weights: DataFrame
) -> DataFrame:
    """Return the top cities for each multi-word search, given ``(city, word, weight)`` rows."""
    searches = materialize(
        count_word_searches(requests, stops).filter("size(words) > 1")
    )
    matches = match_all_words(searches, weights, DISPLAY_LIMIT)
    top_cities = top_k(matches, ["terms"], ranking_order("weight", "city"))
    return top_cities.select("terms", "rank", "city", "weight", "requests")


def suggest_keys(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Return ``(asked, requests, suggestion, distance)`` for requested keys not in ``known``.

    Both inputs have a key and a count column. The suggestion is the nearest known key within
    edit distance two, with ties broken by the highest count.
    """
    known = materialize(known.toDF("suggestion", "uses"))
    unknown = asked.toDF("asked", "requests").join(
        known, F.expr("asked = suggestion"), "left_anti"
    )
    unknown = materialize(unknown)
    order = ranking_order("uses", "suggestion")
    nearest = nearest_within_two_edits(
        unknown.select("asked"), "asked", known, "suggestion", order
    )
    return unknown.join(nearest, "asked", "left").select(
        *unknown.columns, "suggestion", "distance"
    )


def total_word_uses(listings: DataFrame, stops: StopList) -> DataFrame:
    """Return ``(word, total)`` usage counts for the words available to lookups."""
    return (
        explode_top_phrase_words(listings, stops)
        .groupBy("word")
        .agg(F.sum("copies").alias("total"))
    )


def build_word_completions(
    totals: DataFrame, max_length: int = MAX_PREFIX_LENGTH
) -> DataFrame:
    """Return ``(typed, rank, word, total)`` for every prefix of up to ``max_length`` characters."""
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_length)))
    prefixes = totals.withColumn("n", F.explode(lengths)).withColumn(
        "typed", F.left("word", "n")
    )
    top_words = top_k(prefixes, ["typed"], ranking_order("total", "word"))
    return top_words.select("typed", "rank", "word", "total")


def compare_demand_to_supply(
    requests: DataFrame, listings: DataFrame, stops: StopList
) -> DataFrame:
    """Return ``(word, searches, events, searches_per_event)`` for each searched keyword."""
    search_counts = (
        explode_keywords(
            requests.filter(F.col("route") == CITIES_OF_WORD), stops, "term"
        )
        .groupBy("word")
        .agg(F.count_distinct("request_id").alias("searches"))
    )
    event_counts = (
        explode_keywords(listings, stops, "event_name", "group_name")
        .groupBy("word")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    joined = search_counts.join(event_counts, "word", "left").fillna({"events": 0})
    return joined.withColumn("searches_per_event", F.try_divide("searches", "events"))


def lookup_multi_word_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top six cities that match every word of each multi-word search."""
    tables = Tables(spark, tables_dir)
    listings, stops = tables.corpus()
    return answer_word_searches(
        tables.requests(), stops, weigh_city_words(listings, stops)
    )


def lookup_city_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the nearest known city within edit distance two for each unknown requested city.

    Ties go to the city with the most listings.
    """
    tables = Tables(spark, tables_dir)
    request_counts = requests_per_key(tables.requests(), WORDS_OF_CITY, DOCUMENT)
    return suggest_keys(
        request_counts, with_city_key(tables.listings()).groupBy("city").count()
    )


def lookup_word_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the nearest indexed word within edit distance two for each word lookup miss.

    Ties go to the word used most often in listings.
    """
    tables = Tables(spark, tables_dir)
    request_counts = requests_per_key(tables.requests(), CITIES_OF_WORD)
    return suggest_keys(request_counts, total_word_uses(*tables.corpus()))


def word_completions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the autocomplete table: the six most frequent words for each prefix."""
    completions = build_word_completions(
        total_word_uses(*Tables(spark, tables_dir).corpus())
    )
    return write_table(
        completions,
        resolve_output_folder(spark, output),
        "completions",
        ["typed", "rank"],
    )


def word_demand_and_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each word's search count to the number of events whose name or group name has it."""
    tables = Tables(spark, tables_dir)
    return compare_demand_to_supply(tables.requests(), *tables.corpus())
