"""Jobs that explain the rankings and assess their robustness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelex.functions.phrases import MIN_KEYWORD_LENGTH, StopList, phrase_words
from placelex.operators.joins import join_lookup
from placelex.operators.ranking import DISPLAY_LIMIT, ranking_order, top_k
from placelex.plans.words import (
    ALL_FIELDS,
    count_city_words,
    deduplicate_with_counts,
    field_phrases,
    unpivot_text_fields,
    explode_keywords,
    total_weight,
    weigh_city_words,
    explode_field_words,
    with_city_key,
)
from placelex.sources.tables import Tables, repartition_small_scan
from placelex.workspace import materialize

EXAMPLES_PER_WORD = 3

# Weights of event name, group name and description.
WEIGHT_VARIANTS = {
    "no_description": (2, 1.5, 0),
    "equal": (1, 1, 1),
    "name_only": (1, 0, 0),
    "description_only": (0, 0, 1),
}


def compute_list_stats(entries: DataFrame) -> DataFrame:
    """Compute each list's length, total and displayed share from ``(store, list_key, score)`` rows.

    Aggregating by score first avoids sorting full lists. The window processes one row per distinct
    score, and their number is roughly the square root of the list's total score.
    """
    score_counts = entries.groupBy("store", "list_key", "score").agg(
        F.count("*").alias("entries")
    )
    score_window = Window.partitionBy("store", "list_key").orderBy(F.desc("score"))
    entries_above = F.sum("entries").over(score_window) - F.col("entries")
    remaining_slots = F.greatest(DISPLAY_LIMIT - entries_above, F.lit(0))
    return (
        score_counts.withColumn("shown", F.least("entries", remaining_slots))
        .groupBy("store", "list_key")
        .agg(
            F.sum("entries").alias("list_length"),
            F.expr("sum(score * entries) AS total"),
            F.expr("sum(score * shown) / sum(score * entries) AS shown_share"),
        )
    )


def find_example_listings(
    listings: DataFrame, stops: StopList, k: int = EXAMPLES_PER_WORD
) -> DataFrame:
    """Return the top ``k`` contributing listings for each of a city's displayed words.

    Ties are broken by ascending ``row_id``.
    """
    words = phrase_words(field_phrases(stops, ALL_FIELDS)).alias("words")
    texts = unpivot_text_fields(with_city_key(listings), ALL_FIELDS, "row_id", "city")
    texts = materialize(texts.select("row_id", "city", "field", words))
    weight = total_weight(ALL_FIELDS, copies=None)

    weights = (
        texts.withColumn("word", F.explode("words"))
        .filter(F.length("word") >= MIN_KEYWORD_LENGTH)
        .groupBy("city", "word")
        .agg(weight.alias("weight"))
    )
    top_words = (
        top_k(weights, ["city"], ranking_order("weight", "word"))
        .groupBy("city")
        .agg(F.collect_list("word").alias("leaders"))
    )
    contributions = (
        join_lookup(texts, top_words, "city")
        .withColumn(
            "word", F.expr("explode(filter(words, w -> array_contains(leaders, w)))")
        )
        .groupBy("city", "word", "row_id")
        .agg(weight.alias("contribution"))
    )
    order = ranking_order("contribution", "row_id")
    examples = top_k(contributions, ["city", "word"], order, k, "example")
    with_names = examples.join(listings.select("row_id", "event_name"), "row_id")
    return with_names.select(
        "city", "word", "example", "row_id", "event_name", "contribution"
    )


def find_distinctive_words(weights: DataFrame) -> DataFrame:
    """Return each city's top words by TF-IDF, treating each city as a document."""
    weights = materialize(weights)
    total_cities = weights.select("city").distinct().count()
    doc_frequencies = weights.groupBy("word").agg(F.count("*").alias("cities"))
    candidates = join_lookup(
        weights, doc_frequencies.filter(F.col("cities") < total_cities), "word"
    )
    scored = candidates.withColumn(
        "score", F.col("weight") * F.log(total_cities / F.col("cities"))
    )
    top_words = top_k(scored, ["city"], ranking_order(F.round("score", 6), "word"))
    return top_words.select("city", "rank", "word", "cities", "score")


def rank_by_groups(listings: DataFrame, stops: StopList) -> DataFrame:
    """Rank each city's event and group name keywords by distinct groups, then by listing count."""
    group_listings = with_city_key(listings.filter("group_id IS NOT NULL"))
    word_counts = (
        explode_keywords(group_listings, stops, "event_name", "group_name")
        .groupBy("city", "word")
        .agg(
            F.count_distinct("group_id").alias("hosts"), F.count("*").alias("listings")
        )
    )
    top_words = top_k(
        word_counts, ["city"], [F.desc("hosts"), *ranking_order("listings", "word")]
    )
    return top_words.select("city", "rank", "word", "hosts", "listings")


def compare_weightings(
    listings: DataFrame,
    stops: StopList,
    variants: Mapping[str, Sequence[float]] = WEIGHT_VARIANTS,
) -> DataFrame:
    """Compare each city's top words under each variant with those under the default weights."""
    field_names = [field.name for field in ALL_FIELDS]
    weightings = {"usual": [field.weight for field in ALL_FIELDS], **variants}

    def count_in_field(name: str) -> Column:
        return F.sum(
            F.when(F.col("field") == name, F.col("copies")).otherwise(0)
        ).alias(name)

    def compute_weight(variant: str) -> Column:
        return sum(
            F.col(n) * float(w) for n, w in zip(field_names, weightings[variant])
        ).alias(variant)

    def collect_ranked_words(variant: str) -> Column:
        entry = F.when(F.col("variant") == variant, F.struct("rank", "word"))
        return F.sort_array(F.collect_list(entry))["word"].alias(variant)

    texts = deduplicate_with_counts(
        unpivot_text_fields(with_city_key(listings), ALL_FIELDS, "city")
    )
    weights = (
        explode_field_words(texts, stops, ALL_FIELDS)
        .groupBy("city", "word")
        .agg(*map(count_in_field, field_names))
        .unpivot(
            ["city", "word"],
            [compute_weight(v) for v in weightings],
            "variant",
            "weight",
        )
        .filter("weight > 0")
    )
    return (
        top_k(weights, ["city", "variant"], ranking_order("weight", "word"))
        .groupBy("city")
        .agg(*map(collect_ranked_words, weightings))
        .unpivot(["city", "usual"], list(variants), "variant", "words")
        .selectExpr(
            "city",
            "variant",
            "size(array_intersect(usual, words)) AS shared",
            "size(filter(usual, (word, i) -> word = get(words, i))) AS same_rank",
            "get(words, 0) AS top_word",
        )
    )


def list_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each served list's length, total score and the share held by its top six entries."""
    listings, stops = Tables(spark, tables_dir).corpus()
    by_word = count_city_words(listings, stops).selectExpr(
        "'word_cities'", "word", "double(n)"
    )
    by_city = weigh_city_words(listings, stops).selectExpr(
        "'city_words'", "city", "weight"
    )
    return compute_list_stats(by_word.union(by_city).toDF("store", "list_key", "score"))


def top_word_example_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three listings that contribute most to each of a city's top six words."""
    listings, stops = Tables(spark, tables_dir).corpus()
    return find_example_listings(repartition_small_scan(listings), stops)


def city_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's top six words by TF-IDF (weight times log inverse city frequency)."""
    return find_distinctive_words(weigh_city_words(*Tables(spark, tables_dir).corpus()))


def city_words_by_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's top six name keywords by distinct groups, so no single group dominates."""
    return rank_by_groups(*Tables(spark, tables_dir).corpus())


def field_weight_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure overlap and rank agreement of each city's top six words under alternative weights."""
    return compare_weightings(*Tables(spark, tables_dir).corpus())
