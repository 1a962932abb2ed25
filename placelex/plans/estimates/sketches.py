"""Approximate distinct counts, frequent phrases, word counts and quantiles in bounded memory.

Each task that reads text produces its own sketches, and a large table has too many to merge in a
single task. Sketches are therefore merged in two stages, first within groups of tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawl_week
from placelex.functions.phrases import StopList
from placelex.functions.rake import score_phrases
from placelex.operators.count_min import build_sketch, estimate_counts
from placelex.plans.dashboard.lookups import CITIES_OF_WORD
from placelex.plans.phrases.extraction import score_field_phrases
from placelex.plans.words import TOP_PHRASES, explode_keywords, with_city_key
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables, repartition_small_scan
from placelex.workspace import resolve_output_folder

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
_SKETCH_COLUMNS = ("events", "hosts", "words")

PHRASE_FREQUENCY_DIVISOR = 1000
# Tracking 24 times as many phrases bounds the error of each count by 1/9000 of the total.
MAX_TRACKED_PHRASES = 24 * PHRASE_FREQUENCY_DIVISOR
MERGE_GROUPS = 512

PERCENTILES = (10, 50, 90, 99)
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4000


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("group")


def sketch_city_weeks(listings: DataFrame, stops: StopList) -> DataFrame:
    """Build HyperLogLog sketches of events, groups and description words per city and week."""
    keyed = with_city_key(listings).withColumn("week", crawl_week())
    # Prefix event IDs because HLL sketches ignore empty strings.
    ids = keyed.selectExpr(
        "city", "week", "concat('#', event_id) AS events", "group_id AS hosts"
    )
    return (
        explode_keywords(keyed, stops, "description")
        .selectExpr("city", "week", "word AS words")
        .unionByName(ids, allowMissingColumns=True)
        .groupBy("city", "week", _merge_group())
        .agg(
            *(
                F.hll_sketch_agg(name, HLL_PRECISION).alias(name)
                for name in _SKETCH_COLUMNS
            )
        )
        .groupBy("city", "week")
        .agg(*(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS))
    )


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches into per-city estimates, plus an overall estimate under city ''."""
    counts = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    with_overall = sketches.withColumn("city", F.explode(F.array("city", F.lit(""))))
    return with_overall.groupBy("city").agg(*counts)


def estimate_frequent_phrases(listings: DataFrame, stops: StopList) -> DataFrame:
    """Return ``(phrase, n)`` for phrases that make up at least 0.1% of all description phrases.

    The threshold is set 25% below that share so that sketch error cannot cause false negatives.
    """
    phrases = listings.select(F.inline(score_phrases("description", stops)))
    sketches = phrases.groupBy(_merge_group()).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(phrase, {MAX_TRACKED_PHRASES}) AS sketch"),
    )
    # Group by a constant key because a global merge fails on empty input.
    merge_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_PHRASES})"
    summary = sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total"),
        F.expr(
            f"approx_top_k_estimate({merge_expr}, {2 * PHRASE_FREQUENCY_DIVISOR}) AS leaders"
        ),
    )
    return (
        summary.select("total", F.inline("leaders").alias("phrase", "n"))
        .filter(F.col("n") >= 0.75 * F.col("total") / PHRASE_FREQUENCY_DIVISOR)
        .drop("total")
    )


def sketch_description_words(listings: DataFrame, stops: StopList) -> DataFrame:
    """Build a count-min sketch of all keyword occurrences in descriptions."""
    return build_sketch(
        explode_keywords(listings, stops, "description", repeats=True), "word"
    )


def estimate_searched_words(
    requests: DataFrame, stops: StopList, sketch: DataFrame
) -> DataFrame:
    """Return ``(word, n)`` for each searched keyword, estimating counts from the sketch alone."""
    searches = requests.filter(F.col("route") == CITIES_OF_WORD)
    search_words = explode_keywords(searches, stops, "term").select("word").distinct()
    return estimate_counts(search_words, "word", sketch)


def estimate_score_quantiles(
    listings: DataFrame, stops: StopList, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of all phrase scores as ``(field, top_five, percent, score_micro)``."""
    probabilities = F.lit([percent / 100 for percent in percents])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), probabilities
    )
    return (
        score_field_phrases(listings, stops)
        .groupBy(
            "field", (F.col("rank") <= TOP_PHRASES).alias("top_five"), _merge_group()
        )
        .agg(
            F.kll_sketch_agg_bigint("score_micro", QUANTILE_SKETCH_SIZE).alias("sketch")
        )
        .groupBy("field", "top_five")
        .agg(quantiles.alias("score_micro"))
        .withColumn("percent", F.lit(list(percents)))
        .select("field", "top_five", F.inline(F.arrays_zip("percent", "score_micro")))
    )


def approx_city_cardinalities(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly sketches and estimate distinct events, groups and description words per city."""
    listings, stops = Tables(spark, tables_dir).corpus()
    sketches = sketch_city_weeks(repartition_small_scan(listings), stops)
    stored = write_table(
        sketches, resolve_output_folder(spark, output), "city_week_sketches", ["city"]
    )
    return estimate_cardinalities(stored)


def approx_frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate counts for phrases that make up at least 0.1% of all description phrases."""
    listings, stops = Tables(spark, tables_dir).corpus()
    return estimate_frequent_phrases(repartition_small_scan(listings), stops)


def approx_searched_word_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate an upper bound on each searched word's count in descriptions, using a sketch."""
    tables = Tables(spark, tables_dir)
    listings, stops = tables.corpus()
    sketch = sketch_description_words(repartition_small_scan(listings), stops)
    stored = write_table(sketch, resolve_output_folder(spark, output), "counters")
    return estimate_searched_words(tables.requests(), stops, stored)


def approx_phrase_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate phrase score quantiles per field above and below the top-five cutoff to assess it."""
    listings, stops = Tables(spark, tables_dir).corpus()
    return estimate_score_quantiles(repartition_small_scan(listings), stops)
