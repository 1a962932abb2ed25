"""Top-word rankings by dimensions other than city alone: group, state, map cell and week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawl_week
from placelex.functions.geo import is_valid_coordinate
from placelex.functions.phrases import StopList
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.words import explode_keywords, compute_word_weights, with_city_key
from placelex.sources.pages import explode_page_events
from placelex.sources.tables import Tables

# Map cells per degree.
ZOOM_LEVELS = (1, 4, 16)


def rank_group_words(listings: DataFrame, stops: StopList) -> DataFrame:
    """Return each group's top words by weight, using the same field weights as city rankings."""
    weights = compute_word_weights(
        listings.filter("group_id IS NOT NULL"), "group_id", stops
    )
    top_words = top_k(weights, ["group_id"], ranking_order("weight", "word"))
    return top_words.select("group_id", "rank", "word", "weight")


def rank_state_words(pages: DataFrame, stops: StopList) -> DataFrame:
    """Return the top event-name words by distinct event count, at levels 'state' and 'all'."""
    events = explode_page_events(pages, "state", id="id", name="name").filter(
        "id IS NOT NULL"
    )
    counts = (
        explode_keywords(events, stops, "name")
        .selectExpr(
            "stack(2, 'state', state, 'all', '') AS (level, state)", "word", "id"
        )
        .groupBy("level", "state", "word")
        .agg(F.count_distinct("id").alias("events"))
    )
    top_words = top_k(counts, ["level", "state"], ranking_order("events", "word"))
    return top_words.select("level", "state", "rank", "word", "events")


def rank_cell_words(
    listings: DataFrame, stops: StopList, zooms: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Return the top event- and group-name words by listing count, per map cell and zoom level."""
    geolocated = listings.filter(is_valid_coordinate("longitude", "lattitude"))
    counts = (
        explode_keywords(geolocated, stops, "event_name", "group_name")
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            F.expr("int(floor(longitude * zoom)) AS cell_x"),
            F.expr("int(floor(lattitude * zoom)) AS cell_y"),
            "word",
        )
        .agg(F.count("*").alias("n"))
    )
    cell_keys = ["zoom", "cell_x", "cell_y"]
    return top_k(counts, cell_keys, ranking_order("n", "word")).select(
        *cell_keys, "rank", "word", "n"
    )


def rank_weekly_gains(listings: DataFrame, stops: StopList) -> DataFrame:
    """Rank event-name words per city and week by week-over-week increase in distinct events."""
    with_week = with_city_key(listings.filter("event_id IS NOT NULL")).withColumn(
        "week", crawl_week()
    )
    weekly_counts = (
        explode_keywords(with_week, stops, "event_name")
        .groupBy("city", "week", "word")
        .agg(F.count_distinct("event_id").alias("n"))
    )
    # Emit each count twice: as n for its own week and as previous_n for the following week.
    stack_expr = (
        "stack(2, week, n, 0L, date_add(week, 7), 0L, n) AS (week, n, previous_n)"
    )
    trending = (
        weekly_counts.selectExpr("city", "word", stack_expr)
        .groupBy("city", "week", "word")
        .agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
        .filter("n > previous_n")
    )
    top_words = top_k(
        trending, ["city", "week"], ranking_order(F.expr("n - previous_n"), "word")
    )
    return top_words.select("city", "week", "rank", "word", "n", "previous_n")


def group_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top six words for each hosting group, weighted by text field."""
    return rank_group_words(*Tables(spark, tables_dir).corpus())


def state_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top six event-name words by distinct events, per crawled state and overall."""
    tables = Tables(spark, tables_dir)
    return rank_state_words(tables.pages(), tables.stop_list())


def map_cell_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top six name words per map cell at three zooms, regardless of city spelling."""
    return rank_cell_words(*Tables(spark, tables_dir).corpus())


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's top six event-name words by week-over-week increase in event count."""
    return rank_weekly_gains(*Tables(spark, tables_dir).corpus())
