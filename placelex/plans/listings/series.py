"""Detection of recurring event series hosted by the same group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawl_day
from placelex.functions.text import words
from placelex.sources.tables import Tables

MIN_EVENTS = 3


def find_recurring_series(
    listings: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Return one row per group and normalised ``title`` with at least ``min_events`` events.

    Each event is dated by the day it was first seen under that title. ``days_apart`` is the mean
    interval between those dates.
    """
    events = (
        listings.dropna(subset=["group_id", "event_id"])
        .withColumn("title", F.array_join(words("event_name"), " "))
        .filter(F.col("title") != "")
        .groupBy("group_id", "title", "event_id")
        .agg(F.min(crawl_day()).alias("day"), F.count("*").alias("listings"))
    )
    series = events.groupBy("group_id", "title").agg(
        F.count("*").alias("events"),
        F.sum("listings").alias("listings"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    days_apart = F.try_divide(F.datediff("last_day", "first_day"), F.col("events") - 1)
    return series.filter(F.col("events") >= min_events).withColumn(
        "days_apart", days_apart
    )


def recurring_event_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find titles a group uses for three or more events, each counted separately for its city."""
    return find_recurring_series(Tables(spark, tables_dir).listings())
