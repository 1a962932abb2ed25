"""Group and city summaries of the listings used in the rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawl_day
from placelex.operators.ranking import get_most_frequent_values, get_latest_records
from placelex.plans.words import with_city_key
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import resolve_output_folder


def summarise_groups(listings: DataFrame) -> DataFrame:
    """Return one row per group with its latest names, activity metrics and most frequent city."""
    group_listings = listings.filter("group_id IS NOT NULL")
    latest = get_latest_records(
        group_listings, "group_id", "crawled_at", "row_id"
    ).select("group_id", "group_name", "group_desc", "group_urlname")
    activity = group_listings.groupBy("group_id").agg(
        F.count_distinct("group_name").alias("names"),
        F.count_distinct("event_id").alias("events"),
        F.min(crawl_day()).alias("first_day"),
        F.max(crawl_day()).alias("last_day"),
    )
    main_cities = get_most_frequent_values(
        with_city_key(group_listings), "group_id", "city"
    )
    return (
        latest.join(activity, "group_id")
        .join(main_cities.withColumnRenamed("city", "main_city"), "group_id", "left")
        .select(
            *latest.columns, "names", "events", "main_city", "first_day", "last_day"
        )
    )


def summarise_cities(listings: DataFrame) -> DataFrame:
    """Return listing, event, group and venue counts and the most active group per city key."""
    keyed = with_city_key(listings)
    activity = keyed.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("group_id").alias("hosts"),
        F.count_distinct("venue_id").alias("venues"),
    )
    return activity.join(
        get_most_frequent_values(keyed, "city", "group_id"), "city", "left"
    ).select(
        *activity.columns,
        F.col("group_id").alias("top_group_id"),
        (F.col("count") / F.col("listings")).alias("top_group_share"),
    )


def group_directory(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest record for each hosting group, with its activity metrics and main city."""
    groups = summarise_groups(Tables(spark, tables_dir).listings())
    return write_table(
        groups, resolve_output_folder(spark, output), "groups", ["group_id"]
    )


def city_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each city's event, group and venue counts and its top group's share of listings."""
    return summarise_cities(Tables(spark, tables_dir).listings())
