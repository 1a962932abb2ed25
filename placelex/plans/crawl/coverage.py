"""Event coverage of the seed city list and overlap between seeds.

A *seed* is a city and state exactly as the crawler requested them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.operators.components import components_by_shared_key
from placelex.operators.joins import join_lookup
from placelex.operators.pairs import count_shared_baskets
from placelex.plans.words import with_city_key
from placelex.sources.tables import Tables
from placelex.workspace import materialize

_SEED = "struct(city, state) AS seed"


def extract_seed_events(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(seed, event)`` pairs across all pages."""
    return pages.selectExpr(_SEED, "explode(results.id) AS event").dropna().distinct()


def measure_overlap(pages: DataFrame) -> DataFrame:
    """Compute the shared event count and Jaccard similarity for each overlapping pair of seeds."""
    seed_events = materialize(extract_seed_events(pages))
    event_counts = seed_events.groupBy("seed").agg(F.count("*").alias("events"))
    basket_items = join_lookup(seed_events, event_counts, "seed").selectExpr(
        "event AS basket", "struct(seed.city, seed.state, events) AS item"
    )
    return count_shared_baskets(basket_items).selectExpr(
        "a.city AS city_a",
        "a.state AS state_a",
        "b.city AS city_b",
        "b.state AS state_b",
        "together AS shared",
        "together / (a.events + b.events - together) AS jaccard",
    )


def find_regions(pages: DataFrame) -> DataFrame:
    """Label each seed with its region's first seed, seed count and event count."""
    edges = materialize(extract_seed_events(pages).toDF("node", "key"))
    seeds = pages.selectExpr(_SEED).toDF("node").distinct()

    # All seeds of an event are in the same region, so assign it to one to avoid double counting.
    event_counts = (
        edges.groupBy("key").agg(F.min("node").alias("node")).groupBy("node").count()
    )
    members = materialize(
        components_by_shared_key(seeds, edges).join(event_counts, "node", "left")
    )
    regions = members.groupBy("component").agg(
        F.zeroifnull(F.sum("count")).alias("events")
    )
    return join_lookup(members, regions, "component").selectExpr(
        "node.city",
        "node.state",
        "component.city AS region_city",
        "component.state AS region_state",
        "size AS seeds",
        "events",
    )


def measure_yield(pages: DataFrame) -> DataFrame:
    """Count the ``pages`` fetched and ``events`` returned for each seed.

    ``discovered`` counts the events it returned before any other seed, with ties going to the
    seed that sorts first. ``only_here`` counts the events that no other seed returned.
    """
    seed_events = materialize(
        pages.selectExpr(_SEED, "fetched_at", "explode(results.id) AS event")
        .dropna()
        .groupBy("seed", "event")
        .agg(F.min("fetched_at").alias("first_seen"))
    )
    discovery_counts = (
        seed_events.groupBy("event")
        .agg(
            F.expr("min(struct(first_seen, seed)).seed AS seed"),
            F.count("*").alias("seeds"),
        )
        .groupBy("seed")
        .agg(
            F.count("*").alias("discovered"),
            F.count_if(F.col("seeds") == 1).alias("only_here"),
        )
    )
    return (
        pages.groupBy(F.expr(_SEED))
        .agg(F.count_distinct("page_id").alias("pages"))
        .join(
            seed_events.groupBy("seed").agg(F.count("*").alias("events")),
            "seed",
            "left",
        )
        .join(discovery_counts, "seed", "left")
        .fillna(0)
        .select("seed.*", "pages", "events", "discovered", "only_here")
        .withColumn("discovered_per_page", F.col("discovered") / F.col("pages"))
    )


def reconcile_cities(cities: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``(city, states, listings, events, status)`` for each city key in either table."""
    seeds = (
        with_city_key(cities)
        .groupBy("city")
        .agg(F.count_distinct("state").alias("states"))
    )
    listing_counts = (
        with_city_key(listings)
        .groupBy("city")
        .agg(
            F.count("*").alias("listings"), F.count_distinct("event_id").alias("events")
        )
    )
    status = (
        F.when(F.col("states") == 0, "unlisted")
        .when(F.col("listings") == 0, "no_events")
        .otherwise("covered")
    )
    return (
        seeds.join(listing_counts, "city", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def crawl_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of seeds that return the same events and so cause double counting."""
    return measure_overlap(Tables(spark, tables_dir).pages())


def crawl_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of seeds that share events, each labelled by its first seed."""
    return find_regions(Tables(spark, tables_dir).pages())


def crawl_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute new events per page for each seed, so a slow crawl can prioritise the best seeds."""
    return measure_yield(Tables(spark, tables_dir).pages())


def seed_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the city list with listings, marking cities covered, without events or unlisted."""
    tables = Tables(spark, tables_dir)
    return reconcile_cities(tables.cities(), tables.listings())
