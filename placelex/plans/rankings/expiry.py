"""Expire events that no longer appear in crawls.

A release contains ``listings``, ``archive`` and the rankings for ``listings``, published
atomically. Readers always find a row in exactly one table and never see a partial release.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelex.functions.dates import crawled_before
from placelex.functions.phrases import StopList
from placelex.functions.text import city_key
from placelex.operators.joins import join_lookup
from placelex.plans.rankings.weighted import CITY_WORDS, rank_city_words, shown_words
from placelex.plans.words import weigh_city_words
from placelex.sinks.releases import Release
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import materialize, materialize_as_table, resolve_output_folder

_WEIGHTS_SCHEMA = "city string, word string, weight double"
# AQE only splits partitions over five times the median size, so hot event keys are salted first.
_SALT_BUCKETS = 8


def _read_release_table(
    release: Release, name: str, schema: StructType | str
) -> DataFrame:
    return release.spark.read.schema(schema).parquet(f"{release.folder}/{name}")


def _write_release_tables(
    release: Release, active: DataFrame, archive: DataFrame
) -> tuple[DataFrame, ...]:
    """Write and return both tables; readers see them once the release is published."""
    folder = release.folder
    return write_table(active, folder, "listings"), write_table(
        archive, folder, "archive"
    )


def _publish(release: Release, weights: DataFrame) -> Release:
    """Write weights and rankings, then publish. Expired words keep weight 0 and are not ranked."""
    rankings = rank_city_words(
        write_table(weights, release.folder, "weights").filter("weight > 0")
    )
    write_table(rankings, release.folder, CITY_WORDS, ["city", "rank"])
    release.publish()
    return release


def _flag_active_events(rows: DataFrame, cutoff: str) -> DataFrame:
    """Add ``is_seen``: whether the row's event was crawled on or after the ``cutoff`` date."""
    is_recent = ~crawled_before(cutoff)
    active_events = (
        rows.filter(is_recent)
        .selectExpr("event_id AS _event", "true AS is_seen")
        .distinct()
    )
    # Rows with a null event_id ignore the join result; row_id is only used to avoid null-key skew.
    keyed = rows.withColumn(
        "_event", F.coalesce("event_id", F.col("row_id").cast("string"))
    )
    is_seen = F.when(F.isnull("event_id"), is_recent).otherwise(F.col("is_seen"))
    flagged = join_lookup(
        keyed.withColumn("_salt", F.pmod(F.hash("row_id"), F.lit(_SALT_BUCKETS))),
        active_events.withColumn("_salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))),
        ["_event", "_salt"],
        "left",
    ).withColumn("is_seen", is_seen)
    return materialize_as_table(
        flagged.drop("_event", "_salt").fillna({"is_seen": False})
    )


def _archive_expired_rows(
    flagged: DataFrame, release: Release
) -> tuple[DataFrame, ...]:
    """Write each row to the release's ``listings`` or ``archive`` table and return both."""
    splits = (
        flagged.filter(condition).drop("was_kept", "is_seen")
        for condition in ("is_seen", "NOT is_seen")
    )
    return _write_release_tables(release, *splits)


def _publish_and_expire(
    listings: DataFrame, stops: StopList, root: str, cutoff: str
) -> Release:
    """Publish an initial release of all listings, then a second one if any have expired.

    Rows are split into active and archived before scoring, so both releases reuse the scores.
    """
    initial_release = Release.upcoming(listings.sparkSession, root)
    stored, _ = _write_release_tables(initial_release, listings, listings.limit(0))
    flagged = _flag_active_events(stored, cutoff)
    if flagged.filter("NOT is_seen").isEmpty():
        return _publish(initial_release, weigh_city_words(listings, stops))

    next_release = Release(initial_release.spark, root, initial_release.number + 1)
    active, archive = _archive_expired_rows(flagged, next_release)
    active_weights = weigh_city_words(active, stops).withColumn("lost", F.lit(0.0))
    expired_weights = weigh_city_words(archive, stops).withColumn(
        "lost", F.col("weight")
    )
    # Force a stage boundary so no task holds both the input aggregations and the combined one.
    grouped = (
        active_weights.union(expired_weights)
        .hint("rebalance", "city", "word")
        .groupBy("city", "word")
    )
    weights = materialize(
        grouped.agg(F.sum("weight").alias("weight"), F.sum("lost").alias("lost"))
    )
    _publish(initial_release, weights.drop("lost"))
    return _publish(
        next_release, weights.selectExpr("city", "word", "weight - lost AS weight")
    )


def expire_events(
    listings: DataFrame, stops: StopList, root: str, cutoff: str
) -> Release:
    """Archive all rows of events last seen before ``cutoff``; rows with no id expire individually.

    New listings are merged with the stored ones and can reactivate an archived event. Only rows
    added to or removed from the active set are scored. If no rows change, nothing is published.
    """
    release = Release.current(listings.sparkSession, root)
    if release is None:
        return _publish_and_expire(listings, stops, root, cutoff)
    active, archive = (
        _read_release_table(release, name, listings.schema)
        for name in ("listings", "archive")
    )
    stored = active.selectExpr("*", "true AS was_kept").union(
        archive.selectExpr("*", "false")
    )
    new_listings = materialize_as_table(listings.join(stored, "row_id", "anti"))
    flagged = _flag_active_events(
        stored.unionByName(new_listings, allowMissingColumns=True), cutoff
    )
    if flagged.filter("was_kept IS DISTINCT FROM is_seen").isEmpty():
        return release

    added_weights = weigh_city_words(
        flagged.filter("is_seen AND was_kept IS NOT TRUE"), stops
    )
    expired_weights = weigh_city_words(
        flagged.filter("was_kept AND NOT is_seen"), stops
    )
    deltas = added_weights.union(expired_weights.withColumn("weight", -F.col("weight")))
    weights = (
        _read_release_table(release, "weights", _WEIGHTS_SCHEMA)
        .union(deltas)
        .groupBy("city", "word")
    )
    next_release = Release.upcoming(listings.sparkSession, root)
    _archive_expired_rows(flagged, next_release)
    return _publish(next_release, weights.agg(F.sum("weight").alias("weight")))


def summarise_expiry(release: Release) -> DataFrame:
    """Summarise active and archived row counts and remaining words per city ('' if missing)."""
    active, archive = (
        _read_release_table(release, name, "city string")
        for name in ("listings", "archive")
    )
    rows = active.selectExpr("city", "true AS is_kept").union(
        archive.selectExpr("city", "false")
    )
    counts = rows.groupBy(F.coalesce(city_key("city"), F.lit("")).alias("city")).agg(
        F.expr("count_if(is_kept) AS kept"), F.expr("count_if(NOT is_kept) AS archived")
    )
    weights = _read_release_table(release, "weights", _WEIGHTS_SCHEMA).groupBy("city")
    totals = weights.agg(
        F.expr("count_if(weight = 0) dropped_words"), F.expr("sum(weight) weight")
    )
    top_words = (
        _read_release_table(release, CITY_WORDS, f"{_WEIGHTS_SCHEMA}, rank int")
        .groupBy("city")
        .agg(shown_words())
    )
    summary = counts.join(totals, "city", "left").join(top_words, "city", "left")
    return summary.fillna({"dropped_words": 0, "weight": 0, "top_words": ""})


def stale_event_expiry(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cutoff: str = "2025-03-03",
) -> DataFrame:
    """Expire stale events and return each city's active and archived counts and remaining words."""
    listings, stops = Tables(spark, tables_dir).corpus()
    return summarise_expiry(
        expire_events(listings, stops, resolve_output_folder(spark, output), cutoff)
    )
