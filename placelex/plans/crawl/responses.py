"""Validation and schema profiling of listing API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup
from placelex.sinks.tables import write_with_quarantine
from placelex.sources.responses import (
    UNDECODABLE,
    decode_responses,
    page_member,
    parse_bodies,
)
from placelex.sources.tables import Tables, repartition_small_scan
from placelex.workspace import resolve_output_folder


def validate_responses(responses: DataFrame, output: str) -> DataFrame:
    """Write a status for every response and quarantine malformed ones with their raw body."""
    is_malformed = F.col("status").isin(*UNDECODABLE, "no_count")
    # Deduplicate after validation so that only malformed bodies are shuffled.
    checks = decode_responses(responses).select(
        "response_id",
        "status",
        "events",
        F.when(is_malformed, F.col("body")).alias("body"),
    )
    valid, quarantined = write_with_quarantine(
        checks.distinct(), is_malformed, output, "checks"
    )
    return valid.union(quarantined).drop("body")


def _variant_entries(value: Column) -> Column:
    """Return the entries of a variant object, or an empty array for any other value."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return F.coalesce(entries, F.array())


def _extract_field_paths(event: Column) -> Column:
    """Return ``array<struct<path, is_null>>`` for an event's fields, two levels deep."""

    def build_entry(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), F.is_variant_null(value).alias("is_null"))

    def expand_field(parent: Column) -> Column:
        children = F.transform(
            _variant_entries(parent["value"]),
            lambda x: build_entry(
                F.concat_ws(".", parent["key"], x["key"]), x["value"]
            ),
        )
        return F.array_append(children, build_entry(parent["key"], parent["value"]))

    return F.flatten(F.transform(_variant_entries(event), expand_field))


def profile_event_fields(responses: DataFrame) -> DataFrame:
    """Compute the event count, null count and date range of each field path, two levels deep."""
    # A dotted field name can collide with a nested path; count each path only once per event.
    per_response = (
        parse_bodies(responses)
        .withColumn("event", F.explode(page_member("results", "array<variant>")))
        .withColumn("found", _extract_field_paths(F.col("event")))
        .withColumn(
            "null_paths", F.filter("found", lambda entry: entry["is_null"])["path"]
        )
        .withColumn("path", F.explode(F.array_distinct("found.path")))
        .groupBy("response_id", F.col("fetched_at").cast("date").alias("day"), "path")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.array_contains("null_paths", F.col("path"))).alias("nulls"),
        )
    )
    # Divide by the number of copies to count each response once without shuffling bodies.
    dupes = (
        responses.groupBy("response_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_lookup(per_response, dupes, "response_id", "left")
        .fillna({"copies": 1})
        .groupBy("path")
        .agg(
            F.expr("sum(events div copies) AS events"),
            F.expr("sum(nulls div copies) AS nulls"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def api_response_validation(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each raw response as usable, an end page, an error or malformed."""
    return validate_responses(
        Tables(spark, tables_dir).responses(), resolve_output_folder(spark, output)
    )


def api_member_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which event fields the API returns and when they appeared, to detect schema drift."""
    return profile_event_fields(
        repartition_small_scan(Tables(spark, tables_dir).responses())
    )
