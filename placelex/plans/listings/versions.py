"""Current-state and version history tables for events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.text import clean_for_export, fingerprint
from placelex.operators.ordering import OrderedRows
from placelex.operators.ranking import get_latest_records
from placelex.sinks.commits import CommitTable, merge_latest_by_key
from placelex.sinks.tables import write_table
from placelex.sources.pages import explode_page_events
from placelex.sources.tables import Tables
from placelex.workspace import resolve_output_folder

# Maps columns of the current-events table to field paths in a crawled event.
_EVENT_FIELD_PATHS = {
    "event_id": "id",
    "event_name": "name",
    "city": "venue.city",
    "group_name": "group.name",
}


def get_latest_crawled_events(pages: DataFrame) -> DataFrame:
    """Return the latest record per event in ``pages``, cleaned the same way as the event CSV."""
    events = explode_page_events(pages, "page_id", "fetched_at", **_EVENT_FIELD_PATHS)
    cleaned = events.withColumns(
        {name: clean_for_export(name) for name in _EVENT_FIELD_PATHS}
    )
    latest = get_latest_records(cleaned, "event_id", "fetched_at", "page_id", "pos")
    return latest.selectExpr(*_EVENT_FIELD_PATHS, "fetched_at AS seen_at")


class CurrentEvents:
    """A persisted table with one row per event; ``action`` records the row's last operation."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = """event_id string, event_name string, city string, group_name string,
                    seen_at timestamp_ntz, action string"""
        self.table = CommitTable(
            spark, f"{output}/current_events", schema, merge_latest_by_key("event_id")
        )

    def start_from(self, listings: DataFrame) -> None:
        """Run the initial load from historical listings, unless it is already committed."""
        latest = get_latest_records(listings, "event_id", "crawled_at", "row_id")
        rows = latest.selectExpr(
            *_EVENT_FIELD_PATHS, "crawled_at AS seen_at", "'kept' AS action"
        )
        self.table.commit(rows, "initial")

    def merge(self, pages: DataFrame) -> None:
        """Upsert crawled events, writing only those that are new or have a later ``seen_at``."""
        existing = self.table.read().selectExpr("event_id", "seen_at AS stored_at")
        action_expr = "if(stored_at IS NULL, 'inserted', 'updated') AS action"
        self.table.commit(
            get_latest_crawled_events(pages)
            .join(existing, "event_id", "left")
            .filter("stored_at IS NULL OR seen_at > stored_at")
            .selectExpr(*_EVENT_FIELD_PATHS, "seen_at", action_expr)
        )


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event's name, description, venue and group."""
    content_hash = fingerprint("event_name", "description", "venue_id", "group_name")
    snapshots = listings.filter("event_id IS NOT NULL").select(
        "event_id",
        "crawled_at",
        "row_id",
        "event_name",
        "venue_id",
        content_hash.alias("content"),
    )
    starts_version = F.expr("content IS DISTINCT FROM previous.content")
    numbered = (
        OrderedRows.of(snapshots, ["event_id"], ["crawled_at", "row_id"])
        .with_previous("content")
        .with_sum_before(earlier=starts_version.cast("int"))
        .rows.withColumn("earlier", F.col("earlier").cast("int"))
    )
    # A row that starts a version is also emitted for the previous version, to set its valid_to.
    row_version = F.col("earlier") + starts_version.cast("int")
    exploded_version = F.explode(
        F.sequence(F.greatest("earlier", F.lit(1)), row_version)
    )
    ends_version = F.col("version") < row_version

    def get_start_value(column: str) -> Column:
        return F.max(F.when(starts_version & ~ends_version, F.col(column)))

    return (
        numbered.withColumn("version", exploded_version)
        .groupBy("event_id", "version")
        .agg(
            get_start_value("row_id").alias("first_row_id"),
            get_start_value("event_name").alias("event_name"),
            get_start_value("venue_id").alias("venue_id"),
            get_start_value("crawled_at").alias("valid_from"),
            F.max(F.when(ends_version, F.col("crawled_at"))).alias("valid_to"),
            F.count_if(~ends_version).alias("sightings"),
        )
    )


def event_table_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load events from the listings, upsert the crawled pages and return the latest versions."""
    tables = Tables(spark, tables_dir)
    events = CurrentEvents(spark, resolve_output_folder(spark, output))
    events.start_from(tables.listings())
    events.merge(tables.pages())
    return events.table.read()


def event_change_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each event with its validity interval."""
    history = build_version_history(Tables(spark, tables_dir).listings())
    key_cols = ["event_id", "version"]
    return write_table(
        history, resolve_output_folder(spark, output), "event_history", key_cols
    )
