"""Stateful aggregations over streaming listings."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from placelex.functions.dates import crawl_day
from placelex.functions.phrases import StopList
from placelex.functions.text import city_key
from placelex.operators.ordering import OrderedRows
from placelex.plans.words import explode_keywords, with_city_key
from placelex.session import register_module_by_value
from placelex.sinks.commits import CommitTable, merge_latest_by_key, merge_sum_by_key
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.streaming.dedupe import deduplicate_within_batches
from placelex.streaming.replay import replay_in_order, read_table_stream
from placelex.streaming.runner import apply_batches
from placelex.workspace import materialize, materialize_as_table, resolve_output_folder

register_module_by_value(__name__)

LATE_AFTER_HOURS = 48
# State is bucketed by this count, so a stream cannot resume from its checkpoint if it changes.
_STATE_GROUPS = 4096
_VERSION_COLUMNS = ("event_id", "crawled_at", "row_id", "city", "event_name")
_NEWEST_FIRST = [("micros", "descending"), ("row_id", "descending")]


def _serialize_versions(versions: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    options.compression = "zstd"
    with pa.ipc.new_stream(sink, versions.schema, options=options) as writer:
        writer.write_table(versions)
    return sink.getvalue().to_pybytes()


def _upsert(stored: pa.Table, updates: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Upsert ``updates`` into ``stored`` and return the current versions and the changelog."""
    rows = pa.concat_tables([stored, updates])
    # The sort is stable, so a duplicate of a stored version does not replace it.
    order = pc.sort_indices(rows, _NEWEST_FIRST).to_numpy()
    event_codes = (
        rows["event_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    latest_indices = order[np.unique(event_codes[order], return_index=True)[1]]
    change = np.zeros(len(rows), np.int64)
    change[latest_indices] = 1
    change[: len(stored)] -= 1
    return rows.take(latest_indices), rows.append_column("change", [change]).take(
        change.nonzero()[0]
    )


def _build_version_changelog(listings: DataFrame) -> DataFrame:
    """Emit each new event version with a ``change`` of 1 and retract the previous one with -1.

    Spark's state store holds the current versions. Each state key costs a Python call, so events
    are hashed into buckets, and a micro-batch updates each affected bucket in a single call.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    micros = f"timestampdiff(MICROSECOND, {epoch}, crawled_at) AS micros"
    with_id = listings.where("event_id IS NOT NULL")
    updates = with_id.selectExpr("event_id", micros, *_VERSION_COLUMNS[2:])
    version_schema = updates.schema.toNullable()
    arrow_schema = to_arrow_schema(version_schema)

    def update_state(
        key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = pa.ipc.open_stream(state.get[0]) if state.exists else []
        incoming = (
            pa.record_batch(
                [batch[name].to_numpy() for name in arrow_schema.names],
                schema=arrow_schema,
            )
            for batch in batches
        )
        tables = (
            pa.Table.from_batches(source, arrow_schema) for source in (stored, incoming)
        )
        current, changes = _upsert(*tables)
        if len(changes):
            state.update((_serialize_versions(current),))
            yield pd.DataFrame(
                {name: changes[name].to_numpy() for name in changes.column_names}
            )

    schemas = f"{version_schema.toDDL()}, change bigint", "versions binary"
    return (
        deduplicate_within_batches(updates, ["event_id"], _NEWEST_FIRST)
        .withColumn("group", F.pmod(F.xxhash64("event_id"), F.lit(_STATE_GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(
            update_state, *schemas, "update", GroupStateTimeout.NoTimeout
        )
        .withColumn("crawled_at", F.expr(f"timestampadd(MICROSECOND, micros, {epoch})"))
    )


def maintain_current_word_counts(
    listings: DataFrame, stops: StopList, output: str
) -> DataFrame:
    """Maintain current event versions in ``versions`` and event-name word counts in ``counts``.

    Each micro-batch commits its changes to both tables without reading either.
    """
    spark = listings.sparkSession
    schema = listings.select(*_VERSION_COLUMNS).schema.toDDL()
    versions = CommitTable(
        spark, f"{output}/versions", schema, merge_latest_by_key("event_id")
    )
    counts = CommitTable(
        spark,
        f"{output}/counts",
        "city string, word string, events bigint",
        merge_sum_by_key(["city", "word"], ["events"]),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = materialize_as_table(batch)
        words = explode_keywords(with_city_key(changes), stops, "event_name")
        counts.commit(
            words.groupBy("city", "word").agg(F.sum("change").alias("events")), batch_id
        )
        versions.commit(changes.where("change = 1").select(*_VERSION_COLUMNS), batch_id)

    apply_batches(_build_version_changelog(listings), process_batch, output)
    return counts.read()


def _aggregate_arrivals(days: DataFrame) -> DataFrame:
    return days.groupBy("city", "day").agg(
        *(F.sum(name).alias(name) for name in ("on_time", "late")),
        *(F.max(name).alias(name) for name in ("crawled_at", "row_id")),
    )


def _arrivals_table(spark: SparkSession, output: str) -> CommitTable:
    """Return the table of counts and maximum ``crawled_at`` and ``row_id`` per city and day."""
    schema = """city string, day date, on_time bigint, late bigint,
                crawled_at timestamp_ntz, row_id bigint"""
    return CommitTable(spark, f"{output}/arrivals", schema, _aggregate_arrivals)


def read_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current arrival counts as ``(city, day, on_time, late)``."""
    return _arrivals_table(spark, output).read().drop("crawled_at", "row_id")


def count_arrivals(
    listings: DataFrame, output: str, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count listings per city and day in ``arrivals``; also write late rows to ``late_listings``.

    A row is late if it is more than ``late_after_hours`` behind any row with a smaller ``row_id``.
    Batches must arrive in ``row_id`` order. A watermark is unsuitable: it only advances between
    batches, so the result would depend on batch boundaries, and it drops the late rows needed here.
    """
    arrivals = _arrivals_table(listings.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if arrivals.has(batch_id):
            return
        high_water_marks = arrivals.read().agg(
            F.max("crawled_at").cast("string"), F.max("row_id")
        )
        last_crawled_at, last_row_id = high_water_marks.first()

        city = F.coalesce(city_key("city"), F.lit("")).alias("city")
        ordered = OrderedRows.of(
            batch.select("row_id", "crawled_at", city), [], ["row_id"]
        )
        max_crawled_at = F.greatest(
            "newest", F.lit(last_crawled_at).cast("timestamp_ntz")
        )
        is_late = F.when(
            F.col("row_id") <= F.lit(last_row_id),
            F.raise_error("listings arrived out of row order"),
        ).otherwise(
            F.expr(f"crawled_at + INTERVAL {late_after_hours} HOURS") < max_crawled_at
        )
        flagged = materialize(
            ordered.with_max_before(newest=F.col("crawled_at"))
            .rows.withColumn("late", F.when(is_late, 1).otherwise(0))
            .withColumns({"on_time": 1 - F.col("late"), "day": crawl_day()})
        )
        late_rows = batch.join(flagged.where("late = 1"), "row_id", "left_semi")
        write_table(late_rows, output, f"late_listings/batch={batch_id}")
        arrivals.commit(_aggregate_arrivals(flagged), batch_id)

    apply_batches(listings, process_batch, output)
    return read_arrivals(listings.sparkSession, output)


def stream_current_event_words(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count events per city and event-name word, using only each event's latest name and city."""
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    listings = read_table_stream(tables, "event_listings", output, *_VERSION_COLUMNS)
    return maintain_current_word_counts(listings, tables.stop_list(), output)


def stream_daily_arrivals(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count listings per city and day, split into on time and more than two days late."""
    output = resolve_output_folder(spark, output)
    for listings in replay_in_order(
        Tables(spark, tables_dir).listings(), "row_id", output
    ):
        count_arrivals(listings, output)
    return read_arrivals(spark, output)
