"""Incrementally maintained top-six rankings over streaming listings.

Spark's state store holds the running total of every (key, item) pair and emits those updated by
each micro-batch. No watermark is set, because every row counts however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList
from placelex.operators.joins import get_shuffle_partitions
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.words import count_city_words, explode_keywords, weigh_city_words
from placelex.sinks.commits import CommitTable, merge_latest_by_key
from placelex.sinks.landing import land_texts
from placelex.sinks.tables import with_validation_status
from placelex.sources.csv_files import most_fields_of, read_event_records
from placelex.sources.tables import Tables
from placelex.streaming.replay import limit_files_per_trigger, read_table_stream
from placelex.streaming.runner import append_to_table, apply_batches
from placelex.workspace import materialize, resolve_output_folder


def maintain_top_k(
    totals: DataFrame, key_col: str, item_col: str, score_col: str, output: str
) -> DataFrame:
    """Maintain the top-k table ``lists`` from a streaming aggregate with non-decreasing totals.

    An item can only enter the top k when its total changes, so it is enough to rank each key's
    stored top k together with its updated items. The key's other items need not be read.
    """
    types = dict(totals.dtypes)
    schema = f"{key_col} {types[key_col]}, rank int, {item_col} {types[item_col]}, {score_col} {types[score_col]}"
    rankings = CommitTable(
        totals.sparkSession, f"{output}/lists", schema, merge_latest_by_key(key_col)
    )
    order = ranking_order(score_col, item_col)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_top_k = materialize(top_k(batch, [key_col], order))
        stored_top_k = rankings.read(
            only=batch_top_k.filter("rank = 1").select(key_col)
        )
        # At most twelve rows per key, so one shuffle by key serves both the merge and the ranking.
        candidates = stored_top_k.unionByName(batch_top_k).repartition(key_col)
        merged = candidates.groupBy(key_col, item_col).agg(
            F.max(score_col).alias(score_col)
        )
        rankings.commit(top_k(merged, [key_col], order), batch_id)

    apply_batches(totals, process_batch, output)
    return rankings.read()


def maintain_city_top_words(
    listings: DataFrame, stops: StopList, output: str
) -> DataFrame:
    """Maintain the top six words by weight for each city."""
    return maintain_top_k(
        weigh_city_words(listings, stops), "city", "word", "weight", output
    )


def maintain_word_top_cities(
    records: DataFrame, stops: StopList, output: str
) -> DataFrame:
    """Maintain the top six cities for each word from a stream of CSV records.

    Each file is parsed once into the ``events`` table, with invalid records quarantined. The
    counts are then streamed from that table.
    """
    repartitioned = records.repartition(get_shuffle_partitions(records))
    validated = with_validation_status(repartitioned, F.col("reason").isNotNull())
    stored = append_to_table(validated, output, "events", "verdict")
    reader = limit_files_per_trigger(
        records.sparkSession.readStream, len(stored.inputFiles())
    )
    events = (
        reader.schema(stored.schema)
        .parquet(f"{output}/events")
        .filter("reason IS NULL")
    )
    return maintain_top_k(count_city_words(events, stops), "word", "city", "n", output)


def maintain_windowed_top_words(
    listings: DataFrame, stops: StopList, output: str
) -> DataFrame:
    """Maintain the top six event-name words per seven-day window, sliding daily at midnight."""
    counts = (
        explode_keywords(listings, stops, "event_name")
        .select(F.window("crawled_at", "7 days", "1 day"), "word")
        .groupBy(F.expr("date(window.start) AS window_start"), "word")
        .agg(F.count("*").alias("n"))
    )
    return maintain_top_k(counts, "window_start", "word", "n", output)


def stream_city_top_words(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all listings and return the top six words by weight for each city."""
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    columns = ("city", "event_name", "group_name", "description")
    listings = read_table_stream(tables, "event_listings", output, *columns)
    return maintain_city_top_words(listings, tables.stop_list(), output)


def stream_csv_word_cities(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Land and stream all pending CSV exports, and return the top six cities for each word."""
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    exports = tables.read("event_csv_files")
    landing_dir = f"{output}/landing"
    land_texts(exports, landing_dir)
    reader = limit_files_per_trigger(spark.readStream, exports.count())
    max_fields = most_fields_of(exports, "csv_text")
    records = read_event_records(
        reader, landing_dir, crlf=False, most_fields=max_fields
    )
    return maintain_word_top_cities(records, tables.stop_list(), output)


def stream_word_windows(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top six event-name words per sliding week; late rows update earlier windows."""
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    listings = read_table_stream(
        tables, "event_listings", output, "event_name", "crawled_at"
    )
    return maintain_windowed_top_words(listings, tables.stop_list(), output)
