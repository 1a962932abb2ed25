"""Streaming ingestion and progress tracking for crawls."""

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from placelex.sinks.commits import CommitTable, merge_latest_by_key
from placelex.sinks.tables import with_validation_status
from placelex.sources.pages import classify_pages
from placelex.sources.responses import UNDECODABLE, decode_responses
from placelex.sources.tables import Tables
from placelex.streaming.dedupe import deduplicate_stream, deduplicate_within_batches
from placelex.streaming.replay import read_table_stream
from placelex.streaming.runner import append_to_table, apply_batches
from placelex.workspace import materialize, resolve_output_folder

_PROGRESS_SCHEMA = "crawl_id bigint, next_offset bigint, events bigint, waiting bigint, finished boolean"


def ingest_responses(responses: DataFrame, output: str) -> DataFrame:
    """Append events from new responses to ``events`` and quarantine malformed bodies."""
    is_malformed = F.col("status").isin(*UNDECODABLE)
    events = (
        decode_responses(deduplicate_stream(responses, "response_id"))
        .where("problem IS NULL")
        .withColumn("body", F.when(is_malformed, F.col("body")))
        .selectExpr("*", "posexplode_outer(results) AS (pos, event)")
        .where(is_malformed | F.col("pos").isNotNull())
        .selectExpr(
            "response_id",
            "pos",
            "event.id AS event_id",
            "event.name AS event_name",
            "event.venue.city AS city",
            "event.group.id AS group_id",
            "event.group.name AS group_name",
            "date(fetched_at) AS day",
            "status",
            "body",
        )
    )
    stored = append_to_table(
        with_validation_status(events, is_malformed), output, "events", "verdict"
    )
    return stored.where("verdict = 'accepted'").drop("status", "body", "verdict")


def _progress(pages: DataFrame) -> DataFrame:
    """Compute the updated progress of each crawl in a micro-batch.

    Per crawl, the state store holds ``(offset, page_id, event_count)`` for the valid page with the
    lowest id at each offset, plus the end-page offsets. A batch loads state only for its crawls.
    """

    def update_state(
        key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_pages, end_offsets = state.getOption or ([], [])
        valid_pages = {page[0]: list(page) for page in stored_pages}
        end_offsets = set(end_offsets)
        for batch in batches:
            for (
                _,
                offset,
                page_id,
                event_count,
                is_valid,
                is_end,
            ) in batch.to_numpy().tolist():
                if is_valid and (
                    offset not in valid_pages or page_id < valid_pages[offset][1]
                ):
                    valid_pages[offset] = [offset, page_id, event_count]
                if is_end:
                    end_offsets.add(offset)
        state.update((list(valid_pages.values()), list(end_offsets)))

        next_offset = next(offset for offset in count() if offset not in valid_pages)
        progress = {
            "crawl_id": key,
            "next_offset": next_offset,
            "events": sum(valid_pages[offset][2] for offset in range(next_offset)),
            "waiting": sum(offset > next_offset for offset in valid_pages),
            "finished": next_offset in end_offsets,
        }
        yield pd.DataFrame(progress)

    event_count_expr = "coalesce(array_size(results), 0) AS events"
    summaries = classify_pages(pages).selectExpr(
        "crawl_id", "page_offset", "page_id", event_count_expr, "good", "is_end"
    )
    state_schema = "good array<array<bigint>>, ends array<bigint>"
    dedupe_keys = ["crawl_id", "page_offset", "good", "is_end"]
    return (
        deduplicate_within_batches(summaries, dedupe_keys, [("page_id", "ascending")])
        .groupBy("crawl_id")
        .applyInPandasWithState(
            update_state,
            _PROGRESS_SCHEMA,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def track_crawl_progress(pages: DataFrame, output: str) -> DataFrame:
    """Maintain one row per crawl in ``crawls``, upserting only the crawls in each micro-batch."""
    crawls = CommitTable(
        pages.sparkSession,
        f"{output}/crawls",
        _PROGRESS_SCHEMA,
        merge_latest_by_key("crawl_id"),
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # A replayed batch is not committed again, but must still be evaluated to rebuild the state.
        crawls.commit(materialize(updates), batch_id)

    apply_batches(_progress(pages), upsert_batch, output)
    return crawls.read()


def stream_response_ingest(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Decode responses as they arrive and store their raw events exactly once."""
    output = resolve_output_folder(spark, output)
    columns = ("response_id", "fetched_at", "body")
    responses = read_table_stream(
        Tables(spark, tables_dir), "api_responses", output, *columns
    )
    return ingest_responses(responses, output)


def stream_crawl_progress(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Track each crawl's contiguous range of valid pages from offset 0, in any arrival order.

    ``events`` counts the events in that range; ``waiting`` counts the valid offsets beyond it.
    """
    output = resolve_output_folder(spark, output)
    columns = ("page_id", "crawl_id", "page_offset", "problem", "meta", "results")
    pages = read_table_stream(Tables(spark, tables_dir), "api_pages", output, *columns)
    return track_crawl_progress(pages, output)
