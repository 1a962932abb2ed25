"""Test that streams neither lose nor duplicate rows on restart, batch replay or new input."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from placelex import files
from placelex.catalog import jobs
from placelex.sinks.commits import CommitTable
from placelex.sources.tables import Tables
from placelex.streaming.listings import (
    count_arrivals,
    stream_current_event_words,
    stream_daily_arrivals,
)
from placelex.streaming.lookups import answer_lookups, store_answers
from placelex.streaming.replay import read_table_stream
from tests.compare import assert_matches_sql_definition, assert_rows_equal
from tests.odd_rows import make_edge_case_tables
from tests.rows import append_rows, day, make_listing, write_tables

JOBS = jobs()
STREAMED_TABLES = {
    "stream_city_top_words": "event_listings",
    "stream_word_windows": "event_listings",
    "stream_current_event_words": "event_listings",
    "stream_daily_arrivals": "event_listings",
    "stream_csv_word_cities": "event_csv_files",
    "stream_crawl_progress": "api_pages",
    "stream_response_ingest": "api_responses",
    "stream_lookup_answers": "lookup_requests",
}


def simulate_crash_before_commit(output: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the sink write."""
    for commit_log in Path(output).glob("*progress/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commit_log.iterdir() if entry.name.isdigit()
        )
        assert last_batch_id > 0
        for entry in (
            *commit_log.glob(str(last_batch_id)),
            *commit_log.glob(f".{last_batch_id}.crc"),
        ):
            entry.unlink()


def test_streams_resume_with_replayed_batch_and_new_rows(spark, tmp_path):
    def check_recovery(name: str) -> None:
        rows = make_edge_case_tables(seed=1)
        table = STREAMED_TABLES[name]
        rows["event_listings"].sort(key=lambda row: row["row_id"])
        midpoint = len(rows[table]) // 2
        tables_dir = write_tables(
            tmp_path / name / "tables", **rows | {table: rows[table][:midpoint]}
        )
        output = str(tmp_path / name / "output")

        JOBS[name](spark, tables_dir, output)
        simulate_crash_before_commit(output)
        append_rows(tables_dir, table, rows[table][midpoint:])
        assert_matches_sql_definition(
            JOBS[name](spark, tables_dir, output), name, tables_dir
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_recovery, STREAMED_TABLES))


@pytest.mark.parametrize(
    "name, fatal", [("stream_current_event_words", 4), ("stream_crawl_progress", 2)]
)
def test_recovers_from_crash_before_last_commit_of_batch(
    spark, folders, output, monkeypatch, name, fatal
):
    original_create_marker = files.create_marker
    commit_counter = count(1)

    def create_marker_or_fail(session, path: str) -> None:
        if "/_log/" in path and next(commit_counter) == fatal:
            raise InterruptedError
        original_create_marker(session, path)

    monkeypatch.setattr(files, "create_marker", create_marker_or_fail)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, folders["odd"], output)
    assert_matches_sql_definition(
        JOBS[name](spark, folders["odd"], output), name, folders["odd"]
    )


@pytest.mark.parametrize(
    "name", ["stream_current_event_words", "stream_crawl_progress"]
)
def test_micro_batches_do_not_scan_previous_commits(
    spark, folders, output, monkeypatch, name
):
    original_scan = CommitTable._scan
    commits_read = []

    def spy_scan(table: CommitTable, commits: list):
        commits_read.append(len(commits))
        return original_scan(table, commits)

    monkeypatch.setattr(CommitTable, "_scan", spy_scan)
    JOBS[name](spark, folders["odd"], output)
    *batch_commits_read, result_commits_read = commits_read
    assert not any(batch_commits_read) and result_commits_read > 1


def test_events_in_same_state_group_are_versioned_independently(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("placelex.streaming.listings._STATE_GROUPS", 4)
    rows = [
        make_listing(
            2**60 + n,
            ("Alba", "Bree", None)[n % 3],
            f"word{n % 7}",
            event_id=str(n % 100),
        )
        | {"crawled_at": day(n % 11 // 6)}
        for n in range(600)
    ]
    tables_dir = write_tables(tmp_path / "tables", event_listings=rows + rows[::5])
    counts_df = stream_current_event_words(spark, tables_dir, output)
    assert_matches_sql_definition(counts_df, "stream_current_event_words", tables_dir)
    assert spark.read.format("statestore").load(f"{output}/progress").count() == 4


def test_lookup_results_match_when_too_large_to_broadcast(spark, folders, output):
    tables = Tables(spark, folders["odd"])
    requests_df = read_table_stream(
        tables, "lookup_requests", output, "request_id", "route", "term"
    )
    answers_df = answer_lookups(
        requests_df, store_answers(*tables.corpus(), output), output, 0
    )
    assert_matches_sql_definition(answers_df, "stream_lookup_answers", folders["odd"])


def test_late_listings_are_written_to_separate_table(spark, tmp_path, output):
    day_offsets = enumerate([5, 3, 2.9])
    rows = [
        make_listing(n, "Alba", f"Chess {n}", crawled_at=day(offset))
        for n, offset in day_offsets
    ]
    arrivals_df = stream_daily_arrivals(
        spark, write_tables(tmp_path, event_listings=rows), output
    )
    assert_rows_equal(arrivals_df.selectExpr("sum(on_time)", "sum(late)"), [(2, 1)])
    late_df = spark.read.parquet(f"{output}/late_listings").drop("batch")
    assert_rows_equal(
        late_df, Tables(spark, str(tmp_path)).listings().filter("row_id = 2").collect()
    )


def test_rerun_rejects_row_id_below_high_water_mark(spark, tmp_path, output):
    tables_dir = write_tables(tmp_path, event_listings=[make_listing(10)])
    for _ in range(2):
        assert stream_daily_arrivals(spark, tables_dir, output).first().on_time == 1
    append_rows(tables_dir, "event_listings", [make_listing(5)])
    with pytest.raises(ValueError, match="out of row_id order"):
        stream_daily_arrivals(spark, tables_dir, output)


def test_count_arrivals_fails_on_out_of_order_listings(spark, tmp_path, output):
    tables = Tables(spark, write_tables(tmp_path, event_listings=[make_listing(2)]))
    reader = spark.readStream.schema(tables.listings().schema)
    stream_df = reader.parquet(tables.path("event_listings"))
    count_arrivals(stream_df, output)
    append_rows(tmp_path, "event_listings", [make_listing(1)])
    with pytest.raises(StreamingQueryException, match="out of row order"):
        count_arrivals(stream_df, output)
