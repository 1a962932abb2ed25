"""Test reading CSV exports and stop lists. The malformed inputs are synthetic."""

import json

import pytest

from placelex.catalog import jobs
from placelex.functions.phrases import distinct_phrases, extract_keywords
from placelex.plans.listings.loading import load_event_csv
from placelex.sources.stop_list import read_stop_list, build_stop_list
from tests.compare import assert_rows_equal
from tests.rows import (
    CSV_HEADER,
    make_csv_file,
    make_csv_record,
    make_listing,
    write_tables,
)

JOBS = jobs()


def write_files(folder, *texts: str) -> str:
    folder.mkdir(exist_ok=True)
    for index, text in enumerate(texts):
        (folder / f"{index}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("first, second", [("\n", "\r\n"), ("\r\n", "\n")])
def test_loads_csv_with_mixed_line_endings(spark, tmp_path, output, first, second):
    unquoted = make_csv_record(group_urlname="x")
    quoted = make_csv_record(group_urlname='"y"')
    text = (
        CSV_HEADER
        + first
        + unquoted
        + second
        + second
        + quoted
        + second
        + unquoted
        + first
    )
    valid_df, quarantined_df = load_event_csv(
        spark, write_files(tmp_path / "in", text), output
    )
    assert_rows_equal(valid_df.select("group_urlname"), zip("xyx"))
    assert quarantined_df.count() == 0


def test_malformed_records_are_quarantined_with_file_and_reason(
    spark, tmp_path, output
):
    reason_by_record = {
        CSV_HEADER: "venue_id is not a number",
        make_csv_record() + ",extra": "wrong number of fields",
        "too,few": "wrong number of fields",
        "  ": "wrong number of fields",
        make_csv_record(venue_id=2**63): "venue_id is not a number",
        make_csv_record(group_id="1.0"): "group_id is not a number",
        make_csv_record(longitude="NaN"): "longitude is not a number",
        make_csv_record(group_lat="1d"): "group_lat is not a number",
    }
    valid_record = make_csv_record(venue_id=-(2**63), longitude="-.5")
    text = "\n".join([CSV_HEADER, valid_record, *reason_by_record, valid_record])
    folder = write_files(tmp_path / "in", text, "", CSV_HEADER)
    for _ in range(2):
        valid_df, quarantined_df = load_event_csv(spark, folder, output)
        assert_rows_equal(
            valid_df.select("venue_id", "longitude"), [(-(2**63), -0.5)] * 2
        )
        assert_rows_equal(
            quarantined_df.select("reason"), zip(reason_by_record.values())
        )
    assert (
        quarantined_df.filter("file LIKE '%/0.csv' AND record = 'too,few'").count() == 1
    )


def test_stop_list_lines_are_tokenized_like_text(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes(b"Don't \r\n\nTHE\nthe\n")
    assert read_stop_list(spark, str(path)).words == {"don", "t", "the"}
    assert {"the", "don", "t"} < read_stop_list(spark, None).words


def test_loads_stop_list_with_many_words_or_duplicates(spark, tmp_path):
    stop_list = build_stop_list(
        spark.range(60_000).selectExpr("concat('é', id) AS word")
    )
    text_df = spark.createDataFrame([("É59999 é60000 red é17 wine",)], "text string")
    actual = text_df.select(
        extract_keywords("text", stop_list), distinct_phrases("text", stop_list)
    ).first()
    assert actual == (["é60000", "red", "wine"], ["é60000 red", "wine"])

    rows = {
        "stop_words": [{"word": "the"}] * 50_001,
        "event_listings": [make_listing(1, "Alba", "The")],
    }
    assert_rows_equal(
        JOBS["stop_list_hits"](spark, write_tables(tmp_path, **rows)),
        [("the", 1, 0, 0)],
    )


@pytest.mark.parametrize("field", ["x", '"two\nlines"'])
def test_very_wide_record_is_quarantined_on_direct_load(spark, tmp_path, output, field):
    text = "\n".join(
        [CSV_HEADER, ",".join([field] * 21_000), make_csv_record(event_id="a")]
    )
    valid_df, quarantined_df = load_event_csv(
        spark, write_files(tmp_path / "in", text), output
    )
    assert (valid_df.count(), quarantined_df.count()) == (1, 1)


@pytest.mark.parametrize("name", ["event_csv_load", "stream_csv_word_cities"])
def test_very_wide_record_is_quarantined_after_landing(spark, tmp_path, output, name):
    text = "\n".join(
        [CSV_HEADER, "x," * 21_000, make_csv_record(city="Alba", event_name="Chess")]
    )
    tables_dir = write_tables(tmp_path, event_csv_files=[make_csv_file(1, text)])
    assert JOBS[name](spark, tables_dir, output).count() == 1
    assert (
        spark.read.parquet(f"{output}/events").filter("verdict = 'quarantined'").count()
        == 1
    )
