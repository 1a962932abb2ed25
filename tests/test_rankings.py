"""Test rankings, their persistence and incremental updates against hand-computed results."""

import json
from pathlib import Path

import pytest

from placelex.plans.listings.versions import CurrentEvents
from placelex.plans.rankings.upkeep import (
    CityWeights,
    ServedLists,
    city_weights_incremental,
    top_words_change_feed,
)
from placelex.plans.words import Field, weigh_city_words
from tests.compare import assert_rows_equal, run_query
from tests.rows import (
    append_rows,
    day,
    event,
    frame,
    make_listing,
    listings,
    page,
    write_tables,
)


@pytest.fixture
def events(spark):
    return listings(
        spark,
        make_listing(
            1, "Alba", "Chess and Go", group_name="Chess Club", description="wine"
        ),
        make_listing(
            2, " ALBA 27601", "Wine", description="aaa, bbb, ccc, ddd, eee, red wine"
        ),
        make_listing(3, "Bree", "The"),
        make_listing(4, "12345", "Chess"),
        make_listing(5, None, "Chess"),
        make_listing(6, "", "Chess"),
    )


def read_documents_by_city(folder: str) -> dict[str, list[str]]:
    lines = (
        line
        for path in Path(folder).glob("*.json")
        for line in path.read_text().splitlines()
    )
    documents = [json.loads(line) for line in lines]
    assert len({document["city"] for document in documents}) == len(documents)
    return {document["city"]: document["events"] for document in documents}


def test_weights_and_phrase_limits_are_configurable(events, stops):
    fields = [Field("description", 0.1, 1), Field("event_name", 0.2)]
    result_df = weigh_city_words(events, stops, fields)
    assert dict(result_df.drop("city").collect()) == {
        "wine": 0.4,
        "chess": 0.2,
        "red": 0.1,
    }


@pytest.mark.parametrize(
    "weight, limit", [(0, None), (-1, None), (1 / 3, None), (1, 0)]
)
def test_text_field_rejects_invalid_weight_or_limit(weight, limit):
    with pytest.raises(ValueError):
        Field("event_name", weight, limit)


def test_replayed_batch_is_skipped_without_being_read(spark, events, stops, output):
    assert CityWeights(spark, output).add_batch(1, events.filter("row_id = 1"), stops)
    reloaded_weights = CityWeights(spark, output)
    unreadable_df = events.filter("raise_error('read again') IS NULL")
    assert not reloaded_weights.add_batch(1, unreadable_df, stops)
    assert reloaded_weights.add_batch(2, events.filter("row_id > 1"), stops)
    assert_rows_equal(
        reloaded_weights.refresh_rankings().filter("rank <= 2"),
        [("alba", 1, "wine", 4.0, 2), ("alba", 2, "chess", 3.5, 1)],
    )


def test_change_feed_updates_served_lists_idempotently(spark, folders, output):
    sql = "SELECT city, word, rank FROM {{weighted_city_rankings}} WHERE rank <= 6"
    changes_df = top_words_change_feed(spark, folders["odd"], output)
    assert {row.change for row in changes_df.collect()} == {"enter", "move", "leave"}
    served_lists = ServedLists(spark, output)
    assert_rows_equal(served_lists.table.read(), run_query(sql, folders["odd"]))
    served_lists.apply(changes_df)
    assert_rows_equal(served_lists.table.read(), run_query(sql, folders["odd"]))


def test_merging_pages_is_idempotent(spark, output):
    current_events = CurrentEvents(spark, output)
    current_events.start_from(
        listings(
            spark,
            make_listing(1, "Alba", "Old", event_id="a"),
            make_listing(2, "Alba", "Newer", event_id="b", crawled_at=day(1)),
        )
    )
    api_page = page(
        1, 0, *(event(event_id, "Café,1") for event_id in "abc"), fetched_at=day(1)
    )
    for _ in range(2):
        current_events.merge(frame(spark, "api_pages", [api_page]))
        assert_rows_equal(
            current_events.table.read().select("event_id", "event_name", "action"),
            [
                ("a", "Caf 1", "updated"),
                ("b", "Newer", "kept"),
                ("c", "Caf 1", "inserted"),
            ],
        )


def test_change_feed_rerun_is_repeatable_and_picks_up_new_rows(spark, tmp_path, output):
    rows = [
        make_listing(1, "Alba", "Wine"),
        make_listing(2, "Alba", "Chess", crawled_at=day(20)),
    ]
    tables = write_tables(tmp_path, event_listings=rows)
    for _ in range(2):
        expected = [("alba", "chess", "enter", None, 1), ("alba", "wine", "move", 1, 2)]
        assert_rows_equal(top_words_change_feed(spark, tables, output), expected)
    append_rows(
        tables, "event_listings", [make_listing(3, "Alba", "Wine", crawled_at=day(21))]
    )
    assert_rows_equal(
        top_words_change_feed(spark, tables, output),
        [("alba", "chess", "enter", None, 2)],
    )
    served_df = ServedLists(spark, output).table.read()
    assert_rows_equal(served_df, [("alba", "wine", 1), ("alba", "chess", 2)])


def test_listings_are_counted_exactly_once_when_batch_boundaries_change(
    spark, tmp_path, output
):
    rows = [
        make_listing(2 * n, "Alba", "Chess", crawled_at=day(8 * n)) for n in range(4)
    ]
    tables = write_tables(tmp_path, event_listings=rows)

    def compute_weight(*batch_starts: str) -> float:
        return (
            city_weights_incremental(spark, tables, output, batch_starts).first().weight
        )

    assert (
        compute_weight("2025-03-17") == compute_weight("2025-03-17", "2025-03-24") == 8
    )
    append_rows(
        tables, "event_listings", [make_listing(9, "Alba", "Chess", crawled_at=day(1))]
    )
    assert compute_weight("2025-03-17") == 10
    append_rows(tables, "event_listings", [make_listing(1, "Alba", "Chess")])
    with pytest.raises(ValueError, match="out of row order"):
        compute_weight("2025-03-17")
