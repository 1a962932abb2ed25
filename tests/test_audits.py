"""Tests for the listing, place, crawl and request audits, using hand-computed expected results."""

from placelex.plans.crawl.coverage import measure_yield
from placelex.plans.crawl.responses import profile_event_fields, validate_responses
from placelex.plans.dashboard.traffic import find_bursts
from placelex.plans.listings.quality import (
    find_carried_forward_values,
    validate_listings,
)
from placelex.plans.listings.series import find_recurring_series
from placelex.plans.listings.versions import build_version_history
from placelex.plans.places.cities import find_fallback_cities, propose_merges
from placelex.plans.places.venues import find_swapped_positions
from placelex.plans.rankings.analysis import rank_by_groups
from tests.compare import assert_rows_equal
from tests.rows import (
    day,
    event,
    frame,
    make_listing,
    listings,
    page,
    make_request,
    make_response,
)


def test_validation_writes_accepted_rows_quarantined_rows_and_rule_counts(
    spark, output
):
    rows = [make_listing(n, "Alba", "Chess", event_id="a") for n in (1, 2)] + [
        make_listing(3, "7", "A, b")
    ]
    validate_listings(listings(spark, *rows), output)
    assert_rows_equal(
        spark.read.parquet(f"{output}/listings").select("row_id", "verdict", "rules"),
        [
            (1, "accepted", []),
            (2, "quarantined", ["repeat"]),
            (3, "quarantined", ["no_id", "no_city", "not_cleaned"]),
        ],
    )
    counts = dict(spark.read.parquet(f"{output}/rule_counts").collect())
    assert counts == {"repeat": 1, "no_id": 1, "no_city": 1, "not_cleaned": 1}


def test_carried_forward_values_resolve_to_their_source_row(spark):
    rows = [make_listing(10 * n, group_id=n, venue_id=5) for n in range(1, 40)]
    expected = [(10 * n, "venue", 10) for n in range(2, 40)]
    assert_rows_equal(
        find_carried_forward_values(
            listings(spark, *rows, make_listing(999, venue_id=5))
        ),
        expected,
    )


def test_reverting_to_an_earlier_name_creates_a_new_version(spark):
    names = {4: "A", 1: "A", 2: None, 3: "A"}
    rows = [
        make_listing(row_id, event_id="e", event_name=name, crawled_at=day(offset))
        for offset, (row_id, name) in enumerate(names.items())
    ]
    assert_rows_equal(
        build_version_history(listings(spark, *rows)).drop("event_id", "venue_id"),
        [
            (1, 4, "A", day(0), day(2), 2),
            (2, 2, None, day(2), day(3), 1),
            (3, 3, "A", day(3), None, 1),
        ],
    )


def test_merges_only_city_spellings_that_share_a_group(spark):
    cities = [*["Alba"] * 3, "Albx", "Alba, NC", "Bree"]
    rows = [make_listing(n, city, group_id=1) for n, city in enumerate(cities)]
    assert_rows_equal(
        propose_merges(listings(spark, *rows, make_listing(9, "Alma", group_id=2))),
        [("albx", "alba", "typo", 1, 1), ("alba, nc", "alba", "state_code", 1, 1)],
    )


def test_small_cities_fall_back_to_the_nearest_large_city(spark):
    city_latitudes = [
        ("Big", 0.0),
        ("Big", 0.1),
        ("Near", 0.2),
        ("Nearer", 0.21),
        ("Far", 5.0),
    ]
    rows = [
        make_listing(n, city, longitude=9.0, lattitude=lat)
        for n, (city, lat) in enumerate(city_latitudes)
    ]
    assert_rows_equal(
        find_fallback_cities(listings(spark, *rows), enough=2),
        [
            ("near", 1, "big", 11_119),
            ("nearer", 1, "big", 12_231),
            ("far", 1, None, None),
        ],
    )


def test_distinguishes_swapped_coordinates_from_distant_venues(spark):
    coordinates = [(-100.1, 35.1), (35.1, -100.1), (10.0, 50.0), (0.0, 0.0)]
    rows = [
        make_listing(
            n,
            venue_id=n,
            longitude=lon,
            lattitude=lat,
            group_lon=-100.0,
            group_lat=35.0,
        )
        for n, (lon, lat) in enumerate(coordinates)
    ]
    assert_rows_equal(
        find_swapped_positions(listings(spark, *rows)), [(1, 35.1, -100.1, 0, 1)]
    )


def test_recurring_series_requires_distinct_events(spark):
    observations = [("a", "Go!", 0), ("b", "go", 7), ("c", " GO", 14), ("c", "Go", 20)]
    rows = [
        make_listing(
            n, event_id=event_id, event_name=name, group_id=1, crawled_at=day(offset)
        )
        for n, (event_id, name, offset) in enumerate(
            observations + [("d", "Once", 0)] * 3
        )
    ]
    expected = (1, "go", 3, 4, day(0).date(), day(14).date(), 7.0)
    assert_rows_equal(find_recurring_series(listings(spark, *rows)), [expected])


def test_ranks_by_distinct_groups_rather_than_listing_count(spark, stops):
    group_events = [*[(1, "Sales")] * 5, (2, "Chess"), (3, "Chess")]
    rows = [
        make_listing(n, "Alba", name, group_id=group)
        for n, (group, name) in enumerate(group_events)
    ]
    expected = [("alba", 1, "chess", 2, 2), ("alba", 2, "sales", 1, 5)]
    assert_rows_equal(rank_by_groups(listings(spark, *rows), stops), expected)


def test_burst_baseline_is_the_trailing_seven_day_average(spark):
    day_offsets = [0, 6, 6] + [7] * 6 + [8] * 6 + [9] * 6
    requests = [
        make_request(n, "document", "Alba", offset)
        for n, offset in enumerate(day_offsets)
    ]
    assert_rows_equal(
        find_bursts(frame(spark, "lookup_requests", requests)).select(
            "day", "requests", "usual"
        ),
        [(day(7).date(), 6, 3 / 7), (day(8).date(), 6, 8 / 7)],
    )


def test_steady_traffic_from_the_first_day_is_not_a_burst(spark):
    day_offsets = list(range(9)) * 10 + [3] * 30
    requests = [
        make_request(n, "document", "Alba", offset)
        for n, offset in enumerate(day_offsets)
    ]
    actual_df = find_bursts(frame(spark, "lookup_requests", requests)).select(
        "day", "requests", "usual"
    )
    assert_rows_equal(actual_df, [(day(3).date(), 40, 10.0)])


def test_event_discovery_is_attributed_to_the_first_seed_that_returned_it(spark):
    pages = [
        page(1, 0, event("a"), event("b"), fetched_at=day(1)),
        page(2, 1, fetched_at=day(1)),
        page(3, 0, event("a"), city="Bree"),
    ]
    assert_rows_equal(
        measure_yield(frame(spark, "api_pages", pages * 2)),
        [("Alba", "NC", 2, 2, 1, 1, 0.5), ("Bree", "NC", 1, 1, 1, 0, 1.0)],
    )


def test_malformed_responses_are_quarantined_with_their_raw_body(spark, output):
    # The malformed bodies are synthetic test data.
    rows = [
        make_response(1, 0, event("a")),
        make_response(2, 1, body='{"meta'),
        make_response(3, 2, body="{}"),
    ]
    for _ in range(2):
        validate_responses(frame(spark, "api_responses", rows * 2), output)
    assert_rows_equal(
        spark.read.parquet(f"{output}/checks/verdict=quarantined").select(
            "status", "body"
        ),
        [("invalid", '{"meta'), ("no_count", "{}")],
    )


def test_field_profile_stops_at_depth_two_and_counts_each_event_once_per_path(spark):
    body = '{"results": [{"a": {"b": {"c": 1}}, "a.b": null, "A": null}, 7, null, {}]}'
    profile_df = profile_event_fields(
        frame(spark, "api_responses", [make_response(1, 0, body=body)] * 3)
    )
    assert_rows_equal(
        profile_df.select("path", "events", "nulls"),
        [("a", 1, 0), ("a.b", 1, 1), ("A", 1, 1)],
    )
