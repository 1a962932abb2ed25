"""Tests for event expiry: releases written, listings scored and skew handling."""

import pytest
from pyspark.sql import functions as F

from placelex.plans.rankings import expiry
from placelex.plans.words import weigh_city_words
from tests.rows import day, make_listing, listings

CUTOFF = "2025-03-03"
RETAINED_LISTINGS = [
    make_listing(1, "Alba", "Chess", event_id="7", crawled_at=day(-9)),
    *[make_listing(2, "Alba", "Chess Club", event_id="7")] * 2,
    make_listing(3, "Alba", event_id="7", crawled_at=None),
    make_listing(4, None, "Yoga"),
]
EXPIRED_LISTINGS = [
    *[make_listing(5, "Alba", "Chess Wine", event_id="4", crawled_at=day(-1))] * 2,
    make_listing(6, "Bree", "Golf", crawled_at=None),
    # This row has no event_id, but its row_id collides with the ID of a retained event.
    make_listing(7, "Alba", "Film", crawled_at=day(-1)),
]


@pytest.mark.parametrize(
    ("rows", "releases"),
    [
        (RETAINED_LISTINGS, 1),
        (EXPIRED_LISTINGS, 2),
        (RETAINED_LISTINGS + EXPIRED_LISTINGS, 2),
    ],
)
def test_initial_run_scores_each_listing_once(
    spark, stops, output, monkeypatch, rows, releases
):
    scored_row_ids = []

    def spy_weigh_city_words(df, stop_list):
        scored_row_ids.extend(row.row_id for row in df.collect())
        return weigh_city_words(df, stop_list)

    monkeypatch.setattr(expiry, "weigh_city_words", spy_weigh_city_words)
    assert (
        expiry.expire_events(listings(spark, *rows), stops, output, CUTOFF).number
        == releases
    )
    assert sorted(scored_row_ids) == [row["row_id"] for row in rows]


def test_skewed_event_rows_are_flagged_across_multiple_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = (make_listing(n, event_id="a", crawled_at=day(-n)) for n in range(400))
    active_df = expiry._flag_active_events(listings(spark, *rows), CUTOFF).filter(
        "is_seen"
    )
    rows_per_task = [
        row["count"] for row in active_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 300
