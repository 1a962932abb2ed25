"""Test ranks, running aggregates and joins on skewed data, with a third of the rows in one key."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from placelex.operators import joins
from placelex.operators.copies import deduplicate_by_key
from placelex.operators.joins import join_lookup
from placelex.operators.ordering import OrderedRows
from placelex.operators.ranking import (
    ranking_order,
    get_most_frequent_values,
    get_latest_records,
    rank_within_groups,
    top_k,
)
from tests.compare import assert_rows_equal, get_physical_plan

_rng = random.Random(1)
ROWS = [(_rng.choice("hhhhwwwabcde"), n, _rng.randint(0, 9)) for n in range(900)]
SCHEMA = "key string, item bigint, score bigint"


def group_sorted_rows(sort_key) -> list[list[tuple]]:
    rows = sorted(ROWS, key=lambda row: (row[0], sort_key(row)))
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


RANKED_ROWS = [
    (*row, rank)
    for group in group_sorted_rows(lambda row: (-row[2], row[1]))
    for rank, row in enumerate(group, start=1)
]


@pytest.mark.parametrize("rows_per_task", [1, 150, 10_000])
def test_ranks_do_not_depend_on_rows_per_task(spark, rows_per_task):
    df = spark.createDataFrame(ROWS, SCHEMA)
    order = ranking_order("score", "item")
    assert_rows_equal(
        rank_within_groups(df, ["key"], order, rows_per_task=rows_per_task), RANKED_ROWS
    )


def test_large_group_is_split_across_tasks(spark):
    ordered = OrderedRows.of(
        spark.createDataFrame(ROWS, SCHEMA), ["key"], ["item"], 150
    )
    assert (
        ordered.frame.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        <= 150
    )


@pytest.mark.parametrize(
    "keys, rows_per_task", [(["key"], 150), (["key"], 10_000), ([], 150)]
)
def test_lag_and_running_aggregates_span_slice_boundaries(spark, keys, rows_per_task):
    result_df = (
        OrderedRows.of(
            spark.createDataFrame(ROWS, SCHEMA), keys, ["item"], rows_per_task
        )
        .with_previous("item")
        .with_sum_before(total=F.col("score"))
        .with_max_before(most=F.col("score"))
        .rows.select("item", "previous.item", "total", "most")
    )
    expected = []
    for group in group_sorted_rows(lambda row: row[1]) if keys else [ROWS]:
        for i, (_, item, _) in enumerate(group):
            scores = [score for _, _, score in group[:i]]
            previous = group[i - 1][1] if i else None
            expected.append((item, previous, sum(scores), max(scores, default=None)))
    assert_rows_equal(result_df, expected)


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = top_k(
        spark.createDataFrame(ROWS, SCHEMA), ["key"], ranking_order("score", "item")
    )
    assert_rows_equal(top_k_df, [row for row in RANKED_ROWS if row[-1] <= 6])
    assert "row_number(), 6, Partial" in get_physical_plan(top_k_df)


def test_latest_records_and_most_frequent_values_skip_null_keys(spark):
    rows = [("a", 1, 5), ("a", 2, None), ("a", 0, 3), (None, 9, 9)]
    rows = spark.createDataFrame(rows, SCHEMA)
    assert_rows_equal(get_latest_records(rows, "key", "item"), [("a", 2, None)])
    assert_rows_equal(get_most_frequent_values(rows, "key", "score"), [("a", 3, 1)])


def test_lookup_join_to_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_deduplication_keeps_preferred_row_per_key(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.sql(
        "VALUES ('a', 1), ('c', 1), ('b', 2), ('d', 3), ('d', 3) AS t(text, id)"
    )
    assert_rows_equal(
        deduplicate_by_key(df, "id", df.text), [("c", 1), ("b", 2), ("d", 3)]
    )
