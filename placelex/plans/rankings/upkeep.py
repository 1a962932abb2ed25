"""Update stored rankings incrementally, without a full rebuild."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawled_before
from placelex.functions.phrases import StopList
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.rankings.weighted import CITY_WORDS, rank_city_words
from placelex.plans.words import compute_subset_and_total_weights, weigh_city_words
from placelex.sinks.commits import CommitTable, merge_latest_by_key
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.workspace import materialize, resolve_output_folder


def _aggregate_weights(weights: DataFrame) -> DataFrame:
    return weights.groupBy("city", "word").agg(
        F.sum("weight").alias("weight"), F.max("last_batch").alias("last_batch")
    )


def _in_period(start: str, end: str) -> Column:
    """Return a predicate for crawl dates in ``[start, end)``; '' leaves that side unbounded."""
    lower_bound = ~crawled_before(start) if start else F.lit(True)
    return lower_bound & crawled_before(end) if end else lower_bound


class CityWeights:
    """Stored word weights per city, updated incrementally from numbered batches of listings."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "city string, word string, weight double, last_batch int"
        self.output = output
        self.table = CommitTable(
            spark, f"{output}/city_weights", schema, _aggregate_weights
        )

    def add_batch(
        self,
        batch_id: int,
        listings: DataFrame,
        stops: StopList,
        label: str | None = None,
    ) -> bool:
        """Add a batch's weights unless its label (default: ``batch_id``) is already committed."""
        weights = weigh_city_words(listings, stops).withColumn(
            "last_batch", F.lit(batch_id)
        )
        return self.table.commit(weights, label or batch_id)

    def add_period(
        self, batch_id: int, listings: DataFrame, stops: StopList, start: str, end: str
    ) -> bool:
        """Add the listings in a period that have not been processed yet.

        Each commit is labelled with its period, ``row_id`` high-water mark and row count, so a
        listing is counted once even if period boundaries change or the table grows between runs.
        """
        is_processed, committed_count = F.lit(False), 0
        for label in self.table.labels():
            period_start, period_end, max_row_id, row_count = label.split("_")
            is_processed |= _in_period(period_start, period_end) & (
                F.col("row_id") <= int(max_row_id)
            )
            committed_count += int(row_count)
        is_new = _in_period(start, end) & ~is_processed
        matched_count, row_count, max_row_id = listings.agg(
            F.count_if(is_processed),
            F.count_if(is_new),
            F.max(F.when(is_new, F.col("row_id"))),
        ).first()
        if matched_count > committed_count:
            raise ValueError("listings arrived out of row order")
        label = f"{start}_{end}_{max_row_id}_{row_count}"
        return row_count > 0 and self.add_batch(
            batch_id, listings.filter(is_new), stops, label
        )

    def refresh_rankings(self) -> DataFrame:
        rankings = rank_city_words(self.table.read(), "last_batch")
        return write_table(rankings, self.output, CITY_WORDS, ["city", "rank"])


def list_changes(old_rankings: DataFrame, new_rankings: DataFrame) -> DataFrame:
    """Diff two rankings, labelling each changed entry as 'enter', 'move' or 'leave'."""
    old = old_rankings.selectExpr("city", "word", "rank AS old_rank")
    new = new_rankings.selectExpr("city", "word", "rank AS new_rank")
    change_expr = """CASE WHEN old_rank IS NULL THEN 'enter' WHEN new_rank IS NULL THEN 'leave'
                     ELSE 'move' END AS change"""
    return (
        old.join(new, ["city", "word"], "full")
        .filter("old_rank IS DISTINCT FROM new_rank")
        .selectExpr("city", "word", change_expr, "old_rank", "new_rank")
    )


class ServedLists:
    """Serving table of each city's top words, updated through row-level changes."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        merge_latest = merge_latest_by_key("city", "word")
        self.table = CommitTable(
            spark,
            f"{output}/served_lists",
            "city string, word string, rank int",
            lambda df: merge_latest(df).filter("rank IS NOT NULL"),
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert and delete entries. Idempotent, because each change carries the final rank."""
        self.table.commit(changes.selectExpr("city", "word", "new_rank AS rank"))


def city_weights_incremental(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    batch_starts: Sequence[str] = ("2025-03-17", "2025-03-24"),
) -> DataFrame:
    """Build weighted city rankings one crawl batch at a time, reading each text once.

    A new batch begins on each date in ``batch_starts``. The last batch is submitted twice to
    simulate a retry and is counted once. Later runs add only newly arrived listings.
    """
    listings, stops = Tables(spark, tables_dir).corpus()
    weights = CityWeights(spark, resolve_output_folder(spark, output))
    batches = list(enumerate(pairwise(["", *batch_starts, ""]), start=1))
    for batch_id, period in [*batches, batches[-1]]:
        weights.add_period(batch_id, listings, stops, *period)
    return weights.refresh_rankings()


def top_words_change_feed(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    since: str = "2025-03-17",
) -> DataFrame:
    """Return changes to each city's top six words from listings crawled on or after ``since``.

    The old rankings are stored first, then only changes are applied. The feed is always the diff
    between the old and new rankings, so a rerun returns the same result.
    """
    listings, stops = Tables(spark, tables_dir).corpus()
    weights = materialize(
        compute_subset_and_total_weights(listings, crawled_before(since), stops)
    )

    def rank_by(weight_col: str) -> DataFrame:
        ranked = top_k(
            weights.filter(F.col(weight_col) > 0),
            ["city"],
            ranking_order(weight_col, "word"),
        )
        return ranked.select("city", "word", "rank")

    output = resolve_output_folder(spark, output)
    served = ServedLists(spark, output)
    served.table.commit(rank_by("weight"), "initial")
    new_rankings = rank_by("weight_all")
    feed = write_table(
        list_changes(rank_by("weight"), new_rankings), output, "list_changes", ["city"]
    )
    served.apply(list_changes(served.table.read(), new_rankings))
    return feed
