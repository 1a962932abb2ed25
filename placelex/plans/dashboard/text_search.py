"""Full-text search over current events, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList, extract_keywords
from placelex.operators.joins import join_lookup, join_skewed, get_shuffle_partitions
from placelex.operators.ranking import (
    DISPLAY_LIMIT,
    ranking_order,
    get_latest_records,
    top_k,
)
from placelex.plans.dashboard.search import count_word_searches
from placelex.plans.words import ALL_FIELDS, total_weight
from placelex.session import register_module_by_value
from placelex.sinks.keyed import write_keyed
from placelex.sources.tables import Tables
from placelex.workspace import materialize_as_table, resolve_output_folder

register_module_by_value(__name__)

BM25_K1 = 1.2
BM25_B = 0.75
# Computing per-event term frequencies takes about 20 times the text size in memory.
TEXT_BYTES_PER_TASK = 4 << 20
ENTRIES_PER_SHARD = 2_000_000
SEARCHES_PER_BLOCK = 500_000
_SCORE_DECIMALS = 6
# Scores that differ by more than this cannot tie after rounding.
_ROUNDING_TOLERANCE = 2 * 10**-_SCORE_DECIMALS


def build_inverted_index(
    listings: DataFrame, stops: StopList, bytes_per_task: int = TEXT_BYTES_PER_TASK
) -> DataFrame:
    """Return ``(word, event_id, impact)`` postings with each keyword's BM25 score contribution.

    Uses the latest listing of each event and weights term frequencies by field.
    """
    text_bytes = F.octet_length(F.concat_ws(" ", *(f.name for f in ALL_FIELDS)))
    n_events, mean_bytes = listings.agg(
        F.count_distinct("event_id"), F.avg(text_bytes)
    ).first()
    n_partitions = max(
        get_shuffle_partitions(listings),
        int(n_events * (mean_bytes or 0)) // bytes_per_task + 1,
    )
    # Deduplicate before repartitioning so that a hot event's old listings cannot skew one task.
    latest = get_latest_records(
        listings, "event_id", "crawled_at", "row_id"
    ).repartition(n_partitions, "event_id")
    keywords = latest.select(
        "event_id", *(extract_keywords(f.name, stops).alias(f.name) for f in ALL_FIELDS)
    )
    doc_length = (
        sum(F.size(f.name).cast("long") * f.milliweight for f in ALL_FIELDS) / 1000
    )
    # Unlike unpivot, stack preserves the partitioning by event, which avoids shuffling words here.
    fields = ", ".join(f"'{f.name}', {f.name}" for f in ALL_FIELDS)
    term_freqs = materialize_as_table(
        keywords.withColumn("length", doc_length)
        .selectExpr(
            "event_id",
            "length",
            f"stack({len(ALL_FIELDS)}, {fields}) AS (field, words)",
        )
        .withColumn("word", F.explode("words"))
        .groupBy("event_id", "length", "word")
        .agg(total_weight(ALL_FIELDS, copies=None).alias("uses"))
    )
    vocabulary = materialize_as_table(
        term_freqs.groupBy("word")
        .agg(F.count("*").alias("holders"), F.sum("uses").alias("all_uses"))
        .withColumn("rarity", F.ln((n_events + 1) / (F.col("holders") + 0.5)))
    )
    mean_doc_length = (vocabulary.agg(F.sum("all_uses")).first()[0] or 1) / max(
        n_events, 1
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_doc_length)
    impact = (
        F.col("rarity") * (BM25_K1 + 1) * F.col("uses") / (F.col("uses") + length_norm)
    )
    postings = join_skewed(term_freqs, vocabulary, "word", "holders")
    return postings.select("word", "event_id", impact.alias("impact"))


def _compute_word_stats(index: DataFrame, k: int) -> DataFrame:
    """Return ``(word, holders, floor)``: document frequency and a top-``k`` impact lower bound.

    Events are hashed into ``k`` buckets, so at least ``k`` events reach the smallest bucket
    maximum. The bound is zero if any bucket is empty.
    """
    return (
        index.groupBy("word", F.pmod(F.hash("event_id"), F.lit(k)))
        .agg(F.count("*").alias("holders"), F.max("impact").alias("best"))
        .groupBy("word")
        .agg(
            F.sum("holders").alias("holders"),
            F.expr(f"if(count(*) = {k}, min(best), 0) floor"),
        )
    )


def _select_top_k_candidates(
    events: np.ndarray, scores: np.ndarray, threshold: float, k: int
) -> np.ndarray:
    """Return the indices of events that could rank in the top ``k`` after scores are rounded."""
    (idx,) = (scores >= threshold - _ROUNDING_TOLERANCE).nonzero()
    if len(idx) > k:
        idx = idx[
            scores[idx] >= np.partition(scores[idx], -k)[-k] - _ROUNDING_TOLERANCE
        ]
    if len(idx) > k:
        idx = idx[np.lexsort((events[idx], scores[idx]))]
        idx = np.append(idx[:k], idx[k:][scores[idx[k:]] != scores[idx[:-k]]])
    return idx


def _iter_search_word_ids(
    searches: pa.Table, words: pa.Array, doc_freqs: np.ndarray
) -> Iterator[list[int]]:
    """Yield each search's indices into ``words``, most frequent first, skipping unknown words."""
    search_words = pc.split_pattern(searches["words"].combine_chunks(), " ")
    ids = pc.index_in(search_words.flatten(), words).fill_null(-1).to_numpy()
    search_idx = pc.list_parent_indices(search_words).to_numpy()[ids >= 0]
    ids = ids[ids >= 0]
    sorted_ids = ids[np.lexsort((-doc_freqs[ids], search_idx))].tolist()
    offsets = np.searchsorted(search_idx, np.arange(len(search_words) + 1)).tolist()
    return (sorted_ids[start:end] for start, end in pairwise(offsets))


def _search_shard(postings: pa.Table, searches: pa.Table, k: int) -> pa.Table:
    """Return ``(terms, event_id, score)`` for each search's top candidates in one shard.

    Events that match only a search's most frequent word are skipped: that word's posting list is
    not scanned per search, only probed for events that match the other words.
    """
    words, ids = (
        postings[c].combine_chunks().dictionary_encode() for c in ("word", "event_id")
    )
    id_order = pc.sort_indices(ids.dictionary).to_numpy()
    by_word = np.argsort(words.indices.to_numpy())
    doc_freqs = np.bincount(words.indices.to_numpy())
    doc_ids, impacts = (
        np.split(column[by_word], np.cumsum(doc_freqs))
        for column in (
            np.argsort(id_order)[ids.indices.to_numpy()],
            postings["impact"].to_numpy(),
        )
    )
    encoded_searches = enumerate(
        _iter_search_word_ids(searches, words.dictionary, doc_freqs)
    )
    multi_word = sorted(
        (word_ids, i) for i, word_ids in encoded_searches if len(word_ids) > 1
    )
    thresholds = searches["floor"].to_numpy()
    common_word_impacts = np.zeros(len(id_order))
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for common_word, search_group in groupby(multi_word, lambda x: x[0][0]):
        common_word_impacts[doc_ids[common_word]] = impacts[common_word]
        for (_, *other_words), search_idx in search_group:
            events = doc_ids[other_words[0]]
            scores = impacts[other_words[0]]
            if len(other_words) > 1:
                events, inv = np.unique_inverse(
                    np.concatenate([doc_ids[w] for w in other_words])
                )
                scores = np.bincount(
                    inv, np.concatenate([impacts[w] for w in other_words])
                )
            scores = scores + common_word_impacts[events]
            if len(
                idx := _select_top_k_candidates(
                    events, scores, thresholds[search_idx], k
                )
            ):
                results.append(
                    (np.full(len(idx), search_idx), events[idx], scores[idx])
                )
        common_word_impacts[doc_ids[common_word]] = 0
    search_idx, event_idx, score = map(np.concatenate, zip(*results))
    terms = searches["terms"].take(search_idx)
    event_id = ids.dictionary.take(id_order[event_idx])
    return pa.table({"terms": terms, "event_id": event_id, "score": score})


def _search_shards(
    postings: DataFrame, searches: DataFrame, k: int, shards: int, blocks: int
) -> DataFrame:
    """Run each block of ``searches`` against each shard of ``postings``, sharded by event.

    Each shard-block pair gets its own task, so Spark streams its rows without buffering to sort.
    """
    posting_cols = ["word", "event_id", "impact"]
    search_cols = ["terms", "words", "floor"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = [], []
        for batch in batches:
            shard.append(batch.select(posting_cols).filter(batch["terms"].is_null()))
            block.append(batch.select(search_cols).filter(batch["terms"].is_valid()))
        if shard:
            results = _search_shard(
                pa.Table.from_batches(shard), pa.Table.from_batches(block), k
            )
            yield from results.to_batches()

    def tile(df: DataFrame, shard_expr: str, block_expr: str) -> DataFrame:
        assigned = df.selectExpr(
            "*", f"{shard_expr} AS shard", f"{block_expr} AS block"
        )
        return assigned.selectExpr(*df.columns, f"shard * {blocks} + block AS tile")

    postings = postings.select(*posting_cols)
    # Spark's Arrow writer is very slow on a list column that is null in most rows.
    searches = searches.withColumn("words", F.array_join("words", " ")).select(
        *search_cols
    )
    left = tile(
        postings,
        f"pmod(hash(event_id), {shards})",
        f"explode(sequence(0, {blocks - 1}))",
    )
    right = tile(
        searches, f"explode(sequence(0, {shards - 1}))", f"pmod(hash(terms), {blocks})"
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    tiles = combined.repartitionById(shards * blocks, "tile").drop("tile")
    return tiles.mapInArrow(
        search_partition, "terms string, event_id string, score double"
    )


def search_events(
    searches: DataFrame,
    index: DataFrame,
    k: int = DISPLAY_LIMIT,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    searches_per_block: int = SEARCHES_PER_BLOCK,
) -> DataFrame:
    """Return ``(terms, rank, event_id, score)``: the exact top ``k`` events per set of ``words``.

    A result that matches only one word must be in that word's top ``k``. Multi-word matches are
    scored locally in index shards partitioned by event, and each shard emits only its top
    candidates. The ``k``-th highest impact of any search word is a lower bound on result scores.
    """
    search_words = searches.selectExpr(
        "array_join(words, ' ') AS terms", "explode(words) AS word"
    )
    word_stats = materialize_as_table(
        join_lookup(
            _compute_word_stats(index, k),
            search_words.select("word").distinct(),
            "word",
        )
    )
    postings = join_skewed(index, word_stats, "word", "holders")
    order = ranking_order(F.round("score", _SCORE_DECIMALS), "event_id")
    is_candidate = F.col("impact") >= F.col("floor") - _ROUNDING_TOLERANCE
    word_scores = postings.filter(is_candidate).selectExpr(
        "word", "event_id", "impact AS score"
    )
    top_per_word = materialize_as_table(top_k(word_scores, ["word"], order, k))
    word_matches = join_lookup(search_words, top_per_word, "word")

    words = F.sort_array(F.collect_set("word")).alias("words")
    threshold = F.expr(f"max(if(rank = {k}, score, 0)) AS floor")
    multi_word = materialize_as_table(
        word_matches.groupBy("terms").agg(words, threshold).filter("size(words) > 1")
    )
    shard_words = multi_word.select(F.explode("words").alias("word")).distinct()
    shard_words = materialize_as_table(
        join_lookup(word_stats, shard_words, "word", "left_semi")
    )
    shard_postings = join_skewed(index, shard_words, "word", "holders")
    shards = (
        shard_words.agg(F.sum("holders")).first()[0] or 0
    ) // entries_per_shard + 1
    blocks = multi_word.count() // searches_per_block + 1
    shard_matches = _search_shards(shard_postings, multi_word, k, shards, blocks)

    # A per-word top event that also matches other words ranks with its full score or not at all.
    matches = shard_matches.union(word_matches.select(*shard_matches.columns))
    scores = matches.groupBy("terms", "event_id").agg(F.max("score").alias("score"))
    return top_k(scores, ["terms"], order, k).select(
        "terms", "rank", "event_id", "score"
    )


def event_text_search(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inverted index and return the top six current events per logged word search."""
    tables = Tables(spark, tables_dir)
    listings, stops = tables.corpus()
    folder = resolve_output_folder(spark, output)
    index = write_keyed(
        build_inverted_index(listings, stops), folder, "event_index", ["word"]
    )
    return search_events(
        materialize_as_table(count_word_searches(tables.requests(), stops)), index
    )
