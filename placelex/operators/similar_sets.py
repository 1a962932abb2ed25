"""Approximate Jaccard similarity search using MinHash (Broder, 1997).

Sets with the same MinHash value share a bucket. An oversized bucket is split on an additional
MinHash in several independent branches, so that a similar pair collides in more than one branch on
average (Christiani, Pagh and Sivertsen, 2018). The false negative rate is therefore bounded
regardless of the number of sets or splits. Splitting replicates the members, so Spark splits only
buckets that are too large for a task, and tasks split the rest in memory. Each row holds at most
one chunk of a set, so set size is limited only by task memory.
"""

import math
from functools import reduce
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup, get_shuffle_partitions
from placelex.operators.ranking import DISPLAY_LIMIT, ranking_order, top_k
from placelex.operators.set_cells import CellSearch
from placelex.workspace import materialize_as_table

# False negative rate allowed at the threshold, separately for bucketing and for the sketch filter.
MISS_RATE = 0.002
NUM_MINHASHES = 256
SETS_PER_CELL = 16
QUERIES_PER_BUCKET = 64
ITEMS_PER_CHUNK = 4096
ITEMS_PER_TASK = 1_000_000
# The first pass, for sets with many close matches, uses a few LSH bands of several MinHashes each.
_FIRST_BANDS, _FIRST_BAND_LENGTH = 12, 3

# A set's b-bit sketch packs the lowest two bits of each MinHash (Li and König, 2010).
_MINHASHES_PER_LONG = 32
_SKETCH_COLUMNS = [
    f"sketch_{part}" for part in range(NUM_MINHASHES // _MINHASHES_PER_LONG)
]


def choose_branching(threshold: float) -> tuple[int, int]:
    """Return the number of root buckets per set and the branching factor for later splits."""
    num_branches = math.ceil(1.15 / threshold)
    extinction_prob = 0.0
    for _ in range(1000):
        extinction_prob = (1 - threshold + threshold * extinction_prob) ** num_branches
    return (
        math.ceil(math.log(MISS_RATE) / math.log(max(extinction_prob, MISS_RATE))),
        num_branches,
    )


def _max_hamming_distance(threshold: float) -> float:
    """Return the sketch distance cutoff for a match. Unequal MinHashes differ in 0, 1 or 2 bits."""
    mismatch_prob = 1 - threshold
    distribution = NormalDist(
        NUM_MINHASHES * mismatch_prob,
        math.sqrt(NUM_MINHASHES * mismatch_prob * (1.5 - mismatch_prob)) + 1e-9,
    )
    return distribution.inv_cdf(1 - MISS_RATE)


def _summarise_sets(items_df: DataFrame, num_roots: int) -> DataFrame:
    """Compute each set's ``size``, sketch, LSH ``bands`` and root buckets (``roots``)."""
    band_args = (
        f"band, slice(minima, {_FIRST_BAND_LENGTH} * band + 1, {_FIRST_BAND_LENGTH})"
    )
    bands_expr = f"transform(sequence(0, {_FIRST_BANDS - 1}), band -> xxhash64({band_args})) AS bands"
    root_hash_expr = f"xxhash64(0, way, minima[pmod(hash(0, way), {NUM_MINHASHES})])"
    roots_expr = (
        f"transform(sequence(1, {num_roots}), way -> {root_hash_expr}) AS roots"
    )
    # Compute MinHashes in parts, as Spark skips whole-stage codegen with hundreds of columns.
    minhash_exprs = ", ".join(
        f"min(xxhash64(code ^ {seed}))" for seed in range(_MINHASHES_PER_LONG)
    )
    sketch_expr = " | ".join(
        f"shiftleft(minima[{i}] & 3, {2 * i})" for i in range(_MINHASHES_PER_LONG)
    )
    parts_df = (
        items_df.repartition(get_shuffle_partitions(items_df), "id")
        .withColumn("part", F.explode(F.lit(list(range(len(_SKETCH_COLUMNS))))))
        .withColumn("code", F.xxhash64("part", "item"))
        .groupBy("id", "part")
        .agg(F.count("*").alias("size"), F.expr(f"array({minhash_exprs}) AS minima"))
        .withColumn("bits", F.expr(sketch_expr))
    )
    return (
        parts_df.groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "bits", "minima"))).alias(
                "parts"
            )
        )
        .withColumns(
            {name: F.col("parts")[i]["bits"] for i, name in enumerate(_SKETCH_COLUMNS)}
        )
        .select(
            "id", "size", *_SKETCH_COLUMNS, F.flatten("parts.minima").alias("minima")
        )
        .selectExpr("id", "size", *_SKETCH_COLUMNS, bands_expr, roots_expr)
    )


def _chunk_sets(items_df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Collect each set into ``(id, items)``, splitting large sets across several rows."""
    chunk_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / ITEMS_PER_CHUNK))
    with_size_df = join_lookup(items_df, summaries.select("id", "size"), "id")
    chunks_df = with_size_df.groupBy("id", chunk_id).agg(
        F.collect_list("item").alias("items")
    )
    return chunks_df.select("id", "items")


def _assign_band_cells(summaries: DataFrame, sets_per_cell: int) -> DataFrame:
    """Hash sets that share an LSH band into small cells, returning ``(id, seeks, bucket)``."""
    members = summaries.selectExpr("id", "explode(bands) AS bucket")
    cell_expr = f"pmod(xxhash64(id, bucket), ceil(count / {sets_per_cell}))"
    collisions_df = join_lookup(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    return collisions_df.selectExpr(
        "id", "true AS seeks", f"xxhash64(bucket, {cell_expr}) AS bucket"
    )


def _split_buckets(
    members: DataFrame, chunks_df: DataFrame, num_branches: int
) -> DataFrame:
    """Split each bucket by MinHash once per branch, using a separate hash function each time."""
    bucket_lists_df = members.groupBy("id", "seeks", "size").agg(
        F.collect_list("bucket").alias("buckets")
    )
    return (
        bucket_lists_df.join(chunks_df, "id")
        .withColumn("bucket", F.explode("buckets"))
        .withColumn("way", F.explode(F.lit(list(range(num_branches)))))
        .withColumn("item", F.explode("items"))
        .groupBy("id", "seeks", "size", "bucket", "way")
        .agg(F.min(F.xxhash64("bucket", "way", "item")).alias("least"))
        .selectExpr("id", "seeks", "size", "xxhash64(bucket, way, least) AS bucket")
    )


def _search_cells(
    members: DataFrame,
    sketched_chunks_df: DataFrame,
    search: CellSearch,
    depth: int,
    items_per_task: int,
) -> DataFrame:
    """Partition whole buckets into cells and search them, sending a set once to each of its cells."""

    def find_matches(table: pa.Table) -> pa.Table:
        return search.partners(table)

    num_items = members.agg(F.sum("size")).first()[0] or 0
    num_cells = max(
        math.ceil(num_items / items_per_task), get_shuffle_partitions(members)
    )
    assignments_df = members.repartition("id").withColumn(
        "cell", F.pmod("bucket", F.lit(num_cells))
    )
    bucket_lists_df = assignments_df.groupBy("id", "seeks", "cell").agg(
        F.collect_list("bucket").alias("buckets")
    )
    cells_df = bucket_lists_df.join(sketched_chunks_df, "id").withColumn(
        "depth", F.lit(depth)
    )
    schema = members.selectExpr(
        "id", "id AS other", "0D AS jaccard"
    ).schema.toNullable()
    return (
        cells_df.repartition(num_cells, "cell")
        .groupBy("cell")
        .applyInArrow(find_matches, schema)
    )


def _search_buckets(
    sets_df: DataFrame,
    chunks_df: DataFrame,
    threshold: float,
    k: int,
    items_per_task: int,
) -> DataFrame:
    """Return ``(id, other, jaccard)``: the top ``k`` per cell for each query set (``seeks``)."""
    _, num_branches = choose_branching(threshold)
    # Sets that still share a bucket at this depth are likely matches, not chance collisions.
    max_depth = math.ceil(math.log(sets_df.count() + 2, 1 / min(threshold, 0.5)))
    max_distance = _max_hamming_distance(threshold)
    search = CellSearch(
        threshold, k, num_branches, QUERIES_PER_BUCKET, max_depth, max_distance
    )
    sketched_chunks_df = chunks_df.join(
        sets_df.select("id", F.array(*_SKETCH_COLUMNS).alias("sketch")), "id"
    )
    members = sets_df.selectExpr("id", "seeks", "size", "explode(roots) AS bucket")
    match_dfs = []
    for depth in range(1, max_depth + 1):
        needs_split = (F.count_if("seeks") > QUERIES_PER_BUCKET) & (depth < max_depth)
        buckets_df = members.groupBy("bucket").agg(
            F.expr("count(*) > 1 AND any(seeks) AS is_useful"),
            (needs_split & (F.sum("size") > items_per_task)).alias("is_large"),
        )
        active_buckets_df = buckets_df.filter("is_useful").drop("is_useful")
        members = materialize_as_table(
            join_lookup(members, active_buckets_df.hint("merge"), "bucket")
        )
        small_df = members.filter("NOT is_large")
        large_df = members.filter("is_large")
        match_dfs.append(
            _search_cells(small_df, sketched_chunks_df, search, depth, items_per_task)
        )
        if large_df.isEmpty():
            break
        members = _split_buckets(large_df, chunks_df, num_branches)
    return reduce(DataFrame.union, match_dfs)


def _candidates(members: DataFrame, summaries: DataFrame, least: float) -> DataFrame:
    """Pair each query set with the other sets in its bucket that pass size and sketch filters."""
    hamming_expr = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _SKETCH_COLUMNS
    )
    sketches_df = members.join(summaries.select("id", "size", *_SKETCH_COLUMNS), "id")
    return (
        sketches_df.filter("seeks")
        .alias("a")
        .join(sketches_df.hint("merge").alias("b"), "bucket")
        .filter(
            f"a.id != b.id AND least(a.size, b.size) / greatest(a.size, b.size) >= {least!r}D"
        )
        .selectExpr(
            "a.id",
            "b.id AS other",
            "a.size + b.size AS sizes",
            f"{hamming_expr} AS bits",
        )
        .filter(F.col("bits") <= _max_hamming_distance(least))
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, chunks_df: DataFrame, least: float
) -> DataFrame:
    """Return ``(id, other, jaccard)`` for candidates with exact similarity >= ``least``."""
    return (
        candidates_df.join(chunks_df, "id")
        .join(chunks_df.toDF("other", "theirs"), "other")
        .groupBy("id", "other", "sizes")
        .agg(F.sum(F.size(F.array_intersect("items", "theirs"))).alias("shared"))
        .selectExpr("id", "other", "shared / (sizes - shared) AS jaccard")
        .filter(F.col("jaccard") >= least)
    )


def find_similar_sets(
    items_df: DataFrame,
    threshold: float,
    k: int = DISPLAY_LIMIT,
    sets_per_cell: int = SETS_PER_CELL,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Return ``(id, other, jaccard)``: up to ``k`` matches per set at or above ``threshold``.

    ``items_df`` has the columns ``id`` and ``item``. Similarities are exact. A first pass verifies
    the top candidates from a few small cells, which is enough for sets with very many matches.
    Sets with fewer than ``k`` matches are then checked against all candidates in all their buckets.
    """
    items_df = materialize_as_table(items_df.select("id", "item").distinct())
    summaries = materialize_as_table(
        _summarise_sets(items_df, choose_branching(threshold)[0])
    )
    chunks_df = materialize_as_table(_chunk_sets(items_df, summaries))

    candidates_df = _candidates(
        _assign_band_cells(summaries, sets_per_cell), summaries, threshold
    )
    top_candidates_df = top_k(
        candidates_df, ["id"], [F.asc("bits"), F.asc("other")], 2 * k
    )
    first_pass_df = materialize_as_table(
        _verify_candidates(top_candidates_df, chunks_df, threshold)
    )

    completed_df = first_pass_df.groupBy("id").count().filter(F.col("count") >= k)
    sets_df = summaries.join(completed_df, "id", "left").withColumn(
        "seeks", F.isnull("count")
    )
    second_pass_df = _search_buckets(sets_df, chunks_df, threshold, k, items_per_task)
    matches_df = first_pass_df.union(second_pass_df).distinct()
    return top_k(matches_df, ["id"], ranking_order("jaccard", "other"), k).drop("rank")
