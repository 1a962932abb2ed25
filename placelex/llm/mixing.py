"""Weighted source mixing by hash-threshold sampling, without sorting documents.

Each source reaches its target through zero or more full passes plus a final partial pass, which
samples the documents whose ID hash is below a threshold. The threshold comes from a histogram of
sizes by hash bucket, refining only the bucket where the budget is exhausted. Hashes are independent
of the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelex.llm.corpus import deduplicate_by_doc_id
from placelex.operators.joins import join_lookup, join_narrow
from placelex.operators.ordering import OrderedRows
from placelex.workspace import materialize_as_table

HASH_BITS = 60
BITS_PER_LEVEL = 10

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Weight sources by name. ``None`` matches the null source, and unlisted sources get 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = OrderedRows.of(sources, [], [F.asc_nulls_last("source")])
        ranked = ordered.with_sum_before(place=F.lit(1)).rows
        weight_index = (F.col("place") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_index)
        ).drop("place")

    return assign_weights


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def _target(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute each source's share of ``budget``, redistributing any excess over its cap."""
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return F.least(cap.cast("double"), weight * size_per_weight)
        size_per_weight = next_size_per_weight


def _find_boundary_buckets(
    sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Find the child of each ``parent`` bucket where the remaining budget (``rest``) is exhausted."""
    histogram = sizes.groupBy(
        "stratum", F.shiftright("hash", shift).alias("bucket")
    ).agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    histogram = histogram.withColumn("parent", F.shiftright("bucket", BITS_PER_LEVEL))
    cumulative_size = F.sum("size").over(
        Window.partitionBy("stratum", "parent").orderBy("bucket")
    )
    buckets = histogram.withColumn("before", cumulative_size - F.col("size"))
    candidates = buckets.join(searches, ["stratum", "parent"])
    return candidates.filter("before <= rest AND rest < before + size").selectExpr(
        "stratum",
        "budget",
        "bucket AS parent",
        "rest - before AS rest",
        f"""CASE WHEN documents = 1 OR {shift} = 0
            THEN (bucket + int(2 * (rest - before) >= size)) << {shift} END AS threshold""",
    )


def _find_hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that best approximates the partial pass size per source and budget."""
    remainders = targets.selectExpr(
        "stratum", "budget", "target - passes * source_size AS rest"
    )
    searches = remainders.filter("rest > 0").withColumn("parent", F.lit(0))
    sizes = sizes.filter("size > 0").select("stratum", "hash", "size")
    resolved = []
    for shift in range(HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        boundaries = materialize_as_table(
            _find_boundary_buckets(sizes, searches, shift)
        )
        resolved.append(boundaries.filter("threshold IS NOT NULL"))
        searches = boundaries.filter("threshold IS NULL").drop("threshold")
        if searches.isEmpty():
            break
        bucketed = sizes.withColumn("parent", F.shiftright("hash", shift))
        boundary_rows = join_lookup(bucketed, searches, ["stratum", "parent"], "semi")
        sizes = materialize_as_table(boundary_rows.drop("parent"))
    return reduce(DataFrame.unionByName, resolved).select(
        "stratum", "budget", "threshold"
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``(budget, doc_id, source, size, source_size, target, copies)`` per budget and document.

    Each budget is a multiple of the corpus size, measured in words unless ``size`` is given. It is
    allocated to sources by weight, capped at ``max_repeats`` times each source's size. The sum of
    ``copies * size`` differs from a source's ``target`` by at most half a document.

    Null and empty texts have size 0, and a null source is treated as a separate source. Null and
    duplicate IDs are handled by ``deduplicate_by_doc_id``. Other columns are ignored, empty input
    returns no rows, and the result is deterministic.
    """
    # Wrap the source in a struct to make the join key null-safe.
    sizes = materialize_as_table(
        deduplicate_by_doc_id(documents).select(
            "doc_id",
            F.struct("source").alias("stratum"),
            F.zeroifnull(word_count() if size is None else size)
            .cast("long")
            .alias("size"),
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS
            ).alias("hash"),
        )
    )
    totals = materialize_as_table(
        sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize_as_table(weight_fn(totals.select("*", "stratum.source")))
    corpus_size = totals.agg(F.sum("source_size")).first()[0] or 0
    allocations = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            _target(sources, budget * corpus_size, max_repeats).alias("target"),
        )
        for budget in sorted(set(budgets))
    ]
    full_passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = sources.select("*", F.inline(F.array(*allocations))).withColumn(
        "passes", full_passes
    )
    sampling_rules = targets.join(
        _find_hash_thresholds(sizes, targets), ["stratum", "budget"], "left"
    )
    copies_sql = "int(passes + int(hash < coalesce(threshold, 0))) AS copies"
    return join_lookup(
        sizes, materialize_as_table(sampling_rules), "stratum"
    ).selectExpr(
        "budget", "doc_id", "source", "size", "source_size", "target", copies_sql
    )


def mix(
    documents: DataFrame, weight_fn: WeightFunction, budget: float, max_repeats: int = 2
) -> DataFrame:
    """Sample and repeat documents according to ``plan_mix``, preserving all columns."""
    plan = plan_mix(documents, weight_fn, [budget], max_repeats)
    copy_counts = materialize_as_table(
        plan.filter("copies > 0").select("doc_id", "copies")
    )
    rows = deduplicate_by_doc_id(documents).selectExpr(
        "doc_id", "struct(*) AS document"
    )
    sampled = join_narrow(rows, copy_counts, "doc_id")
    return sampled.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )
