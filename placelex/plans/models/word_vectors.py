"""Word embeddings and similarity from co-occurrence counts (Levy and Goldberg, 2014).

Each word is represented by its pointwise mutual information (PMI) with its context words. That
vector is reduced by random projection, with signs taken from each context's hash. Only joins and
integer sums are needed, so the vocabulary need not fit in memory and the result is independent of
partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList, extract_keywords
from placelex.operators.hyperplanes import find_nearest_neighbours
from placelex.operators.joins import join_lookup, get_shuffle_partitions
from placelex.operators.ranking import DISPLAY_LIMIT
from placelex.plans.words import ALL_FIELDS, unpivot_text_fields
from placelex.sources.tables import Tables
from placelex.workspace import materialize_as_table

# Number of keywords on each side of a word that count as its context.
CONTEXT_WINDOW = 2
DIMENSIONS = 128
_SIGNS_PER_HASH = 64


def count_contexts(listings: DataFrame, stops: StopList) -> DataFrame:
    """Count symmetric ``(word, context, n)`` co-occurrences in the distinct texts of all fields."""
    texts = unpivot_text_fields(listings, ALL_FIELDS).select("text").distinct()
    tokenized = texts.repartition(get_shuffle_partitions(texts), "text").select(
        extract_keywords("text", stops)
    )
    shifted_exprs = (
        f"slice(words, {offset + 2}, size(words)) AS after{offset}"
        for offset in range(CONTEXT_WINDOW)
    )
    shifted_cols = ", ".join(f"after{offset}" for offset in range(CONTEXT_WINDOW))
    return (
        tokenized.toDF("words")
        .selectExpr("words", *shifted_exprs)
        .selectExpr(f"inline_outer(arrays_zip(words, {shifted_cols}))")
        .selectExpr("words AS one", f"explode(array({shifted_cols})) AS other")
        .filter("other IS NOT NULL")
        .selectExpr("stack(2, one, other, other, one) AS (word, context)")
        .groupBy("word", "context")
        .agg(F.count("*").alias("n"))
    )


def learn_word_vectors(listings: DataFrame, stops: StopList) -> DataFrame:
    """Return ``(word, vector)`` for every keyword with at least one context word."""
    counts = materialize_as_table(count_contexts(listings, stops))
    word_totals = materialize_as_table(
        counts.groupBy("word").agg(F.sum("n").alias("own"))
    )
    total_pairs = word_totals.agg(F.sum("own")).first()[0] or 1
    # Scale PMI by log count, as frequent pairs are more reliable. Floor at 1 to keep every context.
    weight_expr = f"greatest(bigint(1000 * ln(n / own * {total_pairs} / theirs) * ln(1 + n)), 1) AS weight"
    with_context_totals = join_lookup(
        counts, word_totals.toDF("context", "theirs"), "context"
    )
    blocks = (
        join_lookup(with_context_totals, word_totals, "word")
        .withColumn(
            "part", F.explode(F.lit(list(range(DIMENSIONS // _SIGNS_PER_HASH))))
        )
        .selectExpr("word", "part", weight_expr, "xxhash64(part, context) AS signs")
    )
    sum_exprs = (
        f"sum(if(getbit(signs, {bit}) = 0, weight, -weight))"
        for bit in range(_SIGNS_PER_HASH)
    )
    projected = blocks.groupBy("word", "part").agg(
        F.expr(f"array({', '.join(sum_exprs)}) AS sums")
    )
    vector_expr = "flatten(sort_array(collect_list(struct(part, sums))).sums) AS vector"
    return projected.groupBy("word").agg(F.expr(vector_expr))


def find_nearest_words(vectors: DataFrame, k: int = DISPLAY_LIMIT) -> DataFrame:
    """Return the top ``k`` ``(word, rank, neighbor, similarity)`` per word, with exact cosines."""
    nearest = find_nearest_neighbours(vectors.toDF("id", "vector"), k)
    return nearest.toDF("word", "rank", "neighbor", "similarity")


def word_vector_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word's six nearest neighbours, for query expansion in the dashboard."""
    return find_nearest_words(learn_word_vectors(*Tables(spark, tables_dir).corpus()))
