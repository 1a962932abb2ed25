"""Frequent itemset mining for pairs and triples.

MLlib's FP-growth has no limit on itemset size, so a few identical 40-item baskets would produce
2^40 itemsets. This module performs the same first step but does not recurse further.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup
from placelex.operators.pairs import count_pairs, distinct_baskets
from placelex.workspace import materialize


def frequent_pairs_and_triples(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return ``(items, support)`` for pairs and triples found in at least ``min_support`` baskets.

    ``basket_items`` has the columns ``basket`` and ``item``. Baskets are pruned to their frequent
    items and sorted by ascending frequency. A triple is counted only if its least frequent item
    forms a frequent pair with each of the other two.
    """
    basket_items = materialize(basket_items.distinct())
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    items_by_frequency = F.expr(
        "sort_array(collect_list(struct(`count`, item))).item AS items"
    )
    baskets = (
        join_lookup(basket_items, frequent_items, "item")
        .groupBy("basket")
        .agg(items_by_frequency)
    )
    baskets = materialize(distinct_baskets(baskets))

    has_min_support = F.col("together") >= min_support
    pairs = materialize(count_pairs(baskets).filter(has_min_support))
    extensions = pairs.groupBy(F.col("a").alias("head")).agg(
        F.collect_list("b").alias("partners")
    )
    projected = join_lookup(
        baskets.withColumn("head", F.explode("items")), extensions, "head"
    )
    projected = projected.groupBy(
        "head", F.array_intersect("items", "partners").alias("items")
    )
    triples = count_pairs(projected.agg(F.sum("n").alias("n")), "head").filter(
        has_min_support
    )
    return pairs.selectExpr(
        "sort_array(array(a, b)) AS items", "together AS support"
    ).union(triples.selectExpr("sort_array(array(head, a, b))", "together"))
