"""Pairwise item co-occurrence counts, for outputs that need the counts themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.functions.text import fingerprint
from placelex.operators.joins import join_lookup, get_shuffle_partitions

TILE_SIZE = 256


def distinct_baskets(df: DataFrame) -> DataFrame:
    """Deduplicate ``items`` arrays and count their occurrences as ``n``."""
    return df.groupBy("items").agg(F.count("*").alias("n"))


def basket_memberships(baskets_df: DataFrame) -> DataFrame:
    """Return ``(basket, n, links, item)``; ``links`` is the item's weighted degree per basket."""
    return (
        baskets_df.filter("size(items) > 1")
        .withColumn("basket", fingerprint("items"))
        .selectExpr(
            "basket", "n", "n * (size(items) - 1) AS links", "explode(items) AS item"
        )
    )


def _explode_tile_pairs(tiles_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pair each ``a`` in ``firsts`` with each ``b`` in ``seconds`` (if null, later ``firsts``)."""
    repartitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df), *group_cols, "firsts", "seconds"
    )
    return repartitioned_df.selectExpr("*", "posexplode(firsts) AS (at, a)").withColumn(
        "b", F.expr("explode(coalesce(seconds, slice(firsts, at + 2, size(firsts))))")
    )


def count_pairs(
    baskets_df: DataFrame, *group_cols: str, tile: int = TILE_SIZE
) -> DataFrame:
    """Return ``(*group_cols, a, b, together)``, summing ``n`` over baskets where a precedes b.

    ``items`` must be distinct and ordered consistently across baskets. Large baskets are split into
    square tiles distributed across tasks, so no row explodes into more than ``tile ** 2`` pairs.
    """
    tiles_df = (
        baskets_df.filter("size(items) > 1")
        .withColumn("_row", F.expr(f"explode(sequence(1, size(items), {tile}))"))
        .withColumn("_column", F.expr(f"explode(sequence(_row, size(items), {tile}))"))
        .selectExpr(
            *group_cols,
            "n",
            f"slice(items, _row, {tile}) AS firsts",
            f"if(_column > _row, slice(items, _column, {tile}), NULL) AS seconds",
        )
    )
    return (
        _explode_tile_pairs(tiles_df, *group_cols)
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("n").alias("together"))
    )


def count_shared_baskets(memberships_df: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return pair counts ``(a, b, together)``, ``a < b``, from distinct ``(basket, item)`` rows.

    Large baskets are never collected into one array: they are hash partitioned into chunks of about
    ``tile`` items, and each pair of chunks forms a tile. Identical tiles are exploded only once.
    """
    chunk_counts_df = memberships_df.groupBy("basket").agg(
        F.ceil(F.count("*") / tile).cast("int").alias("pieces")
    )
    joined_df = join_lookup(
        memberships_df, chunk_counts_df.filter("pieces > 1"), "basket", "left"
    ).fillna({"pieces": 1})
    chunks_df = joined_df.groupBy(
        "basket", "pieces", F.expr("pmod(hash(item), pieces) AS piece")
    ).agg(F.sort_array(F.collect_list("item")).alias("items"))
    tiles_df = (
        chunks_df.filter("pieces > 1 OR size(items) > 1")
        .withColumn("other", F.expr("explode(sequence(0, pieces - 1))"))
        .withColumns(
            {"row": F.least("piece", "other"), "column": F.greatest("piece", "other")}
        )
        .groupBy("basket", "row", "column")
        .agg(
            F.expr("max(if(piece <= other, items, NULL)) AS firsts"),
            F.expr("max(if(piece > other, items, NULL)) AS seconds"),
        )
        .filter("row = column OR seconds IS NOT NULL")
    )
    pairs_df = _explode_tile_pairs(
        tiles_df.groupBy("firsts", "seconds").agg(F.count("*").alias("n"))
    )
    ordered_pairs_df = pairs_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "n"
    )
    return ordered_pairs_df.groupBy("a", "b").agg(F.sum("n").alias("together"))
