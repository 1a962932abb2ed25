"""Exact string similarity joins for an edit distance of at most two.

Each reference string is split into six segments. Two edits affect at most two segments, so the
other four appear unchanged at known offsets in any match. Both sides emit hashes of these
four-segment signatures as join keys, and only strings that share a hash are compared. A signature
covers two thirds of the string, so it is selective, and the number of signatures per string is
independent of its length.

Signatures of short strings are not selective. When only the nearest match is needed, short strings
are matched on character deletions instead, keeping only the best string per deletion pattern.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup, get_shuffle_partitions
from placelex.operators.ranking import top_k

PARTS = 6
MAX_EDITS = 2
SHORT_TEXT_LENGTH = 8


def _with_segment_deletion_hashes(
    df: DataFrame, text_col: str, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Emit a hash of ``text_col`` per pair of deleted segments i, j and length deltas di, dj."""
    cases = ", ".join(
        f"struct({i}, {j}, {di}, {dj})"
        for (i, j), di, dj in product(
            combinations(range(PARTS), MAX_EDITS), length_deltas, length_deltas
        )
    )
    i, j, di, dj = map(F.col, ("_i", "_j", "_di", "_dj"))
    reference_length = (F.length(text_col) - di - dj).cast("bigint")

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * reference_length / PARTS)

    prefix = F.left(text_col, segment_start(i))
    middle = F.substr(
        text_col, segment_start(i + 1) + di + 1, segment_start(j) - segment_start(i + 1)
    )
    suffix = F.right(text_col, reference_length - segment_start(j + 1))
    return (
        df.repartition(get_shuffle_partitions(df), text_col)
        .selectExpr("*", f"inline(array({cases})) AS (_i, _j, _di, _dj)")
        .select(
            *df.columns,
            F.xxhash64(reference_length, i, j, prefix, middle, suffix).alias("_hash"),
        )
    )


def join_within_two_edits(
    queries: DataFrame, query_col: str, reference: DataFrame, reference_col: str
) -> DataFrame:
    """Return all row pairs with a Levenshtein ``distance`` of at most 2, counted in code points."""
    max_length = reference.agg(F.max(F.length(reference_col))).scalar()
    eligible_queries = queries.filter(F.length(query_col) <= max_length + MAX_EDITS)
    # Spark's size estimate ignores the exploded signatures, so hint a merge join to avoid a broadcast.
    return (
        _with_segment_deletion_hashes(eligible_queries, query_col, (-1, 0, 1))
        .join(
            _with_segment_deletion_hashes(reference, reference_col, (0,)).hint("merge"),
            "_hash",
        )
        .drop("_hash")
        .withColumn("distance", F.levenshtein(query_col, reference_col, MAX_EDITS))
        .filter("distance >= 0")
        .distinct()
    )


def _with_deletion_variants(df: DataFrame, text_col: str, max_length: int) -> DataFrame:
    """Emit each variant ``_rest`` with characters ``_i`` and ``_j`` deleted (0 means none)."""
    positions = [(0, 0), *combinations(range(max_length + 1), MAX_EDITS)]
    cases = ", ".join(f"struct({i}, {j})" for i, j in positions)
    i, j = F.col("_i"), F.col("_j")
    variant = F.concat(
        F.left(text_col, i - 1),
        F.substr(text_col, i + 1, j - i - 1),
        F.substr(text_col, j + 1),
    )
    return (
        df.filter(F.length(text_col) <= max_length)
        .selectExpr("*", f"inline(array({cases})) AS (_i, _j)")
        .filter(j <= F.length(text_col))
        .withColumn("_rest", variant)
    )


def find_short_text_candidates(
    queries: DataFrame,
    query_col: str,
    reference: DataFrame,
    reference_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Return a bounded set of short reference rows per query that includes its best short match.

    Reference strings that produce the same variant from the same deletions are reachable by the
    same edits, so only the first by ``order_by`` needs to be kept.
    """
    reference_variants = _with_deletion_variants(
        reference, reference_col, SHORT_TEXT_LENGTH
    )
    best_per_pattern = top_k(
        reference_variants, ["_rest", "_i", "_j"], order_by, 1, "_n"
    )
    query_variants = _with_deletion_variants(
        queries, query_col, SHORT_TEXT_LENGTH + MAX_EDITS
    ).drop("_i", "_j")
    return join_lookup(query_variants, best_per_pattern, "_rest").select(
        *queries.columns, *reference.columns
    )


def nearest_within_two_edits(
    queries: DataFrame,
    query_col: str,
    reference: DataFrame,
    reference_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the closest reference row per query string, if its edit ``distance`` is at most 2.

    Ties are broken by ``order_by``, which must define a total order on the reference rows.
    """
    long_queries = queries.filter(F.length(query_col) > SHORT_TEXT_LENGTH - MAX_EDITS)
    long_reference = reference.filter(F.length(reference_col) > SHORT_TEXT_LENGTH)
    matches = (
        find_short_text_candidates(
            queries, query_col, reference, reference_col, order_by
        )
        .withColumn("distance", F.levenshtein(query_col, reference_col, MAX_EDITS))
        .filter("distance >= 0")
        .unionByName(
            join_within_two_edits(
                long_queries, query_col, long_reference, reference_col
            )
        )
    )
    return top_k(matches, [query_col], [F.asc("distance"), *order_by], 1, "_n").drop(
        "_n"
    )
