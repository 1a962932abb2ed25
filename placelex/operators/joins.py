"""Join strategies that handle key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.session import shuffle_partitions
from placelex.workspace import materialize_as_table

BROADCAST_ROWS = 500_000
MAX_BROADCAST_KEYS = 100_000
_NO_COALESCE_PARTITIONS = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing AQE skew join handling.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup just aggregated by the join key would reuse its partitioning and pin the hot
    key to one task. A no-op coalesce hides that partitioning from the planner. Spark still
    broadcasts the lookup if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(lookup.coalesce(_NO_COALESCE_PARTITIONS), join_keys, how)


def join_narrow(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a materialized lookup table with small, fixed-size rows.

    Triggers a count of the lookup. If it has at most ``BROADCAST_ROWS`` rows, it is broadcast to
    avoid shuffling ``rows``; otherwise this falls back to ``join_lookup``.
    """
    if lookup.count() > BROADCAST_ROWS:
        return join_lookup(rows, lookup, on, how)
    return rows.join(F.broadcast(lookup), on if isinstance(on, str) else list(on), how)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    frequency_col: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Inner join skewed ``rows`` to a materialized lookup table with one narrow row per key.

    The top ``max_broadcast_keys`` keys by ``frequency_col`` are broadcast regardless of table size.
    Only rows with less frequent keys are shuffled and sorted.
    """
    if lookup.count() <= max_broadcast_keys:
        return rows.join(F.broadcast(lookup), on)
    hot_lookup = materialize_as_table(
        lookup.orderBy(F.desc(frequency_col), on).limit(max_broadcast_keys)
    )
    remaining_rows = rows.join(F.broadcast(hot_lookup), on, "left_anti")
    return rows.join(F.broadcast(hot_lookup), on).unionByName(
        join_lookup(remaining_rows, lookup, on)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages that must not be coalesced."""
    return shuffle_partitions(rows.sparkSession)
