"""Deduplication of wide rows that avoids a full shuffle when duplicates are rare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.operators import joins
from placelex.workspace import materialize_as_table


def deduplicate_by_key(
    df: DataFrame, key_col: str, priority: Column | None = None
) -> DataFrame:
    """Return one row per value of ``key_col``, which must be numeric and non-null.

    Duplicate keys are detected from that column alone. If there are few enough to broadcast, only
    their rows are shuffled; otherwise all rows are shuffled once. The row with the highest
    ``priority`` is kept. Without a priority, rows that share a key must be identical.
    """
    selected_row = (
        F.first(F.struct("*"))
        if priority is None
        else F.max_by(F.struct("*"), priority)
    )

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(key_col).agg(selected_row.alias("_row")).select("_row.*")
        )

    key_counts = df.groupBy(key_col).agg(F.count("*").alias("_rows"))
    duplicate_keys = materialize_as_table(
        key_counts.filter("_rows > 1").select(key_col)
    )
    num_duplicate_keys = duplicate_keys.count()
    if not num_duplicate_keys:
        return df
    if num_duplicate_keys > joins.BROADCAST_ROWS:
        return deduplicate(df)
    join_condition = df[key_col] == duplicate_keys[key_col]
    duplicate_rows, unique_rows = (
        df.join(F.broadcast(duplicate_keys), join_condition, how)
        for how in ("semi", "anti")
    )
    return unique_rows.union(deduplicate(duplicate_rows))
