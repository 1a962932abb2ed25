"""Per-key ranking and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelex.operators.ordering import ROWS_PER_TASK, OrderedRows

# Number of entries the dashboard shows per list.
DISPLAY_LIMIT = 6


def ranking_order(score_col: Column | str, item_col: str) -> list[Column]:
    """Return the standard sort order: score descending, with ties broken by item ascending."""
    return [F.desc(score_col), F.asc(item_col)]


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = DISPLAY_LIMIT,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= k)


def get_latest_records(rows: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the latest record for each non-null ``key``, as ordered by ``order_cols``."""
    order = [F.desc(column) for column in order_cols]
    return top_k(rows.filter(F.col(key).isNotNull()), [key], order, 1, "_age").drop(
        "_age"
    )


def get_most_frequent_values(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's most frequent non-null value and its ``count``; ties pick the smallest."""
    counts_df = rows.select(key, value_col).dropna().groupBy(key, value_col).count()
    return top_k(counts_df, [key], ranking_order("count", value_col), 1).drop("rank")


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based row number per key, splitting skewed keys across tasks."""
    ordered_rows = OrderedRows.of(rows, keys, order, rows_per_task)
    indexed_df = ordered_rows.with_sum_before(**{name: F.lit(1)}).rows
    return indexed_df.withColumn(name, (F.col(name) + 1).cast("int"))
