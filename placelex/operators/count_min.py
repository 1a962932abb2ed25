"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame of counters.

The sketch never underestimates. With these dimensions, at most 0.06% of items are overestimated by
more than 1/10000 of the total count. Two sketches can be merged by summing their counters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH = 4
WIDTH = 1 << 16


def _explode_counter_indices(item_col: str) -> Column:
    index_exprs = (
        f"{row * WIDTH} + pmod(xxhash64({row}, `{item_col}`), {WIDTH})"
        for row in range(DEPTH)
    )
    return F.expr(f"explode(array({', '.join(index_exprs)}))").alias("counter")


def build_sketch(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Build a ``(counter, n)`` sketch of at most ``DEPTH * WIDTH`` rows for any input size."""
    return (
        occurrences.select(_explode_counter_indices(item_col))
        .groupBy("counter")
        .agg(F.count("*").alias("n"))
    )


def estimate_counts(items: DataFrame, item_col: str, sketch: DataFrame) -> DataFrame:
    """Estimate the count ``n`` of each distinct item using only the sketch."""
    counters = items.select(item_col, _explode_counter_indices(item_col)).join(
        F.broadcast(sketch), "counter", "left"
    )
    return counters.groupBy(item_col).agg(F.min(F.zeroifnull("n")).alias("n"))
