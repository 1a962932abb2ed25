"""Weighted PageRank on the item co-occurrence graph, without building an edge list."""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup
from placelex.operators.pairs import basket_memberships
from placelex.workspace import materialize, materialize_step

ITERATIONS_PER_CHECK = 4


def _chebyshev_factors(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration factors. Assumes real eigenvalues, as in undirected graphs."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def basket_pagerank(
    baskets_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return PageRank as ``(item, score)``, each with a relative error of at most ``tolerance``.

    ``baskets_df`` holds distinct ``items`` arrays and their count ``n``. The edge weight between
    two items is the sum of ``n`` over their shared baskets. An item receives a basket's total
    contribution minus its own, so each iteration is linear in the size of the baskets.
    """
    memberships_df = materialize(basket_memberships(baskets_df))
    degrees_df = materialize(
        memberships_df.groupBy("item").agg(F.sum("links").alias("degree"))
    )
    num_nodes, total_degree = degrees_df.agg(F.count("*"), F.sum("degree")).first()
    if not num_nodes:
        return degrees_df.selectExpr("item", "0D AS score")
    teleport_prob = (1 - damping) / num_nodes
    contribution = F.col("score") / F.col("degree")
    received = F.col("n") * (
        F.sum(contribution).over(Window.partitionBy("basket")) - contribution
    )
    next_score = (teleport_prob + damping * F.sum("received")).alias("plain")

    def run_iteration(state_df: DataFrame, factor: float) -> DataFrame:
        """Run one power iteration from ``before`` to ``plain`` and extrapolate it to ``score``."""
        extrapolated_expr = f"before + {factor!r}D * (plain - before) AS score"
        return (
            join_lookup(memberships_df, state_df, "item")
            .withColumn("received", received)
            .groupBy("item", "degree", "score", "before")
            .agg(next_score)
            .selectExpr("item", "degree", extrapolated_expr, "score AS before", "plain")
        )

    def compute_error_bound(state_df: DataFrame) -> float:
        # A uniform residual of `teleport_prob` causes an error equal to the solution, and one of
        # (1 - damping) * min_ratio * degree causes at most that. Error is linear in the residual.
        min_ratio = state_df.agg(F.expr("min(before / degree)")).first()[0] * (
            1 - tolerance
        )
        residual_scale = teleport_prob + (1 - damping) * max(min_ratio, 0.0) * F.col(
            "degree"
        )
        return (
            2
            * state_df.agg(
                F.max(F.expr("abs(plain - before)") / residual_scale)
            ).first()[0]
        )

    initial_score = teleport_prob + damping * F.col("degree") / total_degree
    state_df = degrees_df.withColumns({"score": initial_score, "before": initial_score})
    factors = _chebyshev_factors(damping)
    for step in count(1):
        for factor in islice(factors, ITERATIONS_PER_CHECK):
            state_df = run_iteration(state_df, factor)
        state_df = materialize_step(state_df, step)
        if compute_error_bound(state_df) <= tolerance:
            return state_df.selectExpr("item", "plain AS score")
