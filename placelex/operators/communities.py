"""Community detection on items that co-occur in baskets, without enumerating item pairs.

Each item first picks a leader: of the highest-degree items in its baskets, the one it is most
strongly linked to. The resulting trees are refined by local moves that increase modularity (Blondel
et al., 2008). Starting from singleton communities would take several times as many iterations.
Item-to-community edge weights are derived from the number of community members in each basket.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup
from placelex.operators.pairs import basket_memberships
from placelex.operators.ranking import ranking_order, top_k
from placelex.workspace import materialize, materialize_as_table, materialize_step

# Minimum ratio of observed to expected edge weight for an item to follow a leader.
MIN_LIFT = 4
# Modularity ranges from -1 to 1; a gain below this threshold does not count as an improvement.
MIN_MODULARITY_GAIN = 1e-4
# Not every item can move freely in every sweep, so one stalled sweep does not imply convergence.
MAX_STALLED_SWEEPS = 2


def _init_labels_from_leaders(
    memberships: DataFrame, degrees: DataFrame, total_degree: int
) -> DataFrame:
    """Return ``(item, degree, label)``, labelling each item with the root of its leader chain."""
    basket_leader = F.max(F.struct("degree", "item")).over(Window.partitionBy("basket"))
    leader_edges = (
        join_lookup(memberships, degrees, "item")
        .withColumn("leader", basket_leader)
        .filter("leader.item != item")
        .groupBy("item", "degree", "leader")
        .agg(F.sum("n").alias("weight"), F.max("links").alias("links"))
    )
    excess_weight = F.col("weight") - MIN_LIFT * F.col("degree") / total_degree * F.col(
        "leader.degree"
    )
    # An item whose edges all come from one basket has only one candidate leader.
    excess_weight = F.when(F.col("links") == F.col("degree"), 1.0).otherwise(
        excess_weight
    )
    candidates = leader_edges.select(
        "item", "degree", "leader.item", excess_weight
    ).union(degrees.selectExpr("item", "degree", "item", "0D"))
    candidates = candidates.toDF("item", "degree", "label", "surplus")
    labels = materialize(
        top_k(candidates, ["item"], ranking_order("surplus", "label"), 1)
    )
    for iteration in count(1):
        with_ancestors = join_lookup(
            labels, labels.selectExpr("item AS label", "label AS top"), "label"
        )
        labels = with_ancestors.selectExpr(
            "item", "degree", "top AS label", "top != label AS moved"
        )
        labels = materialize_step(labels, iteration)
        if labels.filter("moved").isEmpty():
            return labels.drop("moved")


def _compute_community_weights(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each item's total edge ``weight`` to its own and each neighbouring community."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    labelled = join_lookup(memberships, join_lookup(labels, volumes, "label"), "item")
    labelled = labelled.repartition("basket")
    member_counts = labelled.groupBy("basket", "label", "volume").agg(
        F.count("*").alias("present")
    )
    return (
        labelled.withColumnsRenamed({"label": "own_label", "volume": "own_volume"})
        .join(member_counts, "basket")
        .groupBy("item", "degree", "own_label", "own_volume", "label", "volume")
        .agg(F.expr("sum(n * (present - int(label = own_label))) AS weight"))
    )


def find_communities(baskets: DataFrame, resolution: float = 2.0) -> DataFrame:
    """Return ``(item, degree, label)`` for each item that shares a basket with another item.

    ``baskets`` holds distinct ``items`` arrays and their count ``n``. Each sweep moves items to the
    community with the highest modularity gain, until modularity stops improving. A higher
    ``resolution`` scales up the expected edge weight and so yields smaller communities.
    """
    memberships = materialize_as_table(basket_memberships(baskets))
    degrees = materialize(
        memberships.groupBy("item").agg(F.sum("links").alias("degree"))
    )
    total_degree = degrees.agg(F.sum("degree")).first()[0]
    if not total_degree:
        return degrees.withColumn("label", F.col("item"))
    volume_without_item = F.expr("volume - if(label = own_label, degree, 0)")
    gain = (
        F.col("weight")
        - resolution * F.col("degree") * volume_without_item / total_degree
    )
    is_same_or_larger = F.expr(
        "volume > own_volume OR volume = own_volume AND label >= own_label"
    )

    labels = best_labels = _init_labels_from_leaders(memberships, degrees, total_degree)
    best_modularity, best_sweep = -float("inf"), 0
    for sweep in count(1):
        # Simultaneous moves could make neighbours oscillate. An item may always join a community
        # with a larger volume, but a smaller one only in a random 75% of sweeps.
        can_join_smaller = F.pmod(F.xxhash64(F.lit(sweep), "item"), 4) > 0
        updated_labels = materialize_as_table(
            _compute_community_weights(memberships, labels)
            .filter(is_same_or_larger | can_join_smaller)
            .groupBy("item", "degree")
            .agg(
                F.min(F.struct(-gain, "label"))["label"].alias("label"),
                F.max(F.when(F.col("label") == F.col("own_label"), gain)).alias(
                    "gain_before"
                ),
            )
        )
        modularity = updated_labels.agg(F.sum("gain_before")).first()[0] / total_degree
        if modularity >= best_modularity + MIN_MODULARITY_GAIN:
            best_labels = labels
            best_modularity = modularity
            best_sweep = sweep
        elif sweep - best_sweep >= MAX_STALLED_SWEEPS:
            return best_labels
        labels = updated_labels.drop("gain_before")
