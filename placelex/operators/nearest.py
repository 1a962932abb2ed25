"""Exact nearest-place search within a radius, using hierarchical grid pruning."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelex.functions import geo
from placelex.operators.joins import join_lookup
from placelex.workspace import materialize

PLACES_PER_CELL = 256

# Distances are rounded to whole metres, so a place up to a metre farther away can still tie.
_ROUNDING_MARGIN_FACTOR = 1.001


def _cell_sides(
    places: DataFrame, max_cell_size: float, places_per_cell: int
) -> list[float]:
    """Return cell sizes shrinking 8x until no cell exceeds ``places_per_cell``, or to about 1 m."""
    cell_sizes = [
        max_cell_size / 8**level for level in range(int(math.log(max_cell_size, 8)) + 1)
    ]
    cells = places.select(
        F.posexplode(F.array(*(geo.cell("place", size) for size in cell_sizes)))
    )
    overfull_cells = (
        cells.groupBy("pos", "col").count().filter(F.col("count") > places_per_cell)
    )
    max_overfull_level = overfull_cells.agg(F.max("pos")).first()[0]
    return cell_sizes[: 1 if max_overfull_level is None else max_overfull_level + 2]


def nearest_place(
    origins: DataFrame,
    places: DataFrame,
    radius: int,
    places_per_cell: int = PLACES_PER_CELL,
) -> DataFrame:
    """Return ``(origin, metres, label)`` for each origin's nearest place within ``radius``, if any.

    ``origin`` and ``place`` are point columns. Ties in whole metres go to the smaller ``label``.
    Each level prunes the cells that cannot improve on the origin's best match so far. The final
    join therefore covers only a few small cells per origin, regardless of place density.
    """
    places = materialize(places.groupBy("place").agg(F.min("label").alias("label")))
    search_radius = radius + _ROUNDING_MARGIN_FACTOR
    cell_sizes = _cell_sides(
        places, 2.0 ** math.ceil(math.log2(2 * search_radius)), places_per_cell
    )

    nearby_cells = F.explode(
        geo.cells_within_radius("origin", cell_sizes[0], search_radius)
    )
    candidate_cells = (
        origins.select("origin").distinct().withColumn("cell", nearby_cells)
    )
    box = geo.bounding_box("place")
    box_distance = geo.min_distance_to_box("origin", "box")
    best_distance = F.min(geo.chord_distance("origin", "box.member")).over(
        Window.partitionBy("origin")
    )
    cells = [geo.cell("place", size) for size in cell_sizes]
    for parent_cell, subcell in pairwise(cells):
        boxes = (
            places.groupBy(parent_cell, subcell).agg(box).toDF("cell", "part", "box")
        )
        candidate_cells = (
            join_lookup(candidate_cells, boxes, "cell")
            .withColumn("gap", box_distance)
            .filter(F.col("gap") <= search_radius)
            .withColumn("bound", best_distance + _ROUNDING_MARGIN_FACTOR)
            .filter("gap <= bound")
            .selectExpr("origin", "part AS cell")
        )

    return (
        join_lookup(candidate_cells, places.withColumn("cell", cells[-1]), "cell")
        .withColumn(
            "metres", (geo.great_circle_distance("origin", "place") + 0.5).cast("int")
        )
        .filter(F.col("metres") <= radius)
        .groupBy("origin")
        .agg(F.min(F.struct("metres", "label")).alias("best"))
        .select("origin", "best.*")
    )
