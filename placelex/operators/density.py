"""Exact grid-based DBSCAN for geographic points (Gunawan, 2013; Gan and Tao, 2015).

Cells are sized so that any two points in a cell are within the search radius. Every point in a
dense cell is therefore a core point with no distance checks, and only the few points in sparse
cells need a neighbour search. Clusters are connected components of cells rather than points.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.functions import geo
from placelex.operators.components import connected_components
from placelex.operators.joins import join_lookup
from placelex.workspace import materialize, materialize_step


def _join_within_distance(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    radius: float,
    *keys: str,
) -> DataFrame:
    """Join rows with equal ``keys`` within ``radius``. ``left`` must be spatially sparse."""
    probes = left.withColumn(
        "_block", F.explode(geo.cells_within_radius(left_col, 2 * radius, radius))
    )
    blocks = right.withColumn("_block", geo.cell(right_col, 2 * radius))
    pairs = join_lookup(blocks, probes, ["_block", *keys])
    return pairs.filter(geo.chord_distance(left_col, right_col) <= radius).drop(
        "_block"
    )


def _grid_cell(cell_size: float, *keys: str) -> Column:
    """Return the cell of each ``position``, using a separate grid for each value of ``keys``."""
    cube = geo.cell("position", cell_size)
    return F.struct(*keys, cube.alias("cube")) if keys else cube


def _find_connected_cells(
    positions: DataFrame, cell_size: float, radius: float, *keys: str
) -> DataFrame:
    """Return the cell pairs ``(a, b)`` that have a pair of points within ``radius``.

    Bounding boxes resolve most pairs: either the boxes are too far apart or their sample points are
    close enough. Unresolved boxes are subdivided, and only subcells possibly in range are retested.
    """
    box = geo.bounding_box("position")
    may_be_connected = geo.min_distance_between_boxes("box_a", "box_b") <= radius
    is_connected = (geo.chord_distance("box_a.member", "box_b.member") <= radius).alias(
        "touch"
    )

    def compute_boxes(level: int) -> list[DataFrame]:
        """Return each subcell's parent and bounding box, aliased for both sides of a pair."""
        parent_cell, subcell = (
            _grid_cell(cell_size / 4**depth, *keys)
            for depth in (max(level - 1, 0), level)
        )
        boxes = positions.groupBy(
            parent_cell.alias("whole"), subcell.alias("part")
        ).agg(box)
        return [
            boxes.toDF(f"whole_{suffix}", f"part_{suffix}", f"box_{suffix}")
            for suffix in "ab"
        ]

    boxes_a, boxes_b = (
        boxes.select("*", *(f"part_{suffix}.{key}" for key in keys))
        for boxes, suffix in zip(compute_boxes(0), "ab")
    )
    pairs = _join_within_distance(
        boxes_a, "box_a.member", boxes_b, "box_b.member", 3 * radius, *keys
    )
    pairs = pairs.selectExpr("*", "part_a AS a", "part_b AS b").filter("a < b")
    connected_pairs = pairs.select("a", "b").limit(0)
    for level in count(1):
        candidates = pairs.filter(may_be_connected).select(
            "a", "b", "part_a", "part_b", is_connected
        )
        candidates = materialize_step(candidates, level)
        confirmed = candidates.filter("touch").select("a", "b")
        connected_pairs = connected_pairs.union(confirmed)
        unresolved = candidates.join(confirmed, ["a", "b"], "left_anti")
        if unresolved.isEmpty():
            return connected_pairs
        pairs = unresolved.selectExpr(
            "a", "b", "part_a AS whole_a", "part_b AS whole_b"
        )
        boxes_a, boxes_b = compute_boxes(level)
        pairs = pairs.join(boxes_a, "whole_a").join(boxes_b, "whole_b")


def _aggregate_by_position(points: DataFrame, min_points: int) -> DataFrame:
    """Return each position's smallest ID ``spot``, point count ``n`` and ``dense`` cell flag."""
    cell_density = points.groupBy("cell").agg(
        (F.count("*") >= min_points).alias("dense")
    )
    positions = points.groupBy("cell", "position").agg(
        F.min("id").alias("spot"), F.count("*").alias("n")
    )
    return join_lookup(positions, cell_density, "cell")


def _cluster_cells(cores: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(cell, cluster)``, labelling connected cells with their smallest core point ID."""
    cells = cores.groupBy(F.col("cell").alias("node")).agg(F.min("spot").alias("least"))
    cells = materialize(connected_components(cells, edges).join(cells, "node"))
    cluster_ids = cells.groupBy("component").agg(F.min("least").alias("cluster"))
    return join_lookup(cells, cluster_ids, "component").selectExpr(
        "node AS cell", "cluster"
    )


def _grid_parameters(radius_metres: float) -> tuple[float, float]:
    """Return the cell size whose diagonal is just under the radius, and that radius as a chord."""
    radius = geo.arc_to_chord(radius_metres)
    return 0.999 * radius / math.sqrt(3), radius


def assign_proximity_clusters(
    points: DataFrame, radius_metres: float, *keys: str
) -> DataFrame:
    """Add ``chain``, a per-key single-linkage cluster ID with links of up to ``radius_metres``."""
    cell_size, radius = _grid_parameters(radius_metres)
    points = points.withColumn("node", _grid_cell(cell_size, *keys))
    positions = materialize(points.select(*keys, "position", "node").distinct())
    edges = _find_connected_cells(positions, cell_size, radius, *keys)
    components = connected_components(positions.select("node").distinct(), edges)
    return join_lookup(
        points, components.selectExpr("node", "component AS chain"), "node"
    ).drop("node")


def density_clusters(
    points: DataFrame, radius_metres: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on rows with a unique ``id`` and a ``position``; return ``(id, role, cluster)``.

    A *core* point has at least ``min_points`` points within ``radius_metres``, including itself.
    Connected core points form a cluster, identified by its smallest core point ID. A *border* point
    takes the smallest cluster ID among its neighbouring core points. All other points are noise,
    with the role *alone* and a null cluster.
    """
    cell_size, radius = _grid_parameters(radius_metres)
    points = materialize(points.withColumn("cell", geo.cell("position", cell_size)))
    positions = materialize(_aggregate_by_position(points, min_points))
    dense = positions.filter("dense")

    sparse = positions.filter("NOT dense").select("spot", "cell", "position")
    neighbours = _join_within_distance(
        sparse.toDF("owner", "home", "here"), "here", positions, "position", radius
    )
    neighbours = materialize(neighbours.select("owner", "home", "spot", "n"))
    neighbour_counts = neighbours.groupBy("owner", "home").agg(F.sum("n").alias("n"))
    sparse_cores = neighbour_counts.filter(F.col("n") >= min_points).drop("n")
    cores = materialize(dense.select("spot", "cell").union(sparse_cores))

    core_neighbours = neighbours.join(cores, "spot").select("owner", "home", "cell")
    core_neighbours = materialize(core_neighbours.distinct())
    core_edges = core_neighbours.join(cores.toDF("owner", "home"), ["owner", "home"])
    edges = _find_connected_cells(dense, cell_size, radius).union(
        core_edges.select("home", "cell")
    )

    # Neighbouring core points share a cluster, so one rule assigns both core and border points.
    reachable_cells = dense.select("spot", "cell").union(
        core_neighbours.select("owner", "cell")
    )
    assignments = (
        join_lookup(reachable_cells, _cluster_cells(cores, edges), "cell")
        .groupBy("spot")
        .agg(F.min("cluster").alias("cluster"))
    )
    position_labels = (
        positions.select("spot", "position")
        .join(assignments, "spot")
        .join(cores.selectExpr("spot", "true AS core"), "spot", "left")
    )
    role_expr = "CASE WHEN core THEN 'core' WHEN cluster IS NULL THEN 'alone' ELSE 'border' END AS role"
    return join_lookup(points, position_labels, "position", "left").selectExpr(
        "id", role_expr, "cluster"
    )
