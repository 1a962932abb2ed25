"""Geospatial column expressions.

A point is a Cartesian ``struct<x, y, z>`` in metres from the centre of the earth. A grid over these
axes has no discontinuity at the antimeridian and does not narrow towards the poles, and chord
(straight-line) distance orders pairs exactly as great-circle distance does. The functions take
column names.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")


def _axis_columns(point_col: str) -> list[Column]:
    return [F.col(f"{point_col}.{axis}") for axis in AXES]


def _xyz_struct(values: Iterable[Column]) -> Column:
    return F.struct(*(value.alias(axis) for value, axis in zip(values, AXES)))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component**2 for component in components))


def is_valid_coordinate(lon_col: str, lat_col: str) -> Column:
    """Check that coordinates are in range and are not the (0, 0) sentinel for "unknown"."""
    in_range = (F.abs(lon_col) <= 180) & (F.abs(lat_col) <= 90)
    is_known = (F.col(lon_col) != 0) | (F.col(lat_col) != 0)
    return F.coalesce(in_range & is_known, F.lit(False))


def to_cartesian(lon_col: str, lat_col: str) -> Column:
    lon, lat = F.radians(lon_col), F.radians(lat_col)
    xy_radius = F.cos(lat) * EARTH_RADIUS
    return _xyz_struct(
        [xy_radius * F.cos(lon), xy_radius * F.sin(lon), F.sin(lat) * EARTH_RADIUS]
    )


def chord_distance(left_col: str, right_col: str) -> Column:
    return _euclidean_norm(
        a - b for a, b in zip(_axis_columns(left_col), _axis_columns(right_col))
    )


def great_circle_distance(left_col: str, right_col: str) -> Column:
    half_angle = F.asin(
        F.least(chord_distance(left_col, right_col) / (2 * EARTH_RADIUS), F.lit(1.0))
    )
    return half_angle * (2 * EARTH_RADIUS)


def arc_to_chord(arc_metres: float) -> float:
    return 2 * EARTH_RADIUS * math.sin(arc_metres / (2 * EARTH_RADIUS))


def cell(point_col: str, cell_size: float) -> Column:
    """Return a point's cubic grid cell. Grids whose cell sizes differ by a power of two nest."""
    return _xyz_struct(F.floor(coord / cell_size) for coord in _axis_columns(point_col))


def cells_within_radius(point_col: str, cell_size: float, radius: float) -> Column:
    """Return the grid cells within ``radius`` of a point along each axis.

    There are at most eight when ``cell_size`` is twice the radius.
    """
    xs, ys, zs = (
        F.sequence(
            F.floor((coord - radius) / cell_size), F.floor((coord + radius) / cell_size)
        )
        for coord in _axis_columns(point_col)
    )

    def get_cells_at_x(x: Column) -> Column:
        return F.flatten(
            F.transform(ys, lambda y: F.transform(zs, lambda z: _xyz_struct([x, y, z])))
        )

    return F.flatten(F.transform(xs, get_cells_at_x))


def bounding_box(point_col: str) -> Column:
    """Aggregate points into ``struct<low, high, member>``: two corners and one member point."""
    return F.struct(
        _xyz_struct(map(F.min, _axis_columns(point_col))).alias("low"),
        _xyz_struct(map(F.max, _axis_columns(point_col))).alias("high"),
        F.min(point_col).alias("member"),
    )


def _min_box_distance(low_col: str, high_col: str, box_col: str) -> Column:
    bounds = zip(
        _axis_columns(low_col),
        _axis_columns(high_col),
        _axis_columns(f"{box_col}.low"),
        _axis_columns(f"{box_col}.high"),
    )
    return _euclidean_norm(
        F.greatest(start - box_end, box_start - end, F.lit(0.0))
        for start, end, box_start, box_end in bounds
    )


def min_distance_to_box(point_col: str, box_col: str) -> Column:
    """Return a lower bound on the chord distance from a point to any point in a bounding box."""
    return _min_box_distance(point_col, point_col, box_col)


def min_distance_between_boxes(left_col: str, right_col: str) -> Column:
    """Return a lower bound on the chord distance between points in two bounding boxes."""
    return _min_box_distance(f"{left_col}.low", f"{left_col}.high", right_col)
