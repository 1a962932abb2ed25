"""Test spatial operators against brute-force distances, including at the antimeridian and pole."""

import random

import pytest

from placelex.functions import geo
from placelex.operators.density import density_clusters
from placelex.operators.nearest import nearest_place
from tests.brute_force import find_connected_components, haversine_metres
from tests.compare import assert_rows_equal


def generate_positions(
    seed: int, points_per_region: int, stddev_degrees: float
) -> list[tuple[float, float]]:
    """Generate random (lon, lat) positions near a town, the antimeridian and the North Pole."""
    rng, positions = random.Random(seed), []
    for _ in range(points_per_region):
        lon_offset = rng.gauss(0, stddev_degrees)
        lat_offset = rng.gauss(0, stddev_degrees)
        positions.append((-78.6 + lon_offset, 35.8 + lat_offset))
        positions.append((lon_offset % 360 - 180, -17 + lat_offset))
        positions.append((rng.uniform(-180, 180), 90 - abs(lat_offset)))
    return positions


def make_points_df(spark, positions, column_name: str):
    df = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(positions)], ["id", "lon", "lat"]
    )
    return df.select("id", geo.to_cartesian("lon", "lat").alias(column_name))


@pytest.mark.parametrize("places_per_cell", [2, 256])
def test_nearest_places(spark, places_per_cell):
    places = generate_positions(1, 60, 0.1) + generate_positions(2, 40, 0.00002)
    origins = (
        generate_positions(3, 30, 0.3) + generate_positions(4, 5, 0.0001) + places[:3]
    )
    expected = []
    for i, origin in enumerate(origins):
        nearest = min(
            (int(haversine_metres(origin, p) + 0.5), label)
            for label, p in enumerate(places)
        )
        expected += [(i, *nearest)] if nearest[0] <= 25_000 else []
    assert 0 < len(expected) < len(origins)

    origins_df = make_points_df(spark, origins, "origin")
    places_df = make_points_df(spark, places, "place")
    result_df = nearest_place(
        origins_df, places_df.toDF("label", "place"), 25_000, places_per_cell
    )
    assert_rows_equal(
        origins_df.join(result_df, "origin").select("id", "metres", "label"), expected
    )


def test_density_clusters(spark):
    # Dense blobs with gaps just under or over the radius, which bounding boxes cannot distinguish.
    rng = random.Random(5)
    blob_points = [
        (
            20 + blob * 0.00148 + rng.uniform(0, 0.0003),
            blob * 0.00148 + rng.uniform(0, 0.0003),
        )
        for blob in range(20)
        for _ in range(12)
    ]
    positions = (
        generate_positions(6, 130, 0.006)
        + [(5.0, 5.0)] * 200
        + [(6.0, 6.0)] * 3
        + blob_points
    )
    neighbourhoods = [
        [
            i
            for i, other in enumerate(positions)
            if haversine_metres(position, other) <= 200
        ]
        for position in positions
    ]
    core_ids = {
        i for i, neighbours in enumerate(neighbourhoods) if len(neighbours) >= 4
    }
    labels = find_connected_components(
        core_ids, [(a, b) for a in core_ids for b in neighbourhoods[a] if b in core_ids]
    )
    expected = []
    for i, neighbours in enumerate(neighbourhoods):
        cluster = min(
            (labels[other] for other in neighbours if other in core_ids), default=None
        )
        role = "core" if i in core_ids else "alone" if cluster is None else "border"
        expected.append((i, role, cluster))
    assert 1 < len({cluster for _, _, cluster in expected[-len(blob_points) :]}) < 20

    assert_rows_equal(
        density_clusters(make_points_df(spark, positions, "position"), 200, 4), expected
    )
