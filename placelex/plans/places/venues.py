"""Venue entity resolution, hotspot clustering and swapped coordinate detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions import geo
from placelex.functions.text import city_key, normalize_alphanumeric
from placelex.operators.components import components_by_shared_key
from placelex.operators.density import density_clusters
from placelex.operators.ranking import get_latest_records
from placelex.sources.tables import Tables
from placelex.workspace import materialize

NEIGHBOUR_METRES = 200
MIN_CORE_NEIGHBOURS = 4
NEAR_HOME_METRES = 100_000


def get_current_venues(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each venue, which holds its current attributes."""
    return get_latest_records(listings, "venue_id", "crawled_at", "row_id")


def resolve_venues(listings: DataFrame) -> DataFrame:
    """Return ``(venue_id, place_id, venues)``, with one place per connected component of matches.

    Venues match if they share a city and an address, or a name and coordinates, ignoring case and
    punctuation.
    """
    # Adding zero normalizes -0.0 to 0.0. A match key is null if any of its parts is null.
    coordinates = F.expr("concat(longitude + 0D, ' ', lattitude + 0D)")
    position = F.when(geo.is_valid_coordinate("longitude", "lattitude"), coordinates)
    match_keys = F.array(
        F.concat(normalize_alphanumeric("address"), F.lit(" in "), city_key("city")),
        F.concat(normalize_alphanumeric("location"), F.lit(" at "), position),
    )
    nodes = materialize(
        get_current_venues(listings).select("venue_id", match_keys).toDF("node", "keys")
    )
    edges = nodes.select("node", F.explode("keys").alias("key")).dropna()
    return components_by_shared_key(nodes, edges).toDF("venue_id", "place_id", "venues")


def find_hotspots(
    listings: DataFrame,
    radius_metres: float = NEIGHBOUR_METRES,
    min_neighbours: int = MIN_CORE_NEIGHBOURS,
) -> DataFrame:
    """Run DBSCAN on venues with valid coordinates, returning ``(venue_id, role, hotspot_id)``."""
    venues = get_current_venues(listings).filter(
        geo.is_valid_coordinate("longitude", "lattitude")
    )
    points = venues.select("venue_id", geo.to_cartesian("longitude", "lattitude")).toDF(
        "id", "position"
    )
    return density_clusters(points, radius_metres, min_neighbours).toDF(
        "venue_id", "role", "hotspot_id"
    )


def find_swapped_positions(
    listings: DataFrame, radius_metres: float = NEAR_HOME_METRES
) -> DataFrame:
    """Find venue coordinates that are near the group's location in more listings when swapped."""

    def count_near_group(lon_col: str, lat_col: str) -> Column:
        distance = geo.great_circle_distance(f"{lon_col}_first", "home")
        return F.count_if(
            geo.is_valid_coordinate(lon_col, lat_col) & (distance <= radius_metres)
        )

    points = {
        "home": geo.to_cartesian("group_lon", "group_lat"),
        "longitude_first": geo.to_cartesian("longitude", "lattitude"),
        "lattitude_first": geo.to_cartesian("lattitude", "longitude"),
    }
    return (
        listings.filter(
            F.col("venue_id").isNotNull()
            & geo.is_valid_coordinate("group_lon", "group_lat")
        )
        .withColumns(points)
        .groupBy("venue_id", "longitude", "lattitude")
        .agg(
            count_near_group("longitude", "lattitude").alias("near_as_written"),
            count_near_group("lattitude", "longitude").alias("near_if_swapped"),
        )
        .filter("near_if_swapped > near_as_written")
    )


def venue_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each venue id to a canonical place id, the smallest venue id in its component."""
    return resolve_venues(Tables(spark, tables_dir).listings())


def venue_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find dense venue clusters (four venues within 200 metres), ignoring city boundaries."""
    return find_hotspots(Tables(spark, tables_dir).listings())


def swapped_venue_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect venues with swapped longitude and latitude, based on their host groups' locations."""
    return find_swapped_positions(Tables(spark, tables_dir).listings())
