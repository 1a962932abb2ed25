WITH hosted AS MATERIALIZED (
    SELECT * FROM {{keyed_listings}}
    WHERE venue_id IS NOT NULL
      AND abs(group_lon) <= 180 AND abs(group_lat) <= 90 AND NOT (group_lon = 0 AND group_lat = 0)
      AND abs(lattitude) <= 180 AND abs(longitude) <= 90 AND NOT (longitude = 0 AND lattitude = 0)),
measured AS (
    SELECT *,
           2 * 6371000 * asin(least(1, sqrt(abs(
               sin(radians(lattitude - group_lat) / 2) ** 2
               + cos(radians(lattitude)) * cos(radians(group_lat))
                 * sin(radians(longitude - group_lon) / 2) ** 2)))) AS as_written,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(longitude - group_lat) / 2) ** 2
               + cos(radians(longitude)) * cos(radians(group_lat))
                 * sin(radians(lattitude - group_lon) / 2) ** 2))) AS swapped
    FROM hosted)
SELECT venue_id, longitude, lattitude,
       count(*) FILTER (usable AND as_written <= 100000) AS near_as_written,
       count(*) FILTER (swapped <= 100000) AS near_if_swapped
FROM measured
GROUP BY venue_id, longitude, lattitude
HAVING near_if_swapped > near_as_written
