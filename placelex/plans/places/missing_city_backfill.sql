WITH keyed AS {{keyed_listings}},
missing AS (SELECT row_id, group_lon, group_lat FROM keyed WHERE city_key IS NULL),
homes AS MATERIALIZED (
    SELECT * FROM missing
    WHERE abs(group_lon) <= 180 AND abs(group_lat) <= 90 AND NOT (group_lon = 0 AND group_lat = 0)),
measured AS (
    SELECT row_id, city_key AS city,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(lattitude - group_lat) / 2) ** 2
               + cos(radians(lattitude)) * cos(radians(group_lat))
                 * sin(radians(longitude - group_lon) / 2) ** 2))))::INT AS metres
    FROM homes, (SELECT DISTINCT city_key, longitude, lattitude FROM keyed
                 WHERE city_key IS NOT NULL AND usable))
SELECT row_id, city, metres
FROM missing LEFT JOIN (FROM measured WHERE metres <= 25000) USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY metres, city) = 1
