WITH keyed AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY city_key) AS listings
    FROM {{keyed_listings}} WHERE city_key IS NOT NULL),
origins AS MATERIALIZED (
    SELECT DISTINCT city_key, longitude, lattitude FROM keyed WHERE usable AND listings < 10),
places AS MATERIALIZED (
    SELECT DISTINCT city_key, longitude, lattitude FROM keyed WHERE usable AND listings >= 10),
measured AS (
    SELECT a.city_key AS city, b.city_key AS fallback_city,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(a.lattitude - b.lattitude) / 2) ** 2
               + cos(radians(a.lattitude)) * cos(radians(b.lattitude))
                 * sin(radians(a.longitude - b.longitude) / 2) ** 2))))::INT AS metres
    FROM origins a, places b)
SELECT city, listings, fallback_city, metres
FROM (SELECT DISTINCT city_key AS city, listings FROM keyed WHERE listings < 10)
LEFT JOIN (FROM measured WHERE metres <= 50000) USING (city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY metres, fallback_city) = 1
