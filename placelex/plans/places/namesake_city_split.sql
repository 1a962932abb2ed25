WITH RECURSIVE keyed AS MATERIALIZED (FROM {{keyed_listings}} WHERE city_key IS NOT NULL),
spots AS MATERIALIZED (
    SELECT city_key, longitude, lattitude, min(row_id) AS spot
    FROM keyed WHERE usable GROUP BY ALL),
neighbours AS MATERIALIZED (
    SELECT a.spot AS here, b.spot AS there FROM spots a JOIN spots b USING (city_key)
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(a.lattitude - b.lattitude) / 2) ** 2
        + cos(radians(a.lattitude)) * cos(radians(b.lattitude))
          * sin(radians(a.longitude - b.longitude) / 2) ** 2))) <= 50000),
reach (spot, other) AS (
    SELECT spot, spot FROM spots
    UNION SELECT spot, there FROM reach JOIN neighbours ON other = here),
chained AS MATERIALIZED (
    SELECT row_id, city_key, chain FROM keyed JOIN spots USING (city_key, longitude, lattitude)
    JOIN (SELECT spot, min(other) AS chain FROM reach GROUP BY spot) USING (spot)),
numbered AS (
    SELECT chain, row_number() OVER (PARTITION BY city_key ORDER BY count(*) DESC, min(row_id)) n
    FROM chained GROUP BY city_key, chain),
placed AS MATERIALIZED (
    SELECT row_id, city_key AS city, coalesce(n, 1)::INT AS place, usable, longitude, lattitude
    FROM keyed LEFT JOIN chained USING (row_id, city_key) LEFT JOIN numbered USING (chain)),
leaders AS (
    SELECT city, place, array_to_string(list(word ORDER BY total DESC, word)[:6], ' ') AS shown
    FROM (SELECT city, place, word, sum(weight) AS total
          FROM {{weighted_occurrences}} JOIN placed USING (row_id, city) GROUP BY ALL)
    GROUP BY city, place)
SELECT city, place, count(*) AS listings,
       arg_min(longitude, row_id) FILTER (usable) AS longitude,
       arg_min(lattitude, row_id) FILTER (usable) AS lattitude, coalesce(shown, '') AS top_words
FROM placed LEFT JOIN leaders USING (city, place)
GROUP BY city, place, shown
