WITH votes AS (
    SELECT city_key AS city, word, count(DISTINCT group_id) AS hosts,
           count(DISTINCT row_id) AS listings
    FROM {{keyed_listings}} JOIN {{listing_keywords}} USING (row_id)
    WHERE field <> 'description' AND city_key IS NOT NULL AND group_id IS NOT NULL
    GROUP BY city_key, word)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY hosts DESC, listings DESC, word)::INT AS rank,
       word, hosts, listings
FROM votes
QUALIFY rank <= 6
