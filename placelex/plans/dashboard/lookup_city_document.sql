WITH asked AS (
    SELECT list_key AS city, count(*) AS requests FROM {{keyed_requests}}
    WHERE route = 'document' AND list_key IS NOT NULL GROUP BY list_key),
stored AS (
    SELECT city, coalesce(string_agg(word, ' ' ORDER BY rank), '') AS events
    FROM (SELECT DISTINCT city_key AS city FROM {{keyed_listings}})
    LEFT JOIN {{weighted_city_rankings}} USING (city)
    GROUP BY city)
SELECT city, requests, events IS NOT NULL AS found, events
FROM asked LEFT JOIN stored USING (city)
