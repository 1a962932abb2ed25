WITH judged AS MATERIALIZED (
    SELECT row_id, coalesce(city_key, '') AS city,
           if(event_id IS NULL, crawled_at, max(crawled_at) OVER (PARTITION BY event_id))
               >= '2025-03-03' AS stays
    FROM {{keyed_listings}}),
remaining AS (
    SELECT city, word, sum(if(stays, weight, 0)) AS rest,
           row_number() OVER (PARTITION BY city ORDER BY rest DESC, word) AS rank
    FROM {{weighted_occurrences}} JOIN judged USING (row_id, city) GROUP BY city, word),
counts AS (
    SELECT city, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS archived
    FROM judged GROUP BY city)
SELECT city, kept, archived, count(*) FILTER (rest = 0) AS dropped_words,
       coalesce(sum(rest), 0) AS weight,
       coalesce(string_agg(word, ' ' ORDER BY rank) FILTER (rank <= 6 AND rest > 0), '') top_words
FROM counts LEFT JOIN remaining USING (city)
GROUP BY city, kept, archived
