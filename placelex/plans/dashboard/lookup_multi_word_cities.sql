WITH searches AS (
    SELECT words, array_to_string(words, ' ') AS terms, count(*) AS requests
    FROM (SELECT list(word ORDER BY word) AS words FROM {{searched_keywords}} GROUP BY request_id)
    WHERE len(words) > 1
    GROUP BY words),
matches AS (
    SELECT terms, city, sum(weight) AS weight, requests
    FROM (SELECT *, unnest(words) AS word FROM searches)
    JOIN {{weighted_city_rankings}} USING (word)
    GROUP BY terms, words, city, requests
    HAVING count(*) = len(words))
SELECT terms, row_number() OVER (PARTITION BY terms ORDER BY weight DESC, city)::INT AS rank,
       city, weight, requests
FROM matches
QUALIFY rank <= 6
