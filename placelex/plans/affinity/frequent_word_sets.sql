WITH baskets AS (SELECT count(DISTINCT group_id) AS n FROM event_listings),
held AS (
    SELECT group_id, word FROM {{listing_keywords}} JOIN event_listings USING (row_id)
    WHERE field = 'event_name' AND group_id IS NOT NULL
    GROUP BY group_id, word
    QUALIFY count(*) OVER (PARTITION BY word) >= 3),
pairs AS (
    SELECT group_id, a.word || ' ' || b.word AS words, b.word AS last_word
    FROM held a JOIN held b USING (group_id) WHERE a.word < b.word),
combinations AS (
    SELECT words, 2 AS size FROM pairs
    UNION ALL
    SELECT words || ' ' || word, 3 FROM pairs JOIN held USING (group_id) WHERE last_word < word)
SELECT words, size, count(*) AS support, support / (SELECT n FROM baskets) AS share
FROM combinations
GROUP BY words, size
HAVING support >= 3 AND 200 * support >= (SELECT n FROM baskets)
