WITH weekly AS (
    SELECT city_key AS city, date_trunc('week', crawled_at)::DATE AS week, word,
           count(DISTINCT event_id) AS n
    FROM {{keyed_listings}} JOIN {{listing_keywords}} USING (row_id)
    WHERE field = 'event_name' AND city_key IS NOT NULL
    GROUP BY 1, 2, 3),
compared AS (
    SELECT a.*, coalesce(b.n, 0) AS previous_n
    FROM weekly a LEFT JOIN weekly b ON a.city = b.city AND a.word = b.word AND a.week = b.week + 7)
SELECT city, week,
       row_number() OVER (PARTITION BY city, week ORDER BY n - previous_n DESC, word)::INT AS rank,
       word, n, previous_n
FROM compared
WHERE n > previous_n
QUALIFY rank <= 6
