WITH current_events AS MATERIALIZED (
    SELECT event_id, row_id FROM event_listings WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY crawled_at DESC, row_id DESC) = 1),
uses AS (
    SELECT event_id, word,
           sum(CASE field WHEN 'event_name' THEN 2 WHEN 'group_name' THEN 1.5 ELSE 1 END)::DOUBLE f
    FROM {{listing_keywords}} JOIN current_events USING (row_id) GROUP BY event_id, word),
impacts AS (
    SELECT event_id, word,
           ln((n + 1) / (count(*) OVER (PARTITION BY word) + 0.5)) * 2.2 * f
           / (f + 0.3 + 0.9 * sum(f) OVER (PARTITION BY event_id) * n / sum(f) OVER ()) AS impact
    FROM uses, (SELECT count(*) AS n FROM current_events)),
searches AS (
    SELECT DISTINCT string_agg(word, ' ' ORDER BY word) AS terms
    FROM {{searched_keywords}} GROUP BY request_id)
SELECT terms,
       row_number() OVER (PARTITION BY terms ORDER BY round(sum(impact), 6) DESC, event_id)::INT
           AS rank,
       event_id, sum(impact) AS score
FROM (SELECT terms, unnest(string_split(terms, ' ')) AS word FROM searches)
JOIN impacts USING (word)
GROUP BY terms, event_id
QUALIFY rank <= 6
