WITH words AS (
    SELECT state, event.id, unnest(regexp_extract_all(lower(event.name), '[\p{L}\p{N}]+')) AS word
    FROM (SELECT state, unnest(results) AS event FROM api_pages)),
counts AS (
    SELECT if(grouping(state) = 0, 'state', 'all') AS level, coalesce(state, '') AS state, word,
           count(DISTINCT id) AS events
    FROM words
    WHERE id IS NOT NULL AND length(word) >= 3 AND word NOT IN (FROM {{stop_tokens}})
    GROUP BY GROUPING SETS ((state, word), (word)))
SELECT level, state,
       row_number() OVER (PARTITION BY level, state ORDER BY events DESC, word)::INT AS rank,
       word, events
FROM counts
QUALIFY rank <= 6
