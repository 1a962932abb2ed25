SELECT DISTINCT city, state, event.id
FROM (SELECT city, state, unnest(results) AS event FROM api_pages)
WHERE event.id IS NOT NULL
