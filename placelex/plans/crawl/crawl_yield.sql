WITH sightings AS (
    SELECT city, state, event.id, min(fetched_at) AS first_seen
    FROM (SELECT city, state, fetched_at, unnest(results) AS event FROM api_pages)
    WHERE event.id IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_seen, city, state) AS place,
           count(*) OVER (PARTITION BY id) AS seeds
    FROM sightings),
fetched AS (SELECT city, state, count(DISTINCT page_id) AS pages FROM api_pages GROUP BY ALL)
SELECT city, state, pages, count(id) AS events, count(*) FILTER (place = 1) AS discovered,
       count(*) FILTER (seeds = 1) AS only_here, discovered / pages AS discovered_per_page
FROM fetched LEFT JOIN placed USING (city, state)
GROUP BY city, state, pages
